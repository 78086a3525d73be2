"""tillroll: retail data-quality and KPI jobs on Spark DataFrames.

Raw retail exports (customers, products, orders, returns) are checked
against a declarative contract, standardised, de-duplicated and quarantined,
loaded into a Parquet warehouse in full or incremental mode, and summarised
into KPI tables, layered models, quality scores and health checks.
"""

__version__ = "0.1.0"
