"""The retail tables of one data set and their cleaned forms.

``RetailData`` reads the raw exports and exposes the cleaned tables.  By
default cleaning is staged: each cleaner's flagged rows are written once
under the session's checkpoint folder and every later query reads them, so
query plans stay small and nothing is cleaned twice.  Staging is remembered
for the session per input (files, sizes and modification times), so a
changed input is cleaned again.  With ``staged=False`` the cleaned tables are
pure lazy plans over the raw scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import Cleaned, clean_all, quarantine_rows
from tillroll.operators.contracts import load_rules, validate_contracts
from tillroll.operators.quality import issue_log
from tillroll.plans.staging import StagedCleaning, input_signature, is_readable
from tillroll.session import new_work_dir
from tillroll.sources.raw import read_contract_rules, read_order_feed, read_raw_tables

# (application id, input signature) -> staged cleaning of that input.
_STAGED: dict[tuple, Mapping[str, Cleaned]] = {}
# (application id, input signature) -> path of the staged issue log.
_STAGED_ISSUES: dict[tuple, str] = {}


@dataclass
class RetailData:
    """Raw tables by logical name, and their cleaned forms."""

    raw: dict[str, DataFrame]
    rules: DataFrame | None = None
    feed: DataFrame | None = None
    staged: bool = False
    _cleaned: dict[str, Cleaned] | None = field(default=None, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, with_rules: bool = True,
                 with_feed: bool = False, staged: bool = True) -> RetailData:
        raw = read_raw_tables(spark, base_dir)
        rules = read_contract_rules(spark, base_dir) if with_rules else None
        feed = read_order_feed(spark, base_dir) if with_feed else None
        return cls(raw=raw, rules=rules, feed=feed, staged=staged)

    @cached_property
    def cleaned(self) -> Mapping[str, Cleaned]:
        if self._cleaned is not None:
            return self._cleaned
        if not self.staged:
            return clean_all(self.raw)
        spark = next(iter(self.raw.values())).sparkSession
        key = (spark.sparkContext.applicationId, input_signature(self.raw))
        if key not in _STAGED:
            _STAGED[key] = StagedCleaning(spark, self.raw, new_work_dir(spark, "staged-cleaning"))
        return _STAGED[key]

    @property
    def customers(self) -> DataFrame:
        return self.cleaned["customers"].clean

    @property
    def products(self) -> DataFrame:
        return self.cleaned["products"].clean

    @property
    def orders(self) -> DataFrame:
        return self.cleaned["orders"].clean

    @property
    def returns(self) -> DataFrame:
        return self.cleaned["returns"].clean

    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.cleaned)

    def issue_log(self) -> DataFrame:
        """Contract issues and cleaning quarantine in one log (the contract
        must pass its required-column check).  Staged once per input when
        cleaning is staged, since it feeds every quality figure."""
        rules = load_rules(self.rules)
        log = issue_log(validate_contracts(self.raw, rules), self.quarantine())
        if not self.staged:
            return log
        spark = log.sparkSession
        key = (spark.sparkContext.applicationId, input_signature({**self.raw, "rules": self.rules}))
        if key not in _STAGED_ISSUES or not is_readable(spark, _STAGED_ISSUES[key]):
            path = new_work_dir(spark, "staged-issues")
            log.write.mode("overwrite").parquet(path)
            _STAGED_ISSUES[key] = path
        return spark.read.parquet(_STAGED_ISSUES[key])

    def clean_tables(self) -> dict[str, DataFrame]:
        return {name: c.clean for name, c in self.cleaned.items()}
