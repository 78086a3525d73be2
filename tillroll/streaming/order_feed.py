"""Streaming load of landed order files into the warehouse.

Order files land in a folder over time.  A file-source stream picks them up
in landing order (file modification time), a micro-batch at a time, and each
batch is cleaned like orders against the warehouse's customers and products.
Only the first valid row of each order id that the warehouse does not yet
hold is appended; known keys are never updated.

Key uniqueness has no time bound, so the state that decides "seen before" is
the warehouse orders table itself rather than a watermark-limited state
store: a watermark would let an old key be loaded twice.  Progress lives in
the checkpoint, so a restart neither reloads nor skips a file, and because
appends are anti-joined against the table a replayed batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.cleaning import finish_cleaning, flag_orders
from tillroll.sources.feed import ARRIVAL_ORDER
from tillroll.sources.warehouse import Warehouse

FEED_SCHEMA = ("order_id string, order_date string, customer_id string, product_id string, quantity string, "
               "discount string, unit_price string, status string, feed_file string, line_no int, "
               "arrived_at timestamp")


def clean_landed_orders(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """A batch of landed rows cleaned against the warehouse dimensions: the
    first valid row per order id in arrival order."""
    flagged = flag_orders(batch, warehouse.read("customers"), warehouse.read("products"), ARRIVAL_ORDER)
    return finish_cleaning("orders", flagged, ARRIVAL_ORDER).clean


def append_landed_orders(batch: DataFrame, warehouse: Warehouse) -> None:
    """Append the batch's clean orders whose key the warehouse lacks."""
    warehouse.load_incremental({"orders": clean_landed_orders(batch, warehouse)})


def start_order_stream(spark: SparkSession, landing_dir: str, warehouse_path: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       schema: StructType | str = FEED_SCHEMA) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the warehouse at
    ``warehouse_path``.  With ``available_now`` it processes what has landed,
    then stops."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing_dir)
    warehouse = Warehouse(spark, warehouse_path)

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        append_landed_orders(batch, warehouse)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_order_stream(spark: SparkSession, landing_dir: str, warehouse_path: str, checkpoint_dir: str,
                     files_per_batch: int | None = None) -> None:
    """Process every landed file not yet processed, then return."""
    query = start_order_stream(spark, landing_dir, warehouse_path, checkpoint_dir, files_per_batch, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
