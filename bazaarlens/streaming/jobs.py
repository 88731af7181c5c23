"""Streaming intake, running totals and alerts.

Exactly-once rests on two mechanisms of Structured Streaming:

* stateful de-duplication (``dropDuplicates`` on a key) keeps the keys seen so
  far in the state store, so a line sent twice, or replayed after a restart, is
  emitted once;
* sinks are either the file sink, whose commit log makes each micro-batch's
  files visible once, or ``foreachBatch`` writing one folder per batch id with
  overwrite, so a replayed batch rewrites the same folder instead of adding to it.

Running totals that need distinct counts (orders per day or per seller), which
a streaming aggregate cannot keep, are stored as additive per-batch partials at
``(group, order_id)`` grain; reading the totals sums the partials per
``(group, order_id)`` and then per group. No watermark is used: a late line
updates its own purchase day however late it arrives. The de-duplication state
therefore holds every key seen; unless the session names another state store,
the jobs keep it in RocksDB on executor disk, partitioned by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.columns import seconds_between
from bazaarlens.schemas import TABLES
from bazaarlens.session import run_dir
from bazaarlens.sources.tables import read_table, table_path

ITEM_KEY = ["order_id", "order_item_id"]
REVIEW_KEY = ["order_id", "review_id"]


@dataclass
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its output."""
    checkpoint: str
    target: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamFolders":
        base = run_dir(spark, job)
        return cls(f"{base}/checkpoint", f"{base}/target")


STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Spark's state store that keeps state in RocksDB on executor disk.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    The de-duplication state holds every key seen; the default store would
    hold it in executor memory.
    """
    if not spark.conf.get(STATE_STORE_SETTING, None):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def table_stream(spark: SparkSession, source: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in folder ``source``.

    ``source`` holds ``{name}.parquet``, a file or a folder of files with any names,
    or is itself the folder of the table's files.
    """
    use_disk_state(spark)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = table_path(source, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if found and not found[0].isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    return reader.option("pathGlobFilter", "*.parquet").parquet(table if found else source)


def run_available(query_writer) -> None:
    """Process everything available now, then stop."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def start_item_intake(lines: DataFrame, folders: StreamFolders) -> None:
    """De-duplicate streamed order lines on their key into a Parquet line table."""
    run_available(lines.dropDuplicates(ITEM_KEY).writeStream.format("parquet")
                  .option("checkpointLocation", folders.checkpoint)
                  .option("path", folders.target).outputMode("append"))


def item_intake(spark: SparkSession, source: str, folders: StreamFolders | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream order lines into a de-duplicated table; returns the table."""
    folders = folders or StreamFolders.fresh(spark, "streaming_item_intake")
    start_item_intake(table_stream(spark, source, "order_items", files_per_batch), folders)
    return spark.read.schema(TABLES["order_items"]).parquet(folders.target)


def _partials(spark: SparkSession, lines: DataFrame, group, folders: StreamFolders,
              orders: DataFrame | None = None) -> None:
    deduped = lines.dropDuplicates(ITEM_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if orders is None else batch.join(orders, "order_id")
        part = rows.groupBy(group.alias("grp"), "order_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"))
        part.write.mode("overwrite").parquet(f"{folders.target}/batch={batch_id}")

    run_available(deduped.writeStream.foreachBatch(write)
                  .option("checkpointLocation", folders.checkpoint))


def _totals(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    parts = spark.read.parquet(folders.target)
    per_order = parts.groupBy("grp", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("price").alias("price"),
        F.sum("freight").alias("freight"))
    return per_order.groupBy("grp").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight").cast("decimal(22,2)").alias("freight"))


def daily_order_totals(spark: SparkSession, source: str, tables_dir: str,
                       folders: StreamFolders | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per purchase day: orders, lines, item revenue and freight of streamed lines.

    Lines join the orders table (a static side read once per micro-batch);
    lines of absent orders drop.
    """
    folders = folders or StreamFolders.fresh(spark, "streaming_daily_order_totals")
    orders = read_table(spark, tables_dir, "shop_orders").select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    lines = table_stream(spark, source, "order_items", files_per_batch)
    _partials(spark, lines, F.col("purchase_date"), folders, orders)
    return _totals(spark, folders).select(
        F.col("grp").alias("purchase_date"), "order_count", "line_count",
        F.col("revenue").alias("gross_revenue"), "freight")


def seller_revenue(spark: SparkSession, source: str, folders: StreamFolders | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Per seller: lines, distinct orders, revenue and freight of streamed lines."""
    folders = folders or StreamFolders.fresh(spark, "streaming_seller_revenue")
    lines = table_stream(spark, source, "order_items", files_per_batch)
    _partials(spark, lines, F.col("seller_id"), folders)
    return _totals(spark, folders).select(
        F.col("grp").alias("seller_id"), "line_count", "order_count", "revenue", "freight")


def review_scores(spark: SparkSession, source: str, tables_dir: str,
                  folders: StreamFolders | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Per seller: attributed reviews, mean score and low scores of streamed reviews.

    Each de-duplicated (order, review) is attributed to every distinct seller
    of its order's lines; per batch the additive sums per seller are stored.
    """
    folders = folders or StreamFolders.fresh(spark, "streaming_review_scores")
    sellers = (read_table(spark, tables_dir, "order_items")
               .select("order_id", "seller_id").distinct())
    reviews = table_stream(spark, source, "order_reviews", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.join(sellers, "order_id").groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score_sum"),
            F.count_if(F.col("review_score") <= 2).alias("low"))
        part.write.mode("overwrite").parquet(f"{folders.target}/batch={batch_id}")

    run_available(reviews.dropDuplicates(REVIEW_KEY).writeStream.foreachBatch(write)
                  .option("checkpointLocation", folders.checkpoint))
    parts = spark.read.parquet(folders.target)
    return parts.groupBy("seller_id").agg(
        F.sum("n").cast("bigint").alias("review_count"),
        (F.sum("score_sum") / F.sum("n")).cast("double").alias("avg_score"),
        F.sum("low").cast("bigint").alias("low_score_count"))


def late_delivery_alerts(spark: SparkSession, source: str,
                         folders: StreamFolders | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """One alert per order delivered after its estimated date, written once."""
    folders = folders or StreamFolders.fresh(spark, "streaming_late_delivery_alerts")
    orders = table_stream(spark, source, "shop_orders", files_per_batch)
    late = (orders.filter(F.col("order_delivered_customer_date")
                          > F.col("order_estimated_delivery_date"))
                  .dropDuplicates(["order_id"])
                  .select("order_id", "customer_id", "order_estimated_delivery_date",
                          "order_delivered_customer_date",
                          (seconds_between("order_estimated_delivery_date",
                                           "order_delivered_customer_date") / F.lit(86400.0))
                          .alias("days_late")))
    run_available(late.writeStream.format("parquet")
                  .option("checkpointLocation", folders.checkpoint)
                  .option("path", folders.target).outputMode("append"))
    return spark.read.parquet(folders.target)
