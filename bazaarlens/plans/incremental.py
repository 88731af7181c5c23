"""Keeping the wide table and the seller scorecard current as order batches arrive.

A batch is a set of orders with their lines, payments and reviews. Products, buyers
and sellers are given whole; when several batches wait, each of these tables is joined
with all of them at once, and a batch then reads the rows that it refers to. Applying
batch ``b``:

1. builds the wide rows of its orders and writes them to ``rows/batch=b``,
   overwriting that folder, so a half-applied batch that is applied again
   leaves the same files;
2. optionally reduces those rows to the scorecard grain (additive partial
   sums per seller and order), writes ``grain/batch=b``, and adds it to the totals
   kept for each seller, in ``totals/batch=b`` and ``values/batch=b``. Grain of
   earlier batches is read only for sellers of orders that come again. The scorecard
   is recomputed for the sellers the batch touches only: the sellers of its orders
   and of any earlier version of those orders. The other sellers' rows are copied
   from the previous scorecard version into ``scorecard/batch=b``;
3. appends ``b`` to the ledger of applied batches, last.

A batch already in the ledger is skipped, so repeating it changes nothing, and
a restarted run continues with the first batch that is not in the ledger.
The ledger keeps the order in which batches were applied, which need not be that
of their ids: a late month may follow a later one. If an order comes again, its
rows from the last applied batch replace the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.operators import fact, scorecard
from bazaarlens.schemas import WIDE_COLUMNS
from bazaarlens.session import run_dir, stage

BATCH_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


class OrderStore:
    """Folders of one incrementally maintained wide table (and scorecard)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rows = f"{self.folder}/rows"
        self.grain = f"{self.folder}/grain"
        self.totals = f"{self.folder}/totals"
        self.values = f"{self.folder}/values"
        self.scorecards = f"{self.folder}/scorecard"
        self.ledger = f"{self.folder}/applied"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def applied(self) -> list[str]:
        """Ids of the batches applied so far, in order (one small row per batch)."""
        if not self._exists(self.ledger):
            return []
        return [r.batch for r in self.spark.read.parquet(self.ledger)
                .orderBy("position").collect()]

    def _record(self, batch_id: str, position: int) -> None:
        (self.spark.createDataFrame([(batch_id, position)], "batch string, position int")
             .write.mode("append").parquet(self.ledger))

    def _all(self, path: str, batches: list[str]) -> DataFrame:
        """Rows below ``path`` of the given batches, with the ``version`` they were written as.

        Batches without a ledger entry, left by a run that stopped, are not read.
        """
        if not batches:
            raise ValueError("no batch has been applied")
        return self.spark.read.parquet(*(f"{path}/batch={b}" for b in batches))

    def _latest(self, path: str) -> DataFrame:
        """Rows below ``path`` of each order's last applied batch.

        Only the orders that came again are joined: they are few, and stored so that
        Spark knows it and leaves the other rows where they lie.
        """
        rows = self._all(path, self.applied())
        versions = rows.groupBy("order_id").agg(F.min("version").alias("_first"), F.max("version").alias("_last"))
        again = stage(versions.filter("_first < _last").select("order_id", "_last"),
                      f"{run_dir(self.spark, 'orders_again')}/orders")
        return rows.filter(F.col("order_id").isNotNull()).join(again, "order_id", "left").filter(
            F.col("_last").isNull() | (F.col("version") == F.col("_last"))).drop("_last", "version")

    def wide(self) -> DataFrame:
        """The stored wide rows, in wide-table column order."""
        return self._latest(self.rows).select(*WIDE_COLUMNS)

    def current_scorecard(self) -> DataFrame:
        done = self.applied()
        if not done:
            raise ValueError("no batch has been applied")
        return self.spark.read.parquet(f"{self.scorecards}/batch={done[-1]}")


def batch_rows(batch: dict[str, DataFrame], products: DataFrame, customers: DataFrame,
               sellers: DataFrame) -> DataFrame:
    return fact.order_rows(batch["shop_orders"], batch["order_items"], batch["order_payments"],
                           batch["order_reviews"], products, customers, sellers)


def _same_seller(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    keys = right.select(F.col("seller_id").alias("_s")).distinct()
    return left.join(keys, left["seller_id"].eqNullSafe(keys["_s"]), how).drop("_s")


def _latest_of(rows: DataFrame, among: DataFrame) -> DataFrame:
    """The rows of ``among`` from each order's last applied batch, without the ``version`` column.

    Each order is resolved against all of its versions in ``rows``; ``among`` is a
    subset of ``rows``.
    """
    versions = rows.join(among.select("order_id").distinct(), "order_id", "left_semi")
    latest = versions.groupBy("order_id").agg(F.max("version").alias("version"))
    return among.join(latest, ["order_id", "version"], "left_semi").drop("version")


def _update_scorecard(store: OrderStore, batch_id: str, rows: DataFrame, done: list[str],
                      repeated: DataFrame | None) -> None:
    read = store.spark.read.parquet
    grain = scorecard.seller_grain(fact.enrich(rows.filter(F.col("order_id").isNotNull())))
    grain = stage(grain.withColumn("version", F.lit(len(done))), f"{store.grain}/batch={batch_id}")
    new, touched = grain.drop("version"), grain.select("seller_id").distinct()
    kept = [read(f"{folder}/batch={done[-1]}") for folder in (store.totals, store.values)] if done else []
    if done and (repeated is None or not repeated.isEmpty()):
        # Earlier versions of the batch's orders no longer count: their sellers' totals start afresh.
        again = grain.select("order_id").distinct()
        if repeated is not None:
            again = again.join(repeated, "order_id", "left_semi")
        again = stage(store._all(store.grain, done).join(again, "order_id", "left_semi").select("seller_id").distinct(),
                      f"{run_dir(store.spark, 'orders_again')}/sellers")
        if not again.isEmpty():
            every = store._all(store.grain, [*done, batch_id])
            new = _same_seller(new, again, "left_anti").unionByName(
                _latest_of(every, _same_seller(every, again, "left_semi")).select(*new.columns))
            kept = [_same_seller(df, again, "left_anti") for df in kept]
            touched = touched.unionAll(again)
    totals, values = ([scorecard.seller_totals(new)], [scorecard.value_totals(new)])
    if kept:
        totals, values = [*totals, kept[0]], [*values, kept[1]]
    totals = stage(scorecard.merged_totals(reduce(DataFrame.unionByName, totals)), f"{store.totals}/batch={batch_id}")
    values = stage(scorecard.merged_values(reduce(DataFrame.unionByName, values)), f"{store.values}/batch={batch_id}")
    if done:
        recomputed = scorecard.scorecard_from_totals(*(_same_seller(df, touched, "left_semi") for df in (totals, values)))
        recomputed = _same_seller(read(f"{store.scorecards}/batch={done[-1]}"), touched, "left_anti").unionByName(recomputed)
    else:
        recomputed = scorecard.scorecard_from_totals(totals, values)
    recomputed.write.mode("overwrite").parquet(f"{store.scorecards}/batch={batch_id}")


def apply_batch(store: OrderStore, batch_id: str, batch: dict[str, DataFrame],
                products: DataFrame, customers: DataFrame, sellers: DataFrame,
                with_scorecard: bool = False, repeated: DataFrame | None = None) -> bool:
    """Apply one batch unless the ledger has it; returns whether it was applied.

    ``repeated`` names in ``order_id`` the orders that come in several batches, if the
    caller knows them; otherwise the earlier batches are searched for them.
    """
    done = store.applied()
    if batch_id in done:
        return False
    rows = batch_rows(batch, products, customers, sellers)
    rows.withColumn("version", F.lit(len(done))).write.mode("overwrite").parquet(f"{store.rows}/batch={batch_id}")
    if with_scorecard:
        stored = store.spark.read.parquet(f"{store.rows}/batch={batch_id}").drop("version")
        _update_scorecard(store, batch_id, stored, done, repeated)
    store._record(batch_id, len(done))
    return True


def _repeated_orders(store: OrderStore, waiting: dict[str, DataFrame], folder: str) -> DataFrame:
    """The ids of orders that come in more than one of the applied and the waiting batches."""
    orders = [df.select("order_id", F.lit(i).alias("batch")) for i, df in enumerate(waiting.values())]
    if done := store.applied():
        orders.append(store._all(store.grain, done).select("order_id", F.lit(-1).alias("batch")))
    found = reduce(DataFrame.unionAll, orders).groupBy("order_id").agg(F.min("batch").alias("a"), F.max("batch").alias("b"))
    return stage(found.filter("a < b").select("order_id"), folder)


def _by_batch(table: DataFrame, key: str, batches: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The rows of ``table`` whose ``key`` occurs in each batch, found for all batches in one join."""
    keys = reduce(DataFrame.unionAll, [df.select(key, F.lit(b).alias("batch")) for b, df in batches.items()])
    table.join(keys.distinct(), key).select(*table.columns, "batch").write.partitionBy("batch").parquet(folder)
    schema = T.StructType([*table.schema.fields, T.StructField("batch", T.StringType())])
    found = table.sparkSession.read.schema(schema).parquet(folder)
    return {b: found.filter(F.col("batch") == b).drop("batch") for b in batches}


def apply_batches(store: OrderStore, batch_ids: Iterable[str],
                  load: Callable[[str], dict[str, DataFrame]], products: DataFrame,
                  customers: DataFrame, sellers: DataFrame, with_scorecard: bool = False,
                  stop_after: int | None = None) -> int:
    """Apply the batches not yet applied, in id order; returns how many were applied.

    ``load(batch_id)`` returns the batch's four tables. ``stop_after`` stops
    the run after that many batches, as an interrupted run would.
    """
    done = set(store.applied())
    batches = {b: load(b) for b in [b for b in sorted(set(batch_ids)) if b not in done][:stop_after]}
    if not batches:
        return 0
    folder = run_dir(store.spark, "waiting_batches")
    orders, items = ({b: batch[name] for b, batch in batches.items()} for name in ("shop_orders", "order_items"))
    goods = _by_batch(products, "product_id", items, f"{folder}/products")
    buyers = _by_batch(customers, "customer_id", orders, f"{folder}/customers")
    shops = _by_batch(sellers, "seller_id", items, f"{folder}/sellers")
    repeated = _repeated_orders(store, orders, f"{folder}/repeated_orders") if with_scorecard else None
    return sum(apply_batch(store, b, batch, goods[b], buyers[b], shops[b], with_scorecard, repeated)
               for b, batch in batches.items())
