"""Streaming jobs: results equal the batch computation, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaarlens.schemas import TABLES
from bazaarlens.sources.tables import read_table
from bazaarlens.streaming import jobs
from conftest import data_root


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "odd")


def split_into_parts(spark, df, folder, parts=3):
    """Write ``df`` as ``parts`` Parquet files, each a separate later arrival."""
    # Split by row position, so that copies of a row can arrive in different pieces.
    df = df.withColumn("_part", F.monotonically_increasing_id() % parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/piece{i}"
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(spark, piece, source):
    """Copy the Parquet part of ``piece`` into the stream's source folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(piece)
    fs = src.getFileSystem(conf)
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".parquet"):
            jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, status.getPath(), fs,
                jvm.org.apache.hadoop.fs.Path(f"{source}/part-{os.path.basename(piece)}-{name[5:]}"),
                False, conf)


def test_intake_survives_restart(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    items = read_table(spark, tables_dir, "order_items")
    pieces = split_into_parts(spark, items, f"{scratch}/pieces")
    source = f"{scratch}/source"
    folders = jobs.StreamFolders(f"{scratch}/ck", f"{scratch}/out")
    arrive(spark, pieces[0], source)
    jobs.item_intake(spark, source, folders)
    for piece in pieces[1:]:
        arrive(spark, piece, source)
    # A second run on the same checkpoint resumes with the new files only.
    out = jobs.item_intake(spark, source, folders)
    # A third run with nothing new changes nothing.
    again = jobs.item_intake(spark, source, folders)
    want = items.dropDuplicates().count()
    assert out.count() == want == again.count()
    assert out.groupBy("order_id", "order_item_id").count().filter("count > 1").count() == 0


def test_seller_revenue_equals_batch_after_restart(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    items = read_table(spark, tables_dir, "order_items")
    # Repeat some lines across pieces, as a source that sends a line twice would.
    doubled = items.unionAll(items.filter(F.col("order_item_id") == 1))
    pieces = split_into_parts(spark, doubled, f"{scratch}/pieces")
    source = f"{scratch}/source"
    folders = jobs.StreamFolders(f"{scratch}/ck", f"{scratch}/out")
    arrive(spark, pieces[0], source)
    jobs.seller_revenue(spark, source, folders)
    for piece in pieces[1:]:
        arrive(spark, piece, source)
    got = {r.seller_id: r for r in jobs.seller_revenue(spark, source, folders).collect()}
    lines = items.dropDuplicates()
    want = {r.seller_id: r for r in lines.groupBy("seller_id").agg(
        F.count("*").alias("line_count"), F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")).collect()}
    assert set(got) == set(want)
    for seller, w in want.items():
        g = got[seller]
        assert (g.line_count, g.order_count, g.revenue, g.freight) == \
               (w.line_count, w.order_count, w.revenue, w.freight)


def test_late_alerts_once_across_restart(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    orders = read_table(spark, tables_dir, "shop_orders")
    pieces = split_into_parts(spark, orders.unionAll(orders), f"{scratch}/pieces", 2)
    source = f"{scratch}/source"
    folders = jobs.StreamFolders(f"{scratch}/ck", f"{scratch}/out")
    arrive(spark, pieces[0], source)
    jobs.late_delivery_alerts(spark, source, folders)
    arrive(spark, pieces[1], source)
    alerts = jobs.late_delivery_alerts(spark, source, folders)
    late = orders.filter(F.col("order_delivered_customer_date")
                         > F.col("order_estimated_delivery_date"))
    assert alerts.count() == late.count() == alerts.select("order_id").distinct().count()
    assert set(alerts.columns) >= set(TABLES["shop_orders"].fieldNames()[:2])


def test_state_store_setting_is_kept_when_named(spark):
    from bazaarlens.streaming.jobs import ROCKSDB_STATE_STORE, STATE_STORE_SETTING, use_disk_state
    before = spark.conf.get(STATE_STORE_SETTING, None)
    memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(STATE_STORE_SETTING, memory)
        use_disk_state(spark)
        assert spark.conf.get(STATE_STORE_SETTING) == memory
        spark.conf.unset(STATE_STORE_SETTING)
        use_disk_state(spark)
        assert spark.conf.get(STATE_STORE_SETTING) == ROCKSDB_STATE_STORE
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_SETTING)
        else:
            spark.conf.set(STATE_STORE_SETTING, before)
