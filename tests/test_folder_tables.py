"""Streams over tables stored as folders, strict deadlines, and views left alone."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bazaarlens.functions.columns import parse_timestamp
from bazaarlens.plans import marketplace
from bazaarlens.sources.csv import read_csv_dir, write_csv
from bazaarlens.sources.tables import load_tables
from bazaarlens.streaming import jobs


@pytest.fixture(scope="module")
def as_folders(spark, tiny_dir):
    """The tables as folders of several files whose names do not start with part-."""
    folder = tempfile.mkdtemp()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for name, df in load_tables(spark, tiny_dir, register=False).items():
        path = hadoop.Path(f"{folder}/{name}.parquet")
        df.repartition(3).write.parquet(path.toString())
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for i, status in enumerate(f for f in fs.listStatus(path) if f.getPath().getName().startswith("part-")):
            fs.rename(status.getPath(), hadoop.Path(path, f"{name}-{i}.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    lambda spark, folder: jobs.item_intake(spark, folder),
    lambda spark, folder: jobs.seller_revenue(spark, folder),
    lambda spark, folder: jobs.daily_order_totals(spark, folder, folder),
    lambda spark, folder: jobs.review_scores(spark, folder, folder),
    lambda spark, folder: jobs.late_delivery_alerts(spark, folder),
], ids=["items", "revenue", "daily", "reviews", "alerts"])
def test_streams_read_tables_stored_as_folders(spark, tiny_dir, as_folders, job):
    files, folders = (sorted(map(str, job(spark, d).collect())) for d in (tiny_dir, as_folders))
    assert files == folders and files


def test_deadlines_with_anything_after_them_do_not_parse(spark):
    texts = ["2018-01-02 03:04:05", "2018-01-02 03:04:05\n", "2018-01-02 03:04:05\r\n", " 2018-01-02 03:04:05"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").alias("p"))
    assert [r.p is not None for r in found.collect()] == [True, False, False, False]


def test_wide_table_leaves_the_callers_views_alone(spark, tiny_dir):
    spark.range(3).withColumn("mine", F.lit(1)).createOrReplaceTempView("customers")
    marketplace.wide_table(spark, tiny_dir)
    assert spark.table("customers").columns == ["id", "mine"]


def test_csv_tables_may_be_files_or_folders_of_files(spark, tmp_path):
    write_csv(spark.range(100).repartition(4), f"{tmp_path}/many.csv")
    write_csv(spark.range(5), f"{tmp_path}/other/nested.csv")
    (tmp_path / "one.csv").write_text("id\n1\n2\n")
    tables = read_csv_dir(spark, str(tmp_path), register=False)
    assert {name: df.count() for name, df in tables.items()} == {"many": 100, "one": 2}
    assert len(tables["many"].inputFiles()) == 4
