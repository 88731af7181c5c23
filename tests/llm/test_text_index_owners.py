"""Which task handles which texts when exact copies are looked for."""

from pyspark.sql import functions as F

from bazaarlens.llm import exact_dedup


def test_a_task_gets_whole_key_ranges_and_a_share_of_a_frequent_text(spark):
    # Made-up texts: one fills a third of the rows.
    docs = spark.range(6_000).select("id", F.when(F.col("id") % 3 == 0, "same").otherwise(
        F.concat(F.lit("text "), "id")).alias("text"))
    keyed = docs.withColumn("key", F.xxhash64("text"))
    prefix = F.shiftrightunsigned("key", 64 - exact_dedup.DIRECTORY_BITS).cast("int")
    counts = {r.prefix: r["count"] for r in keyed.groupBy(prefix.alias("prefix")).count().collect()}
    directory = exact_dedup.owners(counts, capacity=250)
    dealt = exact_dedup.dealt_to_owners(keyed, directory).withColumn("task", F.spark_partition_id()).withColumn(
        "range", prefix).collect()

    owner, ranges = {}, {}
    for r in dealt:
        assert owner.setdefault((r.bucket, r.part), r.task) == r.task
        low, high = ranges.get(r.bucket, (r.range, r.range))
        ranges[r.bucket] = min(low, r.range), max(high, r.range)
    ordered = sorted(ranges.values())
    assert len(ordered) > 10 and all(a[1] < b[0] for a, b in zip(ordered, ordered[1:], strict=False))
    parts = {}
    for r in dealt:
        if r.text == "same":
            parts[r.part] = parts.get(r.part, 0) + 1
    assert sum(parts.values()) == 2_000 and len(parts) >= 8 and max(parts.values()) < 400

    found = exact_dedup.exact_duplicates(docs, id_col="id", capacity=250).collect()
    assert len(found) == 6_000 and sum(r.kept for r in found) == 4_001
    assert {(r.keep_id, r.group_size) for r in found if r.id % 3 == 0} == {(0, 2_000)}
