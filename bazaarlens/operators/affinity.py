"""Sellers that are alike, and products that the same buyers purchase."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_METRICS = ("order_count", "avg_order_value", "avg_installments", "avg_freight", "avg_review_score")
#: Clusterings from different starts, of which the closest fit is kept.
STARTS = 5


def segment_metrics(cards: DataFrame) -> DataFrame:
    """The sellers of a scorecard that have every metric."""
    return cards.select("seller_id", *SEGMENT_METRICS).dropna().where("order_count >= 1")


def seller_segments(sellers: DataFrame, k: int) -> DataFrame:
    """``sellers`` with their ``segment``, 1 being the largest of ``k``, or of as many as differ.

    Segments are k-means clusters of the metrics, each scaled to mean 0 and deviation 1;
    the number of orders counts by its logarithm.
    """
    values = {c: F.log10(c) if c == "order_count" else F.col(c) for c in SEGMENT_METRICS}
    scale = sellers.agg(*(f(v).alias(f"{name}_{c}") for c, v in values.items()
                          for name, f in (("mean", F.avg), ("deviation", F.stddev_pop)))).first()
    scaled = [(v - scale[f"mean_{c}"]) / scale[f"deviation_{c}"] if (scale[f"deviation_{c}"] or 0) > 1e-12 else F.lit(0.0)
              for c, v in values.items()]
    # The starts are drawn from the rows as they lie, so a fixed order makes them repeatable.
    points = (sellers.withColumn("features", array_to_vector(F.array(*scaled)))
              .repartition(16, "seller_id").sortWithinPartitions("seller_id").persist())
    try:
        k = points.select(*SEGMENT_METRICS).distinct().limit(k).count()
        if k < 2:
            return sellers.select("seller_id", F.lit(1).alias("segment"), *SEGMENT_METRICS)
        models = [KMeans(k=k, seed=seed, initSteps=2 * k, maxIter=100, tol=1e-6).fit(points) for seed in range(STARTS)]
        best = max(models, key=lambda m: (sum(n > 0 for n in m.summary.clusterSizes), -m.summary.trainingCost))
        sizes = best.summary.clusterSizes
    finally:
        points.unpersist()
    by_size = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    number = F.array(*(F.lit(by_size.index(i) + 1) for i in range(len(sizes))))
    return best.transform(points).select("seller_id", F.get(number, F.col("prediction")).alias("segment"),
                                         *SEGMENT_METRICS)


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Size and mean metrics of each segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("sellers"), *(F.avg(c).alias(c) for c in SEGMENT_METRICS))


def buyer_products(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """``(buyer, product_id)`` once for everything that a buyer has ever bought."""
    return (items.select("order_id", "product_id").distinct()
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(customers.select("customer_id", F.col("customer_unique_id").alias("buyer")), "customer_id")
            .select("buyer", "product_id").distinct())


def bought_together(bought: DataFrame) -> DataFrame:
    """Pairs of products with a common buyer, and how far their number exceeds chance.

    ``bought`` has distinct rows and is read several times, so it should be a stored table.
    """
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    a, b = (bought.select("buyer", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "buyer").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("pair_buyers"))
    for x in "ab":
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{x}"),
                                         F.col("buyers").alias(f"buyers_{x}")), f"product_{x}")
    everyone = bought.agg(F.count_distinct("buyer").cast("double")).scalar()
    return pairs.select("product_a", "product_b", "pair_buyers", "buyers_a", "buyers_b", (
        F.col("pair_buyers") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))
