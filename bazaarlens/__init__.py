"""Marketplace analytics on Spark.

Joins orders, order lines, payments, reviews, products, buyers and sellers
into one wide table, scores sellers, groups them into company-size bands by
trailing-year revenue, models review topics and profiles tables. Every job is a
DataFrame (or MLlib) plan; nothing passes through the Spark driver except
scalars, file listings and fitted topic models.
"""

__all__ = ["schemas", "session"]
