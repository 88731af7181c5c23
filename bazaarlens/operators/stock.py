"""How many units of a product a seller will sell in a month, and how many to have in stock."""

from __future__ import annotations

import datetime as dt
from itertools import product as combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How fast earlier months lose weight, and how many months of average demand each product starts with.
FADING, STARTING_MONTHS = (0.5, 0.7, 0.85, 1.0), (0.5, 1.0, 2.0, 4.0, 8.0)
#: Past months on which the choices are compared.
TRIALS = (1, 2, 3)
#: From this forecast on, the count of units is close enough to a normal distribution.
LARGE = 200.0


def product_history(orders: DataFrame, items: DataFrame, month: dt.date) -> DataFrame:
    """Units that each seller sold of each product, as faded sums over the months before ``month``.

    ``sold_f_t`` and ``months_f_t`` are the units and the weight of the months since the
    first sale, with fading f, as seen t months before ``month``; ``units_t`` is what was
    then sold. The real units are null when nothing was ordered in the month or later.
    """
    back = F.months_between(F.lit(month), F.date_trunc("month", "order_purchase_timestamp")).cast("int")
    sales = items.distinct().groupBy("order_id", "seller_id", "product_id").agg(F.count(F.lit(1)).alias("units")).join(
        orders.select("order_id", back.alias("back")), "order_id")
    ended = orders.agg(F.coalesce(F.max("order_purchase_timestamp") < F.lit(month), F.lit(True))).scalar()
    units, back = F.col("units"), F.col("back")
    sums = [F.sum(F.when(back > t, units * F.pow(F.lit(f), back - t - 1)).otherwise(0.0)).alias(f"sold_{i}_{t}")
            for i, f in enumerate(FADING) for t in (0, *TRIALS)]
    now = [F.sum(F.when(back == t, units).otherwise(0)).alias(f"units_{t}") for t in (0, *TRIALS)]
    found = sales.groupBy("seller_id", "product_id").agg(F.max("back").alias("age"), *sums, *now).where("age > 0")

    def months(fading: float, t: int) -> Column:
        age = F.greatest(F.col("age") - t, F.lit(0))
        return age.cast("double") if fading == 1 else (1 - F.pow(F.lit(fading), age)) / (1 - fading)

    return found.select("*", *(months(f, t).alias(f"months_{i}_{t}") for i, f in enumerate(FADING) for t in (0, *TRIALS)),
                        F.when(~ended, F.col("units_0")).alias("actual_units"))


def fewest_units(forecast: Column, spread: float, service: float) -> Column:
    """The fewest units that suffice with probability ``service``, for a negative binomial demand.

    Its variance is ``forecast + spread * forecast ** 2``.
    """
    size = 1 / spread
    none = F.pow(size / (size + forecast), F.lit(size))
    deviation = F.sqrt(forecast + spread * forecast * forecast)

    def add(state: Column, k: Column) -> Column:
        chance = state["chance"] * (k - 1 + size) / k * forecast / (size + forecast)
        return F.when(state["upto"] >= service, state).otherwise(F.struct(
            chance.alias("chance"), (state["upto"] + chance).alias("upto"), k.cast("long").alias("units")))

    most = F.ceil(forecast + 12 * deviation + 12).cast("int")
    counted = F.aggregate(F.sequence(F.lit(1), most), F.struct(none.alias("chance"), none.alias("upto"), F.lit(0).cast("long").alias("units")),
                          add, lambda state: state["units"])
    normal = F.ceil(forecast + NormalDist().inv_cdf(service) * deviation).cast("long")
    return F.when(forecast > LARGE, normal).otherwise(counted)


def stock_forecast(history: DataFrame, month: dt.date, service: float) -> DataFrame:
    """Expected units, units to stock and real units of each product of each seller.

    A forecast is the product's own faded average, drawn towards the average over all
    products. Fading and pull are those that would have had the smallest squared error in
    the months before, where the common factor and the spread of demand are measured too.
    """
    choices = list(combinations(range(len(FADING)), STARTING_MONTHS))
    seen = [F.col("age") > t for t in TRIALS]
    whole = FADING.index(1.0)
    average = history.agg(F.try_divide(F.sum(f"sold_{whole}_0"), F.sum(f"months_{whole}_0"))).first()[0] or 0.0

    def rate(i: int, start: float, t: int) -> Column:
        return (F.col(f"sold_{i}_{t}") + start * average) / (F.col(f"months_{i}_{t}") + start)

    sums = []
    for n, (i, start) in enumerate(choices):
        rates = [F.when(s, rate(i, start, t)).otherwise(0.0) for s, t in zip(seen, TRIALS, strict=True)]
        units = [F.when(s, F.col(f"units_{t}")).otherwise(0) for s, t in zip(seen, TRIALS, strict=True)]
        sums += [F.sum(sum(r * r for r in rates)).alias(f"rr_{n}"), F.sum(sum(rates)).alias(f"r_{n}"),
                 F.sum(sum(r * u for r, u in zip(rates, units, strict=True))).alias(f"ru_{n}"),
                 F.sum(sum(u * u for u in units)).alias(f"uu_{n}"), F.sum(sum(units)).alias(f"u_{n}")]
    past = history.agg(*sums).first()

    def tried(n: int) -> tuple[float, float, float]:
        """Squared error, factor and spread of a choice."""
        rr, r, ru, uu, u = (float(past[f"{c}_{n}"] or 0) for c in ("rr", "r", "ru", "uu", "u"))
        factor = u / r if r and u else 1.0
        error = uu - 2 * factor * ru + factor * factor * rr
        return error, factor, (error - factor * r) / (factor * factor * rr) if rr else 0.0

    best = min(range(len(choices)), key=lambda n: tried(n)[0])
    _, factor, spread = tried(best)
    forecast = factor * rate(*choices[best], 0)
    return history.select("seller_id", "product_id", F.lit(month).alias("month"), forecast.alias("units_forecast"), "actual_units").select(
        "seller_id", "product_id", "month", "units_forecast",
        fewest_units(F.col("units_forecast"), min(max(spread, 1e-3), 10.0), service).alias("stock_units"),
        F.col("actual_units").cast("long").alias("actual_units"))
