"""Daily use per product, stored as quantile sketches that merge over any range of days.

Exact percentiles would need every tank's use on every day of the range again. A sketch of one
product's day holds a few thousand values at most, however many tanks there are, and sketches of
several days merge into one. With ``SKETCH_SIZE`` a percentile's rank is off by about 0.25% of
the values; up to that many values nothing is lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankwatch.functions.names import normalize_name
from tankwatch.schemas import TANK_KEY

SKETCH_SIZE = 2000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_use(balance: DataFrame, tanks: DataFrame) -> DataFrame:
    """One row per product and day: the number of tanks with readings and a sketch of their use."""
    products = tanks.select(*TANK_KEY, normalize_name("product_name").alias("product_name"))
    return (
        balance.join(products, TANK_KEY)
        .groupBy("reading_date", "product_name")
        .agg(F.count("used").alias("tank_days"), F.kll_sketch_agg_double("used", SKETCH_SIZE).alias("use_sketch"))
    )


def usage_percentiles(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Typical and heavy daily use of each product in each range of days, both ends included.

    Only the summaries of days in a range are read. A product without a value in a range has no
    row there, and tanks without a product name are one product.
    """
    if not ranges:
        raise ValueError("name at least one range of days")
    day = F.col("reading_date")
    asked = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges])
    holding = F.filter(asked, lambda r: day.between(r["first_day"], r["last_day"]))
    merged = (
        summaries.where(day.between(min(a for a, _ in ranges), max(b for _, b in ranges)))
        .select("product_name", "tank_days", "use_sketch", F.inline(holding))
        .groupBy("first_day", "last_day", "product_name")
        .agg(F.sum("tank_days").alias("tank_days"), F.kll_merge_agg_double("use_sketch", SKETCH_SIZE).alias("_sketch"))
    )
    percentiles = [
        F.kll_sketch_get_quantile_double("_sketch", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()
    ]
    return merged.select("first_day", "last_day", "product_name", "tank_days", *percentiles)
