"""Mean static SKU prices over the costing weeks.

Prices are kept per SKU id, distribution centre and week; the reports cost
recipes by SKU *code*, so prices are averaged per SKU market, centre and code
(service markets) or per code and status (CA, all centres).  The result has
one row per SKU code and centre, so it grows with the SKU catalogue, not with
recipes or weeks, and is the small side of every costing join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import week_range

# Costing weeks used when a caller gives none.
COSTING_WEEKS = ("2023-W32", "2023-W42")

# SKU markets and distribution centres of the six service markets.
SERVICE_SKU_MARKETS = ("dkse", "es", "gb", "ie", "it", "beneluxfr")
SERVICE_CENTRES = ("SK", "SP", "GR", "IE", "IT", "DH")


def _priced(static_prices: DataFrame, skus: DataFrame, weeks: tuple[str, str]) -> DataFrame:
    sp = static_prices.where(week_range("week", *weeks))
    return sp.join(skus, skus["id"] == sp["culinary_sku_id"], "inner")


def sku_price_by_centre(static_prices: DataFrame, skus: DataFrame,
                        weeks: tuple[str, str] = COSTING_WEEKS) -> DataFrame:
    """Mean price per (SKU market, distribution centre, code) for service markets."""
    priced = _priced(static_prices.where(F.col("distribution_center").isin(*SERVICE_CENTRES)),
                     skus.where(F.col("market").isin(*SERVICE_SKU_MARKETS)), weeks)
    return (priced.groupBy(skus["market"], priced["distribution_center"], skus["code"])
            .agg(F.avg("price").alias("price")))


def sku_price_in_periods(static_prices: DataFrame, skus: DataFrame, before: tuple[str, str],
                         after: tuple[str, str]) -> DataFrame:
    """:func:`sku_price_by_centre` for two ranges of weeks at once, as ``before`` and ``after``.

    A code priced in neither range has no row."""
    in_before, in_after = week_range("week", *before), week_range("week", *after)
    rows = static_prices.where((in_before | in_after) & F.col("distribution_center").isin(*SERVICE_CENTRES))
    priced = rows.join(skus.where(F.col("market").isin(*SERVICE_SKU_MARKETS)), skus["id"] == rows["culinary_sku_id"])
    return (priced.groupBy("market", "distribution_center", "code")
            .agg(F.avg(F.when(in_before, F.col("price"))).alias("before"),
                 F.avg(F.when(in_after, F.col("price"))).alias("after")))


def sku_price_by_status(static_prices: DataFrame, skus: DataFrame,
                        weeks: tuple[str, str] = COSTING_WEEKS) -> DataFrame:
    """CA mean price per (market, code, SKU status) over every centre."""
    priced = _priced(static_prices, skus.where(F.col("market") == "ca"), weeks)
    return (priced.groupBy(skus["market"], skus["code"], skus["status"])
            .agg(F.avg("price").alias("price")))

