"""Ingredients that need mending, in one list over all markets and kinds of errors.

The reports name recipes with their ingredients; whoever mends an ingredient wants the
opposite.  Each report's lines are traced back here and counted per ingredient.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans import picklists, snapshots

NO_PRICE, RETIRED = "static-price", "inactive-sku"
# The segment in which each market's own recipes list their ingredients.
SEGMENTS = {"dkse": "SE", "es": "ES", "gb": "GR", "ie": "IE", "it": "IT"}


def ingredient_actions(missing: DataFrame, lines: DataFrame, skus: DataFrame, snap: snapshots.Snapshots) -> DataFrame:
    """Ingredients without a price and retired ones that recipes still use.

    ``missing`` are the lines of the missing-price report, ``lines`` those of
    :func:`larder.plans.picklists.recipe_lines`.  One row for each market, error and SKU
    code: ``recipes`` counts the recipe versions affected, and ``first_week`` is the first
    week without a price.
    """
    own = reduce(lambda a, b: a | b, [(F.col("r_market") == m) & (F.col("segment_name") == s) for m, s in SEGMENTS.items()])
    service = picklists.retired_lines_service(lines.where(own), skus)
    french = picklists.retired_lines_fr(lines.where("r_market = 'fr'"), skus)
    imported = snapshots.retired_lines_snapshot(snap)

    def errors(df: DataFrame, error: str, market: str, code: str, week) -> DataFrame:
        return df.select(F.upper(market).alias("market"), F.lit(error).alias("error"), F.col(code).alias("sku_code"),
                         "unique_recipe_code", week.alias("week"))

    none = F.lit(None).cast("string")
    found = [errors(missing, NO_PRICE, "market", "sku_code", F.col("week")), errors(service, RETIRED, "r_market", "code", none),
             errors(french, RETIRED, "r_market", "code", none), errors(imported, RETIRED, "instance", "code", none)]
    # Counted in two steps, so that a staple used by most recipes is spread over many tasks first.
    recipes = (reduce(DataFrame.unionByName, found).where("sku_code is not null")
               .groupBy("market", "error", "sku_code", "unique_recipe_code").agg(F.min("week").alias("week")))
    return recipes.groupBy("market", "error", "sku_code").agg(F.count("unique_recipe_code").alias("recipes"),
                                                              F.min("week").alias("first_week"))
