"""Fields that recipes still lack when they are ready to be planned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.plans.recipes import market_nutrition

READY = "ready for menu planning"
# Text fields, and their names in the catalogue where these are more than the name without underscores.
TEXT_FIELDS = ("title", "primary_protein", "primary_starch", "primary_vegetable", "cuisine", "dish_type", "hands_on_time",
               "image_url")
CATALOG_NAMES = {"image_url": "mainimageurl"}


def _filled(column: str, field: str) -> Column:
    text = F.col(column)
    usable = text.isNotNull() & ~text.isin("", "N/A")
    return F.coalesce(usable & text.rlike("[0-9]") if field == "hands_on_time" else usable, F.lit(False)).alias(field)


def _energy(column: str) -> Column:
    return (F.col(column) > 0) & ~F.isnan(column)


def recipe_data_gaps(recipes: DataFrame, nutrition: DataFrame, steps: DataFrame, catalog: DataFrame,
                     snap_nutrition: DataFrame) -> DataFrame:
    """One row per recipe code that is ready for planning and ``field`` without a usable value.

    Several rows of one code fill each other's gaps.  ``snap_nutrition`` is the newest
    import of each instance; cooking steps are known for service recipes only.
    """
    ready = F.lower("status") == READY
    fed = market_nutrition(nutrition).where(_energy("energy")).select(F.col("recipe_id").alias("id"), F.lit(True).alias("fed")).distinct()
    told = steps.where("description <> ''").select(F.col("recipe_id").alias("id"), F.lit(True).alias("told")).distinct()
    service = (recipes.where(ready)
               .select("id", F.upper("market").alias("country"), "unique_recipe_code", *(_filled(f, f) for f in TEXT_FIELDS))
               .join(fed, "id", "left").join(told, "id", "left")
               .withColumns({"calories": F.coalesce("fed", F.lit(False)), "steps": F.coalesce("told", F.lit(False))})
               .drop("id", "fed", "told"))
    measured = snap_nutrition.where(_energy("kilo_calories")).select(
        F.col("instance").alias("country"), F.col("id").alias("nutritionalinfo2p"), F.lit(True).alias("fed")).distinct()
    imported = (catalog.where(ready)
                .select("country", "nutritionalinfo2p", F.col("uniquerecipecode").alias("unique_recipe_code"),
                        *(_filled(CATALOG_NAMES.get(f, f.replace("_", "")), f) for f in TEXT_FIELDS))
                .join(measured, ["country", "nutritionalinfo2p"], "left")
                .withColumns({"calories": F.coalesce("fed", F.lit(False)), "steps": F.lit(None).cast("boolean")})
                .drop("nutritionalinfo2p", "fed"))
    fields = (*TEXT_FIELDS, "calories", "steps")
    codes = service.unionByName(imported).groupBy("country", "unique_recipe_code").agg(*(F.max(f).alias(f) for f in fields))
    lacking = F.array_compact(F.array(*(F.when(~F.col(f), F.lit(f)) for f in fields)))
    return codes.select("country", "unique_recipe_code", F.explode(lacking).alias("field"))
