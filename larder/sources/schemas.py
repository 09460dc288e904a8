"""Explicit schemas of every input table.

Tables are read with these schemas instead of letting Spark infer them, so a
file that drifts (a renamed or retyped column) fails loudly at the scan rather
than producing a silently different report.  Money and quantities are exact
decimals; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECIPES = _struct(
    ("id", S), ("market", S), ("unique_recipe_code", S), ("recipe_code", S),
    ("version", I), ("status", S), ("is_default", B), ("title", S), ("subtitle", S),
    ("recipe_type", S), ("target_preferences", S), ("target_products", S), ("tags", S),
    ("cuisine", S), ("dish_type", S), ("primary_protein", S), ("main_protein", S),
    ("protein_cut", S), ("primary_starch", S), ("main_starch", S), ("primary_vegetable", S),
    ("main_vegetable", S), ("hands_on_time", S), ("hands_on_time_max", S),
    ("hands_off_time", S), ("hands_off_time_max", S), ("created_by", S), ("image_url", S),
    ("updated_at", TS), ("fk_imported_at", I),
)

PICKLIST = _struct(
    ("recipe_id", S), ("market", S), ("segment_name", S), ("culinarysku_id", S),
    ("code", S), ("name", S), ("size", I), ("pick_count", MONEY),
)

SKUS = _struct(("id", S), ("market", S), ("code", S), ("status", S))

STATIC_PRICES = _struct(
    ("culinary_sku_id", S), ("distribution_center", S), ("week", S), ("price", MONEY),
)

NUTRITION = _struct(
    ("recipe_id", S), ("market", S), ("segment", S), ("country", S),
    ("fats", D), ("sugars", D), ("salt", D), ("energy", D), ("carbs", D), ("proteins", D),
)

RECIPE_STEPS = _struct(("recipe_id", S), ("market", S), ("description", S), ("step_index", I))

RECIPE_USAGE = _struct(
    ("recipe_code", S), ("market", S), ("region_code", S), ("last_used", S),
    ("absolute_last_used", S), ("last_used_running_week", I), ("next_used_running_week", I),
)

ALLERGEN_LOG = _struct(
    ("recipe_id", S), ("market", S), ("unique_recipe_code", S), ("previous_allergens", S),
    ("current_allergens", S), ("change_in_culinary_sku", S), ("allergen_added", S),
    ("allergen_removed", S), ("updated_at", S),
)

PRICED_PICKLIST = _struct(
    ("market", S), ("week", S), ("recipe_code", S), ("unique_recipe_code", S),
    ("recipe_status", S), ("title", S), ("is_default", B), ("sku_code", S),
    ("display_name", S), ("sku_status", S), ("price", MONEY),
)

SKU_DETAILS = _struct(("sku_code", S), ("sku_name", S), ("sku_status", S))

RECIPE_CATALOG = _struct(
    ("id", L), ("country", S), ("uniquerecipecode", S), ("mainrecipecode", S),
    ("version", S), ("versionused", S), ("status", S), ("title", S), ("subtitle", S),
    ("primaryprotein", S), ("primarystarch", S), ("primaryvegetable", S), ("primaryfruit", S),
    ("cuisine", S), ("dishtype", S), ("handsontime", S), ("totaltime", S), ("author", S),
    ("lastused", S), ("absolutelastused", S), ("isdefault", B), ("mainimageurl", S),
    ("nutritionalinfo2p", L),
)

# Snapshot tables.  Every row carries the instance (CA or DACH) and the
# yyyyMMdd stamp of the import it came from; only the newest import counts.
_SNAP = (("instance", S), ("fk_imported_at", I))

SNAP_RECIPES = _struct(
    ("id", L), ("unique_recipe_code", S), ("product_type_id", L), ("cost_id", L), *_SNAP,
)
SNAP_COSTS = _struct(
    ("id", L), ("cost_2p", MONEY), ("cost_3p", MONEY), ("cost_4p", MONEY), *_SNAP,
)
SNAP_NUTRITION = _struct(
    ("id", L), ("fats", D), ("sugars", D), ("salt", D), ("kilo_calories", D),
    ("carbohydrates", D), ("proteins", D), *_SNAP,
)
SNAP_PRODUCT_TYPES = _struct(("id", L), ("name", S), *_SNAP)
SNAP_INGREDIENT_GROUPS = _struct(("id", L), ("recipe_id", L), *_SNAP)
SNAP_RECIPE_SKUS = _struct(
    ("group_id", L), ("sku_id", L), ("centre_id", L),
    ("quantity_to_order_2p", MONEY), ("quantity_to_order_4p", MONEY), *_SNAP,
)
SNAP_SKUS = _struct(("id", L), ("code", S), ("display_name", S), ("status", S), *_SNAP)
SNAP_LABELS = _struct(("id", L), ("name", S), *_SNAP)
SNAP_LABEL_MAP = _struct(("recipe_id", L), ("label_id", L), *_SNAP)

# Tables that are stored together in snap_details, by their rows' kind.
DETAIL_KINDS = {
    "snap_costs": "cost", "snap_nutrition": "nutrition", "snap_product_types": "product_type",
    "snap_preferences": "preference", "snap_preference_map": "preference_map",
    "snap_hq_tags": "hq_tag", "snap_hq_tag_map": "hq_tag_map",
    "snap_tags": "tag", "snap_tag_map": "tag_map",
}

TABLES: dict[str, T.StructType] = {
    "recipes": RECIPES,
    "picklist": PICKLIST,
    "skus": SKUS,
    "static_prices": STATIC_PRICES,
    "nutrition": NUTRITION,
    "recipe_steps": RECIPE_STEPS,
    "recipe_usage": RECIPE_USAGE,
    "allergen_log": ALLERGEN_LOG,
    "priced_picklist": PRICED_PICKLIST,
    "sku_details": SKU_DETAILS,
    "recipe_catalog": RECIPE_CATALOG,
    "snap_recipes": SNAP_RECIPES,
    "snap_costs": SNAP_COSTS,
    "snap_nutrition": SNAP_NUTRITION,
    "snap_product_types": SNAP_PRODUCT_TYPES,
    "snap_ingredient_groups": SNAP_INGREDIENT_GROUPS,
    "snap_recipe_skus": SNAP_RECIPE_SKUS,
    "snap_skus": SNAP_SKUS,
    "snap_preferences": SNAP_LABELS,
    "snap_preference_map": SNAP_LABEL_MAP,
    "snap_hq_tags": SNAP_LABELS,
    "snap_hq_tag_map": SNAP_LABEL_MAP,
    "snap_tags": SNAP_LABELS,
    "snap_tag_map": SNAP_LABEL_MAP,
}
