"""Values that recipes and ingredients lack, and the prices proposed for them."""
from __future__ import annotations

from decimal import Decimal

from larder import jobs
from larder.plans import gaps
from test_pools import make
from test_report_cases import READY, rows

FULL = dict(title="Soup", primary_protein="Beef", primary_starch="Rice", primary_vegetable="Leek", cuisine="Thai", dish_type=" ",
            hands_on_time="20 min", image_url="x.png")


def test_fields_without_a_usable_value_are_named(spark):
    def recipe(id_, code, **kw):
        return dict(id=id_, market="it", unique_recipe_code=code, status=READY.upper()) | FULL | kw

    service = [recipe("r1", "A-1"), recipe("r2", "B-1", title="", cuisine=None, image_url="N/A", hands_on_time="soon"),
               recipe("r3", "B-1", title="Stew", hands_on_time=None, cuisine=None, image_url=""), recipe("r4", "C-1", status="Draft", title=None)]
    catalog = [dict(id=i, country="CA", uniquerecipecode=code, status=READY, nutritionalinfo2p=n,
                    **{gaps.CATALOG_NAMES.get(k, k.replace("_", "")): v for k, v in FULL.items()})
               for i, code, n in ((1, "D-1", 1), (2, "E-1", 2), (3, "F-1", None))]
    energy = lambda id_, value, segment="IT": dict(recipe_id=id_, market="it", segment=segment, energy=value)
    got = gaps.recipe_data_gaps(
        make(spark, "recipes", service),
        make(spark, "nutrition", [energy("r1", 1.0), energy("r2", float("nan")), energy("r3", 5.0, "XX"), energy("r3", 0.0)]),
        make(spark, "recipe_steps", [dict(recipe_id="r1", market="it", description="Cook"), dict(recipe_id="r2", market="it", description="")]),
        make(spark, "recipe_catalog", catalog),
        make(spark, "snap_nutrition", [dict(id=1, instance="CA", fk_imported_at=1, kilo_calories=4.0),
                                       dict(id=2, instance="DACH", fk_imported_at=1, kilo_calories=4.0)]))
    assert rows(got, "country", "unique_recipe_code", "field") == sorted(
        [("IT", "B-1", f) for f in ("cuisine", "image_url", "hands_on_time", "calories", "steps")]
        + [("CA", "E-1", "calories"), ("CA", "F-1", "calories")], key=repr)


def test_odd_tables(spark, odd):
    for job, key in ((jobs.missing_price_proposals, ["market", "week", "sku_code"]),
                     (jobs.recipe_data_gaps, ["country", "unique_recipe_code", "field"])):
        got = job(spark, odd).select(*key).collect()
        assert got and len(set(got)) == len(got)
