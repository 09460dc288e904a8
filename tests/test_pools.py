"""Hand-computed cases of the market pools on small tables built here."""
from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from larder import jobs
from larder.sources.schemas import TABLES

WEEK = "2023-W35"
LOADED = dt.datetime(2023, 5, 1, 10, 0)


def make(spark, name, rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def recipe(id_, market, code, family, version, **kw):
    row = dict(id=id_, market=market, unique_recipe_code=code, recipe_code=family,
               version=version, status="Ready for Menu Planning", is_default=True,
               title=f"Title {code}", primary_protein="Beef - Mince", updated_at=LOADED,
               fk_imported_at=20230501, hands_on_time="10", hands_on_time_max="15",
               hands_off_time="20.5", hands_off_time_max="0", target_products="Meal")
    row.update(kw)
    return row


def line(recipe_id, market, segment, sku_id, code, size, picks, name="salt"):
    return dict(recipe_id=recipe_id, market=market, segment_name=segment, culinarysku_id=sku_id,
                code=code, name=name, size=size, pick_count=Decimal(picks))


def sku(id_, market, code, status="Active"):
    return dict(id=id_, market=market, code=code, status=status)


def price(sku_id, centre, value):
    return dict(culinary_sku_id=sku_id, distribution_center=centre, week=WEEK,
                price=None if value is None else Decimal(value))


def test_whole_report_is_each_pool_deduplicated_and_appended(spark, sf001):
    got = Counter(tuple(r) for r in jobs.recipe_pool(spark, sf001).collect())
    want = Counter()
    for job in (jobs.pool_dkse, jobs.pool_es, jobs.pool_fr, jobs.pool_gb, jobs.pool_ie,
                jobs.pool_it, jobs.pool_ca, jobs.pool_dach):
        want.update(tuple(r) for r in job(spark, sf001).collect())
    assert sum(got.values()) > 0
    assert got == want
