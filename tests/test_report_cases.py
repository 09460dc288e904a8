"""Small cases of the reports, worked out by hand from what each report promises."""
from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from larder import jobs, session
from larder.plans import  prices
from larder.sources.tables import Tables
from test_pools import make, price, sku


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_prices_are_means_over_the_weeks(spark):
    def at(id_, centre, week, value):
        return dict(price(id_, centre, value), week=week)
    table = make(spark, "static_prices", [
        at("k1", "GR", "2023-W32", "1"), at("k1", "GR", "2023-W42", "2"), at("k1", "GR", "2023-W43", "90"),
        at("k1", "GR", "2023-W35", None), at("k2", "OA", "2023-W35", "4"), at("k3", "OA", "2023-W35", "6")])
    skus = make(spark, "skus", [sku("k1", "gb", "S1"), sku("k2", "ca", "S1"), sku("k3", "ca", "S1", "Inactive")])
    by_centre = prices.sku_price_by_centre(table, skus)
    assert rows(by_centre, "market", "distribution_center", "code", "price") == [("gb", "GR", "S1", Decimal("1.5"))]
    later = prices.sku_price_by_centre(table, skus, ("2023-W43", "2023-W43"))
    assert rows(later, "price") == [(Decimal("90"),)]
    by_status = prices.sku_price_by_status(table, skus)
    assert rows(by_status, "code", "status", "price") == [("S1", "Active", Decimal(4)), ("S1", "Inactive", Decimal(6))]


def priced(market, code, status, title="Soup", sku_code="S1", value=None, week="2023-W30", **kw):
    row = dict(market=market, week=week, recipe_code=code.split("-")[0], unique_recipe_code=code, recipe_status=status,
               title=title, is_default=True, sku_code=sku_code, display_name="salt", sku_status="Active", price=value)
    return row | kw


READY = "Ready for Menu Planning"


def test_shuffle_count_follows_each_job(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        small = session.size_shuffles(spark, 1)
        assert session.size_shuffles(spark, 1024 ** 4) == 8192 > small
        spark.conf.set(key, "5")
        assert session.size_shuffles(spark, 1024 ** 4) is None
    finally:
        spark.conf.set(key, before)


def test_missing_tables_stop_the_pool_and_catalog_tables_are_read(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Tables(spark, str(tmp_path)).get("snap_recipes")
    details = make(spark, "sku_details", [dict(sku_code="A", sku_name="apple", sku_status="Inactive")])
    spark.sql("CREATE DATABASE IF NOT EXISTS larder_case")
    details.write.mode("overwrite").saveAsTable("larder_case.sku_details")
    try:
        assert rows(jobs.inactive_skus(spark, "catalog:larder_case"), "iskunames") == [("apple",)]
    finally:
        spark.sql("DROP DATABASE larder_case CASCADE")
