"""What is left out of the reports and has to be mended: recipes, ingredients, and changed costs."""
from __future__ import annotations

from decimal import Decimal

import pytest

from larder import jobs
from oracle import normalise
from test_report_cases import  rows


def excluded(df):
    return {r.unique_recipe_code: r.rules for r in df.collect()}


def test_unpriced_lines_give_the_market_reports(spark, odd):
    markets = [getattr(jobs, f"missing_prices_{m}")(spark, odd) for m in ("dkse", "fr", "gb", "it", "ca", "dach")]
    apart = sum((normalise(map(tuple, df.collect())) for df in markets), start=normalise([]))
    assert normalise(map(tuple, jobs.missing_static_prices(spark, odd).collect())) == apart and apart


def test_missing_prices_read_the_lines_once(spark, odd):
    plan = jobs.missing_static_prices(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sku_code") and plan.count("Relation [market") <= 2
