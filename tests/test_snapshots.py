from __future__ import annotations

import datetime as dt

import pytest
from larder.functions.numbers import duration_label


def test_duration_labels(spark):
    vals = ["20-30", "5", "120", "120 min", "5-10", "abc", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(duration_label("t", 99.0)).collect()]
    assert got == [20.0, 99.0, 120.0, 12.0, 99.0, None, 99.0, 99.0]
