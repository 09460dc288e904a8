from __future__ import annotations
from larder.__main__ import reports


def test_every_registered_report_is_runnable_by_name():
    names = reports()
    assert {"recipe_pool", "missing_static_prices", "inactive_skus", "pool_gb"} <= set(names)
    assert all(not n.startswith("_") for n in names)
