"""Runs that go on after a failure, and releases that replace each other whole."""
from __future__ import annotations

import os

import pytest

from larder import jobs, session
from larder.sources import releases


def test_a_run_goes_on_at_the_table_that_failed(spark, tmp_path):
    folder, built = str(tmp_path), []

    def table(name, rows, fails=False):
        def build():
            built.append(name)
            df = spark.range(rows).selectExpr("id", "if(id % 2 = 0, 'x', null) as part")
            return df.selectExpr("id", "raise_error('made to fail') as part") if fails else df
        return build

    run = releases.Run(spark, folder, ["monday"])
    run.keep("first", table("first", 5), ["part"])
    with pytest.raises(Exception, match="made to fail"):
        run.keep("second", table("second", 5, fails=True))
    assert releases.current_release(spark, folder) is None
    assert len([n for n in os.listdir(run.store.folder) if not n.startswith((".", "finished-"))]) == 1

    again = releases.Run(spark, folder, ["monday"])
    again.keep("first", table("first", 9), ["part"])
    again.keep("second", table("second", 0))
    again.publish()
    again.publish()
    assert built == ["first", "second", "second"]
    release = releases.current_release(spark, folder)
    assert release.read("first").orderBy("id").collect() == table("", 5)().collect()
    assert release.read("second").count() == 0 and release.read("second").columns == ["id", "part"]

    other = releases.Run(spark, folder, ["tuesday"])
    other.keep("first", table("first", 3))
    # Not complete yet, so readers still see all of the earlier release.
    assert releases.current_release(spark, folder).read("first").count() == 5
    other.publish()
    assert releases.current_release(spark, folder).read("first").count() == 3
    again.publish()
    assert releases.current_release(spark, folder).read("first").count() == 5


def test_the_input_is_known_by_its_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    before = releases.input_state(spark, [path, str(tmp_path / "absent")])
    assert before and before == releases.input_state(spark, [path])
    spark.range(1).write.mode("append").parquet(path)
    assert releases.input_state(spark, [path]) != before


def test_the_dashboard_is_refreshed_as_a_whole(spark, sf0001, tmp_path, monkeypatch):
    out, failed = str(tmp_path / "dashboard"), []
    shared = os.path.join(session.shared_dir(spark).replace("file:", ""), "larder-output")
    os.makedirs(shared, exist_ok=True)
    left = set(os.listdir(shared))
    real = jobs.missing_static_prices

    def fails_once(*args):
        if not failed:
            failed.append(1)
            raise OSError("made to fail")
        return real(*args)

    monkeypatch.setattr(jobs, "missing_static_prices", fails_once)
    with pytest.raises(OSError):
        jobs.dashboard_refresh(spark, sf0001, out)
    assert releases.current_release(spark, out) is None
    monkeypatch.setattr(jobs, "recipe_pool", lambda *a, **k: pytest.fail("the pool was finished"))
    got = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, sf0001, out).collect()}
    monkeypatch.undo()
    assert set(os.listdir(shared)) == left
    release = releases.current_release(spark, out)
    pool = release.read("recipe_pool")
    assert got == {"recipe_pool": pool.count(), "missing_static_prices": real(spark, sf0001).count(),
                   "inactive_skus": release.read("inactive_skus").count()} and min(got.values()) > 0
    assert sorted(map(repr, pool.collect())) == sorted(map(repr, jobs.recipe_pool(spark, sf0001).collect()))
