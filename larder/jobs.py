"""Runnable jobs: one function per report or dataset, taking ``(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``.  Each
job reads the tables it needs with their declared schemas, builds the plan
from :mod:`larder.plans` and returns a lazy DataFrame; nothing runs until the
caller acts on it.  Jobs that publish a report write it to a fresh folder
under the session's shared checkpoint folder and return the rows read back
from that folder.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import session
from larder.operators.ranking import latest_snapshot
from larder.plans import missing_prices as mp
from larder.plans import actions, gaps, picklists, pools, prices, recipes, skus, snapshots
from larder.sources import releases, sinks
from larder.sources.schemas import TABLES
from larder.sources.tables import CATALOG, Tables, table_path


Weeks = tuple[str, str]


def _tables(spark: SparkSession, root: str, tables: Tables | None = None) -> Tables:
    session.tune(spark)
    if not root.startswith(CATALOG):
        # Sized from the tables this library reads under ``root``.
        paths = {table_path(root, name) for name in TABLES}
        session.size_shuffles(spark, sum(session.path_bytes(spark, path) for path in paths))
    return tables if tables is not None else Tables(spark, root)


def inactive_skus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Inactive-ingredient sheet, written as a CSV folder and read back."""
    t = _tables(spark, root)
    out = out or session.fresh_output_dir(spark, "inactive_skus")
    sinks.export_csv(skus.inactive_skus(t.sku_details), out)
    return sinks.read_csv(spark, out, skus.INACTIVE_SKUS_SCHEMA)


def sku_price_by_centre(spark: SparkSession, root: str,
                        weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Mean static price per SKU market, centre and code over the costing weeks."""
    t = _tables(spark, root)
    return prices.sku_price_by_centre(t.static_prices, t.skus, weeks)


def sku_price_by_status(spark: SparkSession, root: str,
                        weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """CA mean static price per SKU code and status over the costing weeks."""
    t = _tables(spark, root)
    return prices.sku_price_by_status(t.static_prices, t.skus, weeks)


def recipe_master(spark: SparkSession, root: str) -> DataFrame:
    """Distinct service recipe rows, load stamps included."""
    return recipes.recipe_master(_tables(spark, root).recipes)


def newest_recipe_versions(spark: SparkSession, root: str) -> DataFrame:
    """Service recipes of the highest version in each family and market."""
    return recipes.newest_recipe_versions(recipes.recipe_master(_tables(spark, root).recipes))


def recipe_step_text(spark: SparkSession, root: str) -> DataFrame:
    """Cooking steps of each service recipe joined into one text."""
    t = _tables(spark, root)
    return recipes.recipe_step_text(recipes.recipe_master(t.recipes, CODES), t.recipe_steps)


def market_nutrition(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition rows that the service-market pools use."""
    return recipes.market_nutrition(_tables(spark, root).nutrition)


def usage_service(spark: SparkSession, root: str) -> DataFrame:
    """Family usage weeks for IT, IE, ES, FR and GB."""
    return recipes.usage_service(_tables(spark, root).recipe_usage)


def usage_dkse(spark: SparkSession, root: str) -> DataFrame:
    """DKSE family usage weeks with the gap between last and next use."""
    return recipes.usage_dkse(_tables(spark, root).recipe_usage)


def allergen_changes(spark: SparkSession, root: str) -> DataFrame:
    """Allergen changes of the newest upload with a change label."""
    return recipes.allergen_changes(_tables(spark, root).allergen_log)


def total_minutes_ie(spark: SparkSession, root: str) -> DataFrame:
    """Hands-on and total cooking minutes of IE recipes."""
    times = ("market", "hands_on_time", "hands_on_time_max", "hands_off_time", "hands_off_time_max")
    return recipes.total_minutes_ie(recipes.recipe_master(_tables(spark, root).recipes, times))


def recipe_version_from_code(spark: SparkSession, root: str) -> DataFrame:
    """Version number of each priced-picklist recipe code."""
    return mp.recipe_versions(_tables(spark, root).priced_picklist)


def price_groups_latest(spark: SparkSession, root: str) -> DataFrame:
    """SKU lists of the newest eligible recipe version per week, five markets."""
    return mp.price_groups_latest(_tables(spark, root).priced_picklist)


def price_groups_dach(spark: SparkSession, root: str) -> DataFrame:
    """SKU lists of every DACH recipe version the catalogue allows, per week."""
    t = _tables(spark, root)
    return mp.price_groups_dach(t.priced_picklist, t.recipe_catalog)


def missing_static_prices(spark: SparkSession, root: str,
                          weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """Recipe weeks with unpriced active SKUs over six markets."""
    t = _tables(spark, root)
    return mp.missing_static_prices(t.priced_picklist, t.recipe_catalog, weeks)


def missing_prices_dkse(spark: SparkSession, root: str,
                        weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """DKSE recipe weeks with unpriced active SKUs, newest eligible version."""
    return mp.missing_prices_market(_tables(spark, root).priced_picklist, "dkse", weeks)


def missing_prices_fr(spark: SparkSession, root: str,
                        weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """FR recipe weeks with unpriced active SKUs, newest eligible version."""
    return mp.missing_prices_market(_tables(spark, root).priced_picklist, "fr", weeks)


def missing_prices_gb(spark: SparkSession, root: str,
                        weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """GB recipe weeks with unpriced active SKUs, newest eligible version."""
    return mp.missing_prices_market(_tables(spark, root).priced_picklist, "gb", weeks)


def missing_prices_it(spark: SparkSession, root: str,
                        weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """IT recipe weeks with unpriced active SKUs, newest ready version."""
    return mp.missing_prices_market(_tables(spark, root).priced_picklist, "it", weeks)


def missing_prices_ca(spark: SparkSession, root: str,
                        weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """CA recipe weeks with unpriced active SKUs, newest eligible version."""
    return mp.missing_prices_market(_tables(spark, root).priced_picklist, "ca", weeks)


def missing_prices_dach(spark: SparkSession, root: str,
                        weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """DACH recipe weeks with unpriced active SKUs, versions the catalogue allows."""
    t = _tables(spark, root)
    return mp.missing_prices(mp.price_groups_dach(t.priced_picklist, t.recipe_catalog), weeks)


# Recipe columns that picklist lines and cooking steps are joined to.
CODES = ("market", "unique_recipe_code")


def _service(spark: SparkSession, root: str):
    t = _tables(spark, root)
    return t, recipes.recipe_master(t.recipes)


def _lines(spark: SparkSession, root: str):
    t = _tables(spark, root)
    master = recipes.recipe_master(t.recipes, CODES)
    return t, master, picklists.recipe_lines(master, t.picklist)


def _picklist_cost(spark: SparkSession, root: str, market: str,
                   weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    t, _, lines = _lines(spark, root)
    price = prices.sku_price_by_centre(t.static_prices, t.skus, weeks)
    return picklists.picklist_cost(lines, t.skus, price, picklists.COST_SPECS[market])


def picklist_cost_dkse(spark: SparkSession, root: str,
                       weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Per DKSE recipe and serving size: SKU lists, distinct count and cost."""
    return _picklist_cost(spark, root, "dkse", weeks)


def picklist_cost_es(spark: SparkSession, root: str,
                       weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Per ES recipe: SKU lists, distinct count and cost per serving size."""
    return _picklist_cost(spark, root, "es", weeks)


def picklist_cost_ie(spark: SparkSession, root: str,
                       weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Per IE recipe: SKU lists, distinct count and cost per serving size."""
    return _picklist_cost(spark, root, "ie", weeks)


def picklist_cost_fr(spark: SparkSession, root: str,
                       weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Per FR recipe: SKU lists and cost per serving size, SKUs of beneluxfr."""
    return _picklist_cost(spark, root, "fr", weeks)


def picklist_cost_gb(spark: SparkSession, root: str,
                       weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Per GB recipe: two-serving SKU lists and cost."""
    return _picklist_cost(spark, root, "gb", weeks)


def picklist_cost_it(spark: SparkSession, root: str,
                       weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """Per IT recipe: SKU lists, distinct count and cost per serving size."""
    return _picklist_cost(spark, root, "it", weeks)


def two_serving_skus(spark: SparkSession, root: str) -> DataFrame:
    """Two-serving SKU names, statuses and distinct count per service recipe."""
    t, _, lines = _lines(spark, root)
    return picklists.two_serving_skus(lines, t.skus)


def two_serving_skus_fr(spark: SparkSession, root: str) -> DataFrame:
    """Two-serving SKU names, statuses and count per FR recipe."""
    t, _, lines = _lines(spark, root)
    return picklists.two_serving_skus_fr(lines, t.skus)


def retired_skus_service(spark: SparkSession, root: str) -> DataFrame:
    """Inactive or archived ingredients per service recipe."""
    t, _, lines = _lines(spark, root)
    return picklists.retired_skus_service(lines, t.skus)


def retired_skus_fr(spark: SparkSession, root: str) -> DataFrame:
    """Inactive or archived ingredients per FR recipe."""
    t, _, lines = _lines(spark, root)
    return picklists.retired_skus_fr(lines, t.skus)


def eligible_latest_dkse(spark: SparkSession, root: str,
                         weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """DKSE default, costed recipes with a protein, newest version per family."""
    t, master = _service(spark, root)
    return picklists.eligible_latest_dkse(master, _picklist_cost(spark, root, "dkse", weeks))


def latest_recipe_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest import of recipe snapshots per instance."""
    return snapshots.latest_recipe_snapshot(_tables(spark, root).snap_recipes)


def catalog_protein_parts(spark: SparkSession, root: str) -> DataFrame:
    """Main protein and cut from the catalogue's protein label."""
    return snapshots.catalog_protein_parts(_tables(spark, root).recipe_catalog)


def catalog_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """DACH cooking-time labels in minutes."""
    return snapshots.catalog_time_labels(_tables(spark, root).recipe_catalog)


def catalog_version_rank(spark: SparkSession, root: str) -> DataFrame:
    """Version rank of each catalogue recipe within family, country and suffix class."""
    return snapshots.catalog_version_rank(_tables(spark, root).recipe_catalog)


# --- Snapshot datasets and the recipe pool ---------------------------------
#
# These jobs also take ``tables``: a :class:`Tables` holding tables that do not
# live under ``root``.  ``weeks`` is the range of weeks whose prices cost the
# recipes.


def _snapshots(t: Tables) -> snapshots.Snapshots:
    return snapshots.Snapshots.newest({n: t.get(n) for n in snapshots.SNAPSHOT_TABLES})


def _service_inputs(t: Tables, materialize: bool = False, written: list[str] | None = None,
                    weeks: Weeks = prices.COSTING_WEEKS) -> pools.ServiceInputs:
    return pools.ServiceInputs.build(t.recipes, t.picklist, t.skus, t.static_prices,
                                     t.nutrition, t.recipe_usage, t.recipe_steps,
                                     t.allergen_log, _keeper(t, materialize, written), weeks)


def _keeper(t: Tables, materialize: bool, written: list[str] | None = None):
    if not materialize:
        return None
    return lambda df, name, by=(): session.materialize(t.spark, df, name, by, written)


def _snapshot_inputs(t: Tables, service: pools.ServiceInputs | None = None,
                     materialize: bool = False, written: list[str] | None = None,
                     weeks: Weeks = prices.COSTING_WEEKS) -> pools.SnapshotInputs:
    if service is None:
        master = recipes.recipe_master(t.recipes, CODES)
        steps = recipes.recipe_step_text(master, t.recipe_steps)
        allergens = recipes.allergen_changes(t.allergen_log)
    else:
        steps, allergens = service.steps, service.allergens
    return pools.SnapshotInputs.build(
        t.recipe_catalog, _snapshots(t), prices.sku_price_by_status(t.static_prices, t.skus, weeks),
        steps, allergens, _keeper(t, materialize, written))


def bom_cost_ca(spark: SparkSession, root: str, tables: Tables | None = None,
                weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """CA bill-of-materials SKU lists, count and two- and four-serving cost per recipe."""
    t = _tables(spark, root, tables)
    return snapshots.bom_cost_ca(_snapshots(t),
                                 prices.sku_price_by_status(t.static_prices, t.skus, weeks))


def bom_summary_dach(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    """DACH bill-of-materials SKU lists, count and total picks per recipe."""
    return snapshots.bom_summary_dach(_snapshots(_tables(spark, root, tables)))


def recipe_labels_snapshot(spark: SparkSession, root: str,
                           tables: Tables | None = None) -> DataFrame:
    """HQ tags, preferences and tags per snapshot instance and recipe code."""
    snap = _snapshots(_tables(spark, root, tables))
    keys = ["instance", "uniquerecipecode"]
    hq = snapshots.recipe_labels(snap.recipes, snap.hq_tag_map, snap.hq_tags)
    pf = snapshots.recipe_labels(snap.recipes, snap.preference_map, snap.preferences)
    tg = snapshots.recipe_labels(snap.recipes, snap.tag_map, snap.tags)
    return (hq.withColumnRenamed("name", "hqtag")
            .join(pf.withColumnRenamed("name", "preference"), keys, "full")
            .join(tg.withColumnRenamed("name", "tag"), keys, "full"))


def recipe_product_types(spark: SparkSession, root: str,
                         tables: Tables | None = None) -> DataFrame:
    """Product type names per snapshot instance and recipe code."""
    snap = _snapshots(_tables(spark, root, tables))
    return snapshots.recipe_product_types(snap.recipes, snap.product_types)


def retired_skus_snapshot(spark: SparkSession, root: str,
                          tables: Tables | None = None) -> DataFrame:
    """Retired SKU codes and names per snapshot instance and recipe."""
    return snapshots.retired_skus_snapshot(_snapshots(_tables(spark, root, tables)))


def _service_pool(spark: SparkSession, root: str, market: str, weeks: Weeks) -> DataFrame:
    t = _tables(spark, root)
    return pools.service_pool(_service_inputs(t, weeks=weeks), pools.SERVICE_POOLS[market])


def pool_dkse(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """DKSE pool in the 49 report columns."""
    return _service_pool(spark, root, "dkse", weeks)


def pool_es(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """ES pool in the 49 report columns."""
    return _service_pool(spark, root, "es", weeks)


def pool_fr(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """FR pool in the 49 report columns."""
    return _service_pool(spark, root, "fr", weeks)


def pool_gb(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """GB pool in the 49 report columns."""
    return _service_pool(spark, root, "gb", weeks)


def pool_ie(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """IE pool in the 49 report columns."""
    return _service_pool(spark, root, "ie", weeks)


def pool_it(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """IT pool in the 49 report columns."""
    return _service_pool(spark, root, "it", weeks)


def pool_ca(spark: SparkSession, root: str, tables: Tables | None = None,
            weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """CA pool in the 49 report columns."""
    return pools.snapshot_pool(_snapshot_inputs(_tables(spark, root, tables), weeks=weeks),
                               "CA")


def pool_dach(spark: SparkSession, root: str, tables: Tables | None = None,
            weeks: Weeks = prices.COSTING_WEEKS) -> DataFrame:
    """DACH pool in the 49 report columns."""
    return pools.snapshot_pool(_snapshot_inputs(_tables(spark, root, tables), weeks=weeks),
                               "DACH")


def recipe_pool(spark: SparkSession, root: str, tables: Tables | None = None,
                written: list[str] | None = None, weeks: Weeks = prices.COSTING_WEEKS,
                markets: tuple[str, ...] = pools.POOL_MARKETS) -> DataFrame:
    """The pools of ``markets``, all eight unless fewer are named, as one report.

    The snapshot tables are read only for CA and DACH.  The shared datasets are written under the shared folder first; their
    folders are appended to ``written`` when it is given.
    """
    t = _tables(spark, root, tables)
    # The service and snapshot datasets are independent Spark jobs; building
    # them side by side keeps the cluster busy.  The snapshot pools then take
    # the service pools' written steps and allergen changes.
    with ThreadPoolExecutor(max_workers=2) as pool:
        service_job = pool.submit(_service_inputs, t, True, written, weeks)
        if not {"ca", "dach"} & set(markets):
            return pools.recipe_pool(service_job.result(), None, markets)
        snapshot_job = pool.submit(_snapshot_inputs, t, None, True, written, weeks)
        service, snapshot = service_job.result(), snapshot_job.result()
    snapshot = dataclasses.replace(snapshot, steps=service.steps, allergens=service.allergens)
    return pools.recipe_pool(service, snapshot, markets)


def pool_exclusions(spark: SparkSession, root: str, weeks: Weeks = prices.COSTING_WEEKS,
                    markets: tuple[str, ...] = pools.POOL_MARKETS) -> DataFrame:
    """Recipe versions that the pool leaves out, with the rules of their market that rejected them."""
    t = _tables(spark, root)
    service = _service_inputs(t, weeks=weeks)
    snapshot = _snapshot_inputs(t, service, weeks=weeks) if {"ca", "dach"} & set(markets) else None
    return pools.pool_exclusions(service, snapshot, markets)


def ingredient_actions(spark: SparkSession, root: str, weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """Ingredients to mend: unpriced ones and retired ones in recipes, with the recipes affected."""
    t, _, lines = _lines(spark, root)
    missing = mp.missing_lines(t.priced_picklist, t.recipe_catalog, weeks)
    return actions.ingredient_actions(missing, lines, t.skus, _snapshots(t))


def missing_price_proposals(spark: SparkSession, root: str, weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """The latest known price of each ingredient and week that the missing-price report names."""
    t = _tables(spark, root)
    missing = mp.missing_lines(t.priced_picklist, t.recipe_catalog, weeks)
    return mp.price_proposals(missing, t.static_prices, t.skus, weeks)


def recipe_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fields without a usable value, for every recipe that is ready for menu planning."""
    t = _tables(spark, root)
    newest = latest_snapshot(t.snap_nutrition)
    return gaps.recipe_data_gaps(t.recipes, t.nutrition, t.recipe_steps, t.recipe_catalog, newest)


def recipe_cost_change(spark: SparkSession, root: str, before: Weeks = ("2023-W26", "2023-W39"),
                       after: Weeks = ("2023-W40", "2023-W52"),
                       markets: tuple[str, ...] = tuple(picklists.COST_SPECS)) -> DataFrame:
    """Two-serving cost of every service recipe in two price periods, and the change."""
    t, _, lines = _lines(spark, root)
    price = prices.sku_price_in_periods(t.static_prices, t.skus, before, after)
    return picklists.recipe_cost_change(lines, t.skus, price, markets)


def snapshot_ingredient_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients added to or removed from CA and DACH recipes between the two newest imports."""
    t = _tables(spark, root)
    return snapshots.ingredient_changes(t.snap_recipes, t.snap_ingredient_groups, t.snap_recipe_skus, t.snap_skus)


def recipe_pool_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the recipe pool per country, as a stable summary of the report."""
    written: list[str] = []
    try:
        counts = recipe_pool(spark, root, written=written).groupBy("country").count()
        return session.materialize(spark, counts, "recipe_pool_counts")
    finally:
        session.remove_written(spark, written)


def recipe_pool_extract(spark: SparkSession, root: str, tables: Tables | None = None,
                        out: str | None = None, weeks: Weeks = prices.COSTING_WEEKS,
                        markets: tuple[str, ...] = pools.POOL_MARKETS) -> DataFrame:
    """The recipe pool written for the dashboard as Parquet split by country, read back.

    The shared datasets this run wrote to build the pool are removed once the
    extract is written (or its write fails); the extract does not read them.
    """
    out = out or session.fresh_output_dir(spark, "recipe_pool")
    written: list[str] = []
    try:
        sinks.export_extract(recipe_pool(spark, root, tables, written, weeks, markets), out, ["country"])
    finally:
        session.remove_written(spark, written)
    return sinks.read_extract(spark, out, pools.POOL_SCHEMA)


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None, weeks: Weeks = prices.COSTING_WEEKS,
                      missing_weeks: Weeks = mp.REPORT_WEEKS) -> DataFrame:
    """Publish the recipe pool, the missing prices and the inactive SKUs as one release in ``out``.

    Readers open it with :func:`larder.sources.releases.current_release`; they see the
    previous release until all three reports are complete.  A refresh that failed goes
    on with the reports it lacks when it is started again with the same tables and weeks.
    Earlier releases stay in the folder.  Returns each ``report`` and its ``row_count``,
    read back from the release.
    """
    out = out or session.fresh_output_dir(spark, "dashboard")
    if root.startswith(CATALOG):
        _tables(spark, root)
        files = [f for name in TABLES for f in spark.read.table(f"{root.removeprefix(CATALOG)}.{name}").inputFiles()]
    else:
        files = sorted({table_path(root, name) for name in TABLES})
    run = releases.Run(spark, out, [releases.input_state(spark, files), weeks, missing_weeks])
    written: list[str] = []
    try:
        run.keep("recipe_pool", lambda: recipe_pool(spark, root, written=written, weeks=weeks), ["country"])
    finally:
        session.remove_written(spark, written)
    run.keep("missing_static_prices", lambda: missing_static_prices(spark, root, missing_weeks))
    run.keep("inactive_skus", lambda: skus.inactive_skus(_tables(spark, root).sku_details))
    run.publish()
    release = releases.current_release(spark, out)
    return reduce(DataFrame.unionByName, [
        release.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name in ("recipe_pool", "missing_static_prices", "inactive_skus")])
