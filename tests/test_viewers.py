"""Collection trees, viewers' grants and the device sets that count what they cover."""

from __future__ import annotations

import os
import random

import pytest

from fleetscope.functions.device_sets import common_devices, device_counts, device_sets, merged_sets
from fleetscope.operators import inventory, scope, viewers as operators
from fleetscope.plans import viewers
from fleetscope.sources.schemas import REPORT_SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck, fleet_of

CASES = [(viewers.apply_access_scope, viewers.APPLY_ACCESS_SCOPE_SQL),
         (viewers.viewer_patch_report, viewers.VIEWER_PATCH_REPORT_SQL)]
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, query):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), query)


def test_grants_cover_all_that_is_limited_to_them(spark):
    rng = random.Random(4)
    # a deep chain, random limits with circles, a collection limited to itself
    limits = [(f"d{i + 1}", f"d{i}") for i in range(120)] + [("self", "self")]
    limits += [(f"c{rng.randrange(25)}", f"c{rng.randrange(25)}") for _ in range(26)]
    granted = ["d0", "d100", "self", "c1", "c2", "c3", "alone", None]
    expected = set()
    for root in filter(None, granted):
        seen, waiting = {root}, [root]
        while waiting:
            top = waiting.pop()
            below = {child for child, limit in limits if limit == top} - seen
            seen |= below
            waiting += below
        expected |= {(root, x) for x in seen}
    found = operators.covered_collections(spark.createDataFrame([(g,) for g in granted], "collection_id string"),
                                          spark.createDataFrame(limits, "collection_id string, limiting_id string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _site(spark, registry, **tables):
    schema = REPORT_SCHEMAS["site_registry"]
    rows = [{f.name: r.get(f.name) for f in schema.fields} | {"entry_id": i} for i, r in enumerate(registry)]
    return fleet_of(spark, **tables).replace(site_registry=spark.createDataFrame(rows, schema))


def test_viewers_count_every_device_once_over_their_collections(spark):
    # made-up viewer tokens: "ann" and "bob" share an administrator, who is granted more under another token
    fleet = _site(
        spark,
        [{"token": "ann", "admin_id": 1, "collection_id": "top"}, {"token": "bob", "admin_id": 1, "collection_id": None},
         {"token": "bob", "admin_id": 2, "collection_id": "gone"}, {"token": "eve", "admin_id": 3, "collection_id": None},
         {"collection_id": "sub", "limiting_id": "top"}, {"collection_id": "top", "limiting_id": "sub"}],
        device_collections=[{"collection_id": "top", "name": "Top"},
                            {"collection_id": "leaf", "name": "Leaf", "limit_to_collection_id": "sub"}],
        collection_members=[{"collection_id": c, "resource_id": r}
                            for c, r in [("top", 1), ("top", 1), ("top", 40000), ("sub", 40000), ("leaf", 7), ("other", 9)]],
        update_states=[{"resource_id": r, "ci_id": 5, "status": s} for r, s in [(1, 3), (40000, 2), (40000, 2), (9, 2)]])
    rows = {(r.token, r.collection_id): (r.collection_name, r.devices, r.unpatched)
            for r in operators.viewer_patch_report(fleet).collect()}
    shared = {("top",): ("Top", 2, 1), ("sub",): (None, 1, 1), ("leaf",): ("Leaf", 1, 0), (None,): (None, 3, 1)}
    assert rows == {(t, *c): v for t in ("ann", "bob") for c, v in shared.items()} | {
        ("bob", "gone"): (None, 0, 0), ("eve", None): (None, 0, 0)}
    seen = scope.apply_access_scope(fleet.collection_members.select("resource_id").distinct(), fleet,
                                    operators.registered_grants(fleet), ["ann"], operators.collection_limits(fleet))
    assert {r.resource_id for r in seen.collect()} == {1, 40000, 7}


def test_device_sets_equal_plain_sets(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.randrange(100_000)) for _ in range(3000)] * 2
    sets = device_sets(spark.createDataFrame(rows, "k string, resource_id long"), "k")
    other = {rng.randrange(100_000) for _ in range(50_000)}
    others = device_sets(spark.createDataFrame([(x,) for x in other], "resource_id long"))
    plain = {k: {r for x, r in rows if x == k} for k in "abc"}
    counts = lambda df: {r[0]: r[1] for r in df.collect()}
    assert counts(device_counts(sets, "k")) == {k: len(v) for k, v in plain.items()}
    assert counts(device_counts(common_devices(sets, others, "k"), "k")) == {k: len(v & other) for k, v in plain.items()}
    assert device_counts(merged_sets(sets.drop("k"))).first()[0] == len(set.union(*plain.values()))


def test_members_are_not_moved_to_be_counted(spark):
    fleet = viewers.site.open_fleet(spark, data_dir(FOLDERS[0]))
    plan = operators.viewer_patch_report(fleet)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(resource_id" not in plan
