"""Access scoping of a report by a viewer's grants, on hand-built rows."""

from __future__ import annotations

from fleetscope.operators import inventory, scope
from tests.conftest import fleet_of


def _fleet(spark):
    devices = [{"resource_id": r, "resource_type": 5, "name": f"PC{r}", "netbios_name": f"PC{r}",
                "is_peer_source": False, "os_name": "Microsoft Windows NT Server 10.0"} for r in (1, 2, 3)]
    members = [{"collection_id": "SRV", "resource_id": 1, "name": "PC1"},
               {"collection_id": "SRV", "resource_id": 1, "name": "pc1"},
               {"collection_id": "WKS", "resource_id": 2, "name": "PC2"}]
    return fleet_of(spark, devices=devices, collection_members=members)


def _grants(spark):
    # made-up viewer tokens for the test
    return spark.createDataFrame([("tok-a", 1, "SRV"), ("tok-b", 2, "WKS"), ("tok-b", 2, "SRV")],
                                 "token string, admin_id int, collection_id string")


def test_viewer_sees_devices_of_granted_collections_once(spark):
    fleet = _fleet(spark)
    report = inventory.classify_os(fleet)
    seen = scope.apply_access_scope(report, fleet, _grants(spark), ["tok-a"])
    assert [r.resource_id for r in seen.collect()] == [1]
    both = scope.apply_access_scope(report, fleet, _grants(spark), ["tok-a", "tok-b"])
    assert sorted(r.resource_id for r in both.collect()) == [1, 2]


def test_unknown_token_sees_nothing_and_disabled_sees_all(spark):
    fleet = _fleet(spark)
    report = inventory.classify_os(fleet)
    assert scope.apply_access_scope(report, fleet, _grants(spark), ["nobody"]).count() == 0
    assert scope.apply_access_scope(report, fleet, _grants(spark), ["disabled"]).count() == 3
