"""The eight line-protocol shapes, rendered from hand-built metric rows."""

from __future__ import annotations

from fleetscope.sinks import metric_lines as ml


def _lines(df):
    return sorted(r.line for r in df.collect())


def test_all_eight_shapes(spark):
    conn = spark.createDataFrame([(3, 2, 40)], "cmg_updates_scan long, cmg_clients long, mp_clients long")
    assert _lines(ml.connectivity_lines(conn)) == ["Clients CMG_Updates_Scan=3,CMG_Clients=2,MP_Clients=40"]

    versions = spark.createDataFrame(
        [("S", "5.00.9106", 1, 4), ("S", "5.00.9106", 3, 1), ("W", None, 1, 2), ("X", "1", 1, 9)],
        "collection_id string, client_version string, client_type int, devices long")
    assert _lines(ml.client_version_lines(versions, {"S": "Servers", "W": "Workstations"})) == [
        "Servers,ClientVersion=5.00.9106 Count=5", "Workstations,ClientVersion= Count=2"]

    census = spark.createDataFrame([("WindowsServer2019", "N/A", "Servers", 7),
                                    ("Microsoft Windows NT Workstation 5.1 x", "N/A", "Workstations", 1)],
                                   "os string, release string, family string, count long")
    assert _lines(ml.os_census_lines(census)) == [
        "ServersVersions,OS=_WindowsServer2019,OSVersion=_N/A Count=7",
        "WorkstationsVersions,OS=_Microsoft_Windows_NT_Workstation_5.1_x,OSVersion=_N/A Count=1"]

    dist = spark.createDataFrame([(5, 6, 7, 8, 9)],
                                 "dp_ok long, pkg_not_installed long, pkg_error long, dp_in_progress long, dp_error long")
    assert _lines(ml.distribution_summary_lines(dist)) == [
        "DistributionPoints DP_OK=5,PKG_Not_Installed=6,PKG_Error=7,DP_In_Progress=8,DP_Error=9"]

    content = spark.createDataFrame([(1, 0, 12, 3)],
                                    "branch_cache_gib long, cloud_dp_gib long, dp_gib long, peer_cache_gib long")
    assert _lines(ml.content_source_lines(content)) == ["Content_WKS BranchCache=1,CloudDP=0,DP=12,PeerCache=3"]

    sigs = spark.createDataFrame([("LC.Servers", "1.403.1234.0", 11), ("LC.Servers", "Other", 0)],
                                 "label string, signature_version string, devices long")
    assert _lines(ml.signature_lines(sigs)) == [
        "LC.Servers.SCEP,AntivirusSignatureVersion=_1.403.1234.0 Count=11",
        "LC.Servers.SCEP,AntivirusSignatureVersion=_Other Count=0"]

    per_coll = spark.createDataFrame([("LC.Servers", "State Unknown", 4)], "label string, compliance string, rows long")
    assert _lines(ml.collection_compliance_lines(per_coll)) == ["LC.Servers.Last State_Unknown=4"]

    counts = spark.createDataFrame([("Servers.Patching.Required.Last", "In Progress", 17)],
                                   "filter string, compliance string, rows long")
    assert _lines(ml.compliance_count_lines(counts)) == ["Servers.Patching.Required.Last In_Progress=17"]


def test_measurement_is_text_before_first_comma_or_blank(spark):
    df = spark.createDataFrame([("Servers,ClientVersion=1 Count=2",), ("Clients CMG_Updates_Scan=1",)], "line string")
    got = sorted(r.m for r in df.select(ml.measurement_of(df.line).alias("m")).collect())
    assert got == ["Clients", "Servers"]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    lines = spark.createDataFrame([("a", "Clients CMG_Updates_Scan=1"), ("b", "X,t=1 f=2")], "source string, line string")
    ml.write_lines(lines, str(tmp_path / "lines"))
    assert sorted(map(tuple, ml.read_lines(spark, str(tmp_path / "lines")).collect())) == sorted(
        map(tuple, lines.collect()))
