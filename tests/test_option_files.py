"""Backup-agent option files read from a folder tree."""

from __future__ import annotations

import os

from fleetscope.operators import agent_settings
from fleetscope.plans import agents, site
from fleetscope.sources.option_files import read_option_files
from tests.conftest import data_dir, fleet_of, rows_of_spark, ts


def _store(root, host: str, source: str, text: str) -> None:
    """Put a file where its host and path say."""
    drive, path = source.split(":\\", 1)
    file = root.joinpath(host, drive, *path.split("\\"))
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())


def test_a_folder_tree_gives_the_same_settings_as_the_devices_table(spark, tmp_path):
    fleet = site.open_fleet(spark, data_dir("sf0.01"))
    once = fleet.devices.dropDuplicates(["netbios_name"])
    fleet = fleet.replace(devices=once.where("size(agent_files) > 0").checkpoint())
    files = agent_settings.collected_files(fleet).collect()
    for f in files:
        _store(tmp_path, f.host.lower(), f.source, f.text)
    assert sum(len(names) for _, _, names in os.walk(tmp_path)) == len(files) > 10
    read = agent_settings.extract_agent_settings(fleet, site.AS_OF, files=read_option_files(spark, str(tmp_path)))
    assert rows_of_spark(read) == rows_of_spark(agent_settings.extract_agent_settings(fleet, site.AS_OF))


def test_files_go_to_the_client_that_bears_the_name(spark, tmp_path):
    for host in ("pc", "stranger"):
        _store(tmp_path, host, "C:\\Program Files\\100% café\\DSM.OPT", "TCPPort 1500\r\n")
    # a path on the host may repeat that of the tree
    again = "C:" + str(tmp_path).replace("/", "\\") + "\\pc\\D\\dsm.opt"
    _store(tmp_path, "pc", again, "TCPPort 1600")
    _store(tmp_path, "pc", "D:\\notes.txt", "TCPPort 1")
    tmp_path.joinpath("pc", "dsm.opt").write_text("TCPPort 2")
    devices = [{"resource_id": r, "netbios_name": "PC", "is_client": c} for r, c in ((1, True), (2, True), (3, False), (4, None))]
    found = agent_settings.extract_agent_settings(fleet_of(spark, devices=devices), ts("2024-01-01 10:00"),
                                                  files=read_option_files(spark, str(tmp_path) + "/"))
    assert {tuple(r)[:5] for r in found.collect()} == {
        ("PC", 2, "C:\\Program Files\\100% café\\DSM.OPT", "1500", None), ("PC", 2, again, "1600", None)}


def test_the_refresh_reads_a_folder_tree(spark, tmp_path):
    host = site.open_fleet(spark, data_dir("sf0.001")).devices.where("is_client").first().netbios_name
    _store(tmp_path, host, "C:\\dsm.opt", "TCPServerAddr backup")
    status = agents.agent_settings_refresh(spark, data_dir("sf0.001"), option_files=str(tmp_path))
    assert [(r.host, r.records) for r in status.where("fresh").collect()] == [(host, 1)]
