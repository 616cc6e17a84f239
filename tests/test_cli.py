"""End-to-end CLI tests, from files on disk to stored positions."""

import json
import os
import uuid
from pathlib import Path

import pytest

from orbitloom.cli import main
from orbitloom.schemas import POSITIONS_SCHEMA
from orbitloom.sources.folders import Folder
from orbitloom.streaming import replay
from orbitloom.streaming.monitors import LatestPositions
from tests import samples
from tests.samples import DAY, MIDNIGHT
from tests.support import assert_rows, stop, write_rows

SPAN = (MIDNIGHT, MIDNIGHT + DAY - 30)

# Stub solver that writes one position at the start of its window, provided it received the observation file.
FAKE_SOLVER_SCRIPT = """#!/bin/sh
grep -q G01 "$9" && echo "$4.0 1 2 3 4 5 6 7 8 9 10 11 12 13" > "$8"
"""


@pytest.fixture
def inbox(tmp_path) -> Path:
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "abcd0680.24o.Z").write_bytes(
        samples.compress(samples.observations(*SPAN).encode())
    )
    builders = {
        "24n": samples.broadcast,
        "sp3": samples.orbits,
        "clk": samples.clocks,
        "24i": samples.maps,
    }
    for extension, build in builders.items():
        (inbox / f"world.{extension}").write_text(build(*SPAN))
    return inbox


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*arguments: object) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def at_warehouse(tmp_path) -> list[str]:
    return [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        f"test_{uuid.uuid4().hex}",
    ]


def test_ingest_then_process_with_shipped_solver(
    command, at_warehouse, inbox, tmp_path
):
    solver = tmp_path / f"solver-{uuid.uuid4().hex}"
    profile = tmp_path / "PPP.conf"
    solver.write_text(FAKE_SOLVER_SCRIPT)
    profile.write_text("file-ionofile=\n")

    *receipts, report = command("ingest", *at_warehouse, inbox).splitlines()
    assert (
        json.loads(report)["registered"]
        == sum("|registered|" in line for line in receipts)
        == 5
    )
    assert "2024-03-08 23:59:30" in command("list", *at_warehouse)
    assert "abcd" not in command("audit", *at_warehouse)
    report = json.loads(
        command("process", *at_warehouse, "--ship-solver", solver, profile)
    )
    assert (report["jobs"], report["successful_runs"], report["result_rows"]) == (
        1,
        1,
        1,
    )
    assert "-o, xx/abcd0680_PPP.pos" in command("journal", *at_warehouse, report["run"])
    assert "|start|" in command("journal", *at_warehouse, report["run"], "--progress")

    # A new database name simulates a session without a metastore: tables are restored from the directory alone.
    new_database_args = [*at_warehouse[:-1], f"test_{uuid.uuid4().hex}"]
    assert "abcd0680_PPP.conf" in command("results", *new_database_args)
    reports = json.loads(
        command(
            "run",
            *new_database_args,
            inbox,
            "--solver",
            f"sh {solver}",
            "--profiles",
            profile,
        )
    )
    assert (reports["ingest"]["skipped"], reports["processing"]["result_rows"]) == (
        5,
        1,
    )


def test_detect_prints_file_types_and_rejection_reasons(command, inbox):
    (inbox / "_notes: [1.txt").touch()
    output = command("detect", inbox)
    assert all(
        word in output
        for word in ("|obs ", "|rinex", "|sp3 ", "|clk ", "|ionex", "unrecognised")
    )


def test_imports_compacts_and_exports_text_catalog(
    spark, command, at_warehouse, tmp_path
):
    text = "a.24o,obs,/old/a_1_2.24o,1,2\n" * 2
    (tmp_path / "catalog.txt").write_text(text)
    command("import-catalog", *at_warehouse, tmp_path / "catalog.txt")
    command("compact", *at_warehouse, "compacted")
    command("export-catalog", *at_warehouse, tmp_path / "export")
    assert_rows(
        spark.table(f"{at_warehouse[-1]}.compacted"),
        [("a.24o", "obs", "/old/a_1_2.24o", 1, 2, 2)],
    )
    assert (
        "".join(file.read_text() for file in (tmp_path / "export").glob("*.txt"))
        == text
    )


def test_watch_ingests_new_files_regardless_of_modification_time(
    command, at_warehouse, inbox
):
    command("watch", *at_warehouse, inbox, "--once")
    (inbox / "efgh0680.24o").write_text(samples.observations(*SPAN))
    os.utime(inbox / "efgh0680.24o", (MIDNIGHT, MIDNIGHT))
    command("watch", *at_warehouse, inbox, "--once")
    listing = command("list", *at_warehouse)
    assert [
        listing.count(f"|{name}") for name in ("abcd0680.24o", "efgh0680.24o", "world")
    ] == [1, 1, 4]


def test_ingest_and_watch_both_quarantine_rejected_files(
    spark, command, at_warehouse, inbox, tmp_path
):
    for file in (tmp_path / "first.txt", inbox / "second.txt"):
        file.write_text("nothing here")
    command("ingest", *at_warehouse, tmp_path / "first.txt")
    command("watch", *at_warehouse, inbox, "--once")
    assert spark.read.parquet(f"{tmp_path}/warehouse/rejected_files").count() == 2


def test_stream_reads_from_table_directory(spark, command, tmp_path):
    write_rows(
        tmp_path / "stored_positions.parquet" / "1.parquet",
        [samples.position("abcd_P", MIDNIGHT)],
        POSITIONS_SCHEMA,
    )
    assert "abcd_P" in command(
        "stream", "latest-positions", tmp_path / "latest", "--data", tmp_path, "--once"
    )
    latest_df = LatestPositions(Folder(spark, str(tmp_path / "latest"))).result()
    assert_rows(latest_df.select("station", "timestamp"), [("abcd", MIDNIGHT)])


def test_multi_file_table_is_streamed_in_place(spark, folder, tmp_path, monkeypatch):
    for timestamp in range(6):
        rows = [samples.position("abcd_P", timestamp)]
        write_rows(
            tmp_path / "stored_positions.parquet" / f"{timestamp}.parquet",
            rows,
            POSITIONS_SCHEMA,
        )
    monkeypatch.setattr(replay, "Inbox", stop)
    job = LatestPositions(folder)
    assert_rows(
        replay.replay(job, str(tmp_path)).select("timestamp", "fixes"), [(5, 6)]
    )
    assert job.table.version() >= 2


def test_query_writes_results_to_parquet(spark, command, datasets, tmp_path):
    command(
        "query",
        "plan_counts",
        "--data",
        datasets["empty"],
        "--output",
        tmp_path / "counts",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "counts")), [(0, 0, 0, 0, 0, 0, 0, 16)]
    )
