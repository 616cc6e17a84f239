"""Tests for the ingest job: landing, registration and quarantine, including interrupted runs and reruns."""

import gzip
from pathlib import Path

import pytest

from orbitloom.plans.ingest import LandingResult, ingest, ingest_paths, land_deliveries
from orbitloom.queries.ingest import (
    ingest_deliveries,
    ingest_receipts,
    splice_observations,
)
from orbitloom.queries.ingest_sql import SPLICED_RANGES
from orbitloom.queries.streams import stream_ingest_archives
from orbitloom.schemas import (
    CATALOG_SCHEMA,
    INCOMING_ARCHIVES_SCHEMA,
    INCOMING_FILES_SCHEMA,
)
from orbitloom.sources.deliveries import Deliveries
from orbitloom.streaming.folders import FolderWatcher
from tests import samples
from tests.expected import receipts, rows_added_by_ingest, build_decompressed_dataset
from tests.samples import HOUR, MIDNIGHT, catalog_row
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    read_files,
    create_df,
    read_rows,
    stop,
)

SPAN = (MIDNIGHT, MIDNIGHT + HOUR)
SPAN_SUFFIX = f"{SPAN[0]}_{SPAN[1]}"
OBSERVATIONS = samples.observations(*SPAN)


def _make_deliveries(spark, files, archives=None):
    files_df = create_df(spark, samples.deliveries(files), INCOMING_FILES_SCHEMA)
    return Deliveries(
        files_df,
        archives
        and create_df(spark, samples.deliveries(archives), INCOMING_ARCHIVES_SCHEMA),
    )


def test_lands_and_registers_new_files_once_and_quarantines_invalid_files(
    spark, warehouse
):
    existing_row = ("known.24o", "obs", "/elsewhere/known.24o", *SPAN)
    warehouse.catalog.append(
        create_df(spark, [existing_row, existing_row], CATALOG_SCHEMA)
    )
    out_of_range_text = samples.observations(2**31)
    invalid_utf8 = OBSERVATIONS.encode() + b"\xff"
    files = [
        ("/in/new.v2.24o", OBSERVATIONS),
        ("/again/new.v2.24o", OBSERVATIONS + "changed"),
        ("/in/known.24o", OBSERVATIONS),
        ("/in/nodot", OBSERVATIONS),
        ("/in/late.43o", out_of_range_text),
        ("/in/page.24o", "<html>"),
    ]
    archives = [
        ("/with.sp3/packed.24o.Z", samples.compress(invalid_utf8)),
        ("/in/cut.24o.Z", b"\x1f\x8b\x08"),
    ]

    report = ingest(warehouse, _make_deliveries(spark, files, archives))

    assert (report.deliveries, report.rejected, report.skipped, report.registered) == (
        8,
        4,
        2,
        2,
    )
    assert list(report.seconds) == [
        "unpack",
        "detect",
        "look_up",
        "land",
        "quarantine",
        "insert",
        "total",
    ]
    new_rows = [
        catalog_row(name, "obs", *SPAN) for name in ("new.v2.24o", "packed.24o")
    ]
    assert_rows(warehouse.catalog.read(), [existing_row, existing_row, *new_rows])
    landed_files = {
        f"new.v2_{SPAN_SUFFIX}.24o": OBSERVATIONS.encode(),
        f"packed_{SPAN_SUFFIX}.24o": invalid_utf8,
    }
    assert read_files(warehouse.landing) == landed_files
    quarantined_rows = [
        ("/in/nodot", "no_extension", OBSERVATIONS.encode()),
        ("/in/late.43o", "out_of_range", out_of_range_text.encode()),
        ("/in/page.24o", "unrecognised", b"<html>"),
        ("/in/cut.24o.Z", "unreadable", b"\x1f\x8b\x08"),
    ]
    assert_rows(
        warehouse.rejected_files().select("source_path", "reason", "data"),
        quarantined_rows,
    )


def test_ingest_is_idempotent_unless_forced(spark, warehouse):
    deliveries = _make_deliveries(
        spark, [("a.24o", OBSERVATIONS), ("a.24o", OBSERVATIONS + "changed")]
    )
    ingest(warehouse, deliveries)
    initial_writes = warehouse.catalog.writes()

    assert ingest(warehouse, deliveries).registered == 0
    assert warehouse.catalog.writes() == initial_writes

    assert ingest(warehouse, deliveries, force=True).registered == 2
    assert_rows(warehouse.catalog.read(), [catalog_row("a.24o", "obs", *SPAN)] * 3)
    assert read_files(warehouse.landing) == {
        f"a_{SPAN_SUFFIX}.24o": OBSERVATIONS.encode()
    }


def test_restart_completes_run_interrupted_after_landing(spark, warehouse):
    deliveries = _make_deliveries(spark, [("a.24o", OBSERVATIONS), ("bad.24o", None)])
    land_deliveries(warehouse, deliveries, run="nightly")
    assert list(read_files(warehouse.landing)) == [f"a_{SPAN_SUFFIX}.24o"]
    assert warehouse.catalog.read().isEmpty()

    restart_result = land_deliveries(warehouse, deliveries, run="nightly")
    restart_result.register()
    assert_rows(warehouse.catalog.read(), [catalog_row("a.24o", "obs", *SPAN)])
    assert list(read_files(warehouse.landing)) == [f"a_{SPAN_SUFFIX}.24o"]
    assert warehouse.rejected_files().count() == 1
    assert not restart_result.steps.exists()


def test_invalid_file_name_does_not_fail_run(spark, warehouse):
    names = ["x" * 300 + ".24o", "nul\0.24o", "fine.24o"]
    assert (
        ingest(
            warehouse, _make_deliveries(spark, [(name, OBSERVATIONS) for name in names])
        ).registered
        == 3
    )
    assert list(read_files(warehouse.landing)) == [f"fine_{SPAN_SUFFIX}.24o"]
    quarantined_rows = [
        (name, "unstorable_name", OBSERVATIONS.encode()) for name in names[:2]
    ]
    assert_rows(
        warehouse.rejected_files().select("source_path", "reason", "data"),
        quarantined_rows,
    )


def test_ingest_paths_handles_directories_globs_and_missing_files(
    warehouse, tmp_path: Path, caplog
):
    contents = {
        "tree/deep/a b%20+#.24o": OBSERVATIONS.encode() + b"\xff",
        "tree/orbits.sp3.Z": samples.compress(samples.orbits(*SPAN).encode()),
        "loose/clocks.clk.gz": gzip.compress(samples.clocks(*SPAN).encode()),
        "loose/unasked.24o": OBSERVATIONS.encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    ingest_paths(
        warehouse,
        [f"{tmp_path}/tree", f"{tmp_path}/l?{{o,x}}se/*.gz", f"{tmp_path}/missing.24o"],
    )

    file_types = {"a b%20+#.24o": "obs", "orbits.sp3": "sp3", "clocks.clk": "clk"}
    assert_rows(
        warehouse.catalog.read(),
        [catalog_row(name, file_type, *SPAN) for name, file_type in file_types.items()],
    )
    assert (
        read_files(warehouse.landing)[f"a b%20+#_{SPAN_SUFFIX}.24o"]
        == contents["tree/deep/a b%20+#.24o"]
    )
    assert "missing.24o" in caplog.text


EDGE_CASE_FILE_NAMES = [
    "good.24o",
    "_abc.24o",
    ".24o",
    "log 12:00.24o",
    "a[1].24o",
    "a{1.24o",
    "st*r.24o",
    "_in:/.deep/b.24o",
]


@pytest.fixture
def odd_inbox(tmp_path: Path) -> Path:
    inbox = tmp_path / "inbox"
    (inbox / "_in:/.deep").mkdir(parents=True)
    for name in EDGE_CASE_FILE_NAMES:
        (inbox / name).write_text(OBSERVATIONS)
    (inbox / "empty.24o").touch()
    (inbox / "_p:.24o.Z").write_bytes(samples.compress(OBSERVATIONS.encode()))
    return inbox


@pytest.mark.parametrize("way", ["folder", "arguments", "watch"])
def test_every_file_gets_a_receipt_regardless_of_name_or_size(
    warehouse, odd_inbox, way
):
    if way == "watch":
        FolderWatcher(warehouse, str(odd_inbox)).catch_up()
        run_id = "watch-0"
    else:
        paths = (
            [odd_inbox]
            if way == "folder"
            else [file for file in odd_inbox.rglob("*") if file.is_file()]
        )
        run_id = ingest_paths(warehouse, list(map(str, paths))).run

    new_rows = [
        catalog_row(name.rpartition("/")[2], "obs", *SPAN)
        for name in [*EDGE_CASE_FILE_NAMES, "_p:.24o"]
    ]
    expected = [
        ("empty.24o", "unrecognised", None),
        *((name, "registered", path) for name, _, path, *_ in new_rows),
    ]
    assert_rows(warehouse.receipts(run_id).select("name", "outcome", "path"), expected)
    assert_rows(warehouse.catalog.read(), new_rows)
    assert set(read_files(warehouse.landing)) == {
        path.rpartition("/")[2] for _, _, path, *_ in new_rows
    }
    assert_rows(
        warehouse.rejected_files().select("reason", "data"), [("unrecognised", b"")]
    )


def test_unreadable_file_does_not_fail_run(spark, warehouse, odd_inbox):
    (odd_inbox / "no-utf8-\udcff.24o").write_text(OBSERVATIONS)
    deliveries = Deliveries.from_paths(spark, [str(odd_inbox)])
    (odd_inbox / "good.24o").unlink()
    unreadable_df = warehouse.receipts(
        ingest(warehouse, deliveries, receipts=True).run
    ).filter("outcome = 'unreadable'")
    assert_rows(unreadable_df.select("name"), [("good.24o",), ("no-utf8-\ufffd.24o",)])


def test_interrupted_watcher_resumes_batch_without_duplicates(
    warehouse, tmp_path, monkeypatch
):
    for name in ("a.24o", "b.24o"):
        (tmp_path / name).write_text(OBSERVATIONS)
    watcher = FolderWatcher(
        warehouse, f"{tmp_path}/*.24o", batch_bytes=len(OBSERVATIONS)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(LandingResult, "register", stop)
        watcher.catch_up()
    watcher.catch_up()
    assert_rows(warehouse.catalog.read().select("name"), [("a.24o",), ("b.24o",)])
    monkeypatch.setattr(LandingResult, "register", stop)
    watcher.catch_up()


def test_reading_uncompressed_files_does_not_open_archives(spark, tmp_path: Path):
    for name in ("plain.24o", "packed.24o.Z"):
        (tmp_path / name).write_text(OBSERVATIONS)
    deliveries = Deliveries.from_paths(spark, [str(tmp_path)])
    (tmp_path / "packed.24o.Z").unlink()
    assert_rows(deliveries.files.select("content"), [(OBSERVATIONS,)])


def test_ingest_without_input_files_is_noop(warehouse, tmp_path: Path):
    assert ingest_paths(warehouse, [f"{tmp_path}/*.24o"]).deliveries == 0


@pytest.mark.parametrize("dataset", ["generated", "awkward", "empty"])
def test_ingest_query_matches_sql_on_files_and_decompressed_archives(
    spark, datasets, dataset, tmp_path
):
    existing_rows = [
        (*row, False) for row in read_rows(datasets[dataset], "gnss_files")
    ]
    new_rows = [
        (*row, True) for row in rows_added_by_ingest(datasets[dataset], tmp_path)
    ]
    assert_rows(ingest_deliveries(spark, datasets[dataset]), existing_rows + new_rows)


@pytest.mark.parametrize("dataset", ["generated", "awkward", "empty"])
def test_receipts_match_sequential_ingest(spark, datasets, dataset, tmp_path):
    assert_rows(
        ingest_receipts(spark, datasets[dataset]), receipts(datasets[dataset], tmp_path)
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_archive_stream_matches_sql_on_decompressed_archives(
    spark, datasets, dataset, tmp_path
):
    expected = rows_added_by_ingest(datasets[dataset], tmp_path, with_plain_files=False)
    assert expected or dataset == "empty"
    assert_rows(stream_ingest_archives(spark, datasets[dataset]), expected)


@pytest.mark.parametrize("dataset", ["generated", "awkward", "empty"])
def test_spliced_ranges_match_sql_on_files_and_decompressed_archives(
    spark, datasets, dataset, tmp_path
):
    spliced_df = splice_observations(spark, datasets[dataset])
    row_count = assert_matches_sql(
        spliced_df,
        SPLICED_RANGES,
        build_decompressed_dataset(datasets[dataset], tmp_path),
    )
    assert row_count or dataset == "empty"
