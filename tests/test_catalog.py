"""Test catalog storage formats and compaction."""

from orbitloom.schemas import CATALOG_SCHEMA
from orbitloom.sources.catalog import compact_catalog, read_text, write_text
from tests.samples import catalog_row, to_datetime
from tests.support import assert_rows, read_files, create_df, table_to_rows


def test_text_format_is_unquoted_and_quarantines_unserializable_rows(spark, folder):
    valid_rows = [
        ("\N{BYTE ORDER MARK}a", "obs", "/a", 1, 2),
        (' "é" ', "", "\\n", None, -5),
    ]
    invalid_rows = [
        ("a,b", "obs", "/a", 1, 2),
        ("a", "obs\r", "/a", 1, 2),
        ("a", "obs", "\\N", 1, 2),
    ]
    text_folder = folder / "text"
    quarantine_folder = folder / "quarantine"
    write_text(
        create_df(spark, valid_rows + invalid_rows, CATALOG_SCHEMA),
        text_folder.location,
        quarantine_folder.location,
    )

    written_bytes = b"".join(
        content
        for name, content in read_files(text_folder).items()
        if name.endswith(".txt")
    )
    assert ' "é" ,,\\n,\\N,-5\n' in written_bytes.decode()
    assert_rows(read_text(spark, text_folder.location), valid_rows)
    assert_rows(
        spark.read.parquet(quarantine_folder.location).select(CATALOG_SCHEMA.names),
        invalid_rows,
    )


def test_misaligned_and_short_text_rows_are_read_with_nulls(spark, tmp_path):
    (tmp_path / "part").write_text("a,b.24o,obs,/a,b_1_2.24o,1,2\nshort,obs\n")
    expected = [("a", "b.24o", "obs", None, None), ("short", "obs", None, None, None)]
    assert_rows(read_text(spark, str(tmp_path)), expected)


def test_compaction_writes_bucketed_orc_table_and_is_idempotent(spark, warehouse):
    rows = [
        ("a", "obs", "/z", 1, None),
        ("a", "obs", "/Z", 1, None),
        ("A", "obs", "/a", 2, 3),
    ]
    expected = [("a", "obs", "/Z", 1, None, 2), ("A", "obs", "/a", 2, 3, 1)]
    compacted_df = compact_catalog(
        create_df(spark, rows, CATALOG_SCHEMA),
        warehouse.table_name("once"),
        (warehouse.folder / "once").uri,
    )
    recompacted_df = compact_catalog(
        compacted_df,
        warehouse.table_name("twice"),
        (warehouse.folder / "twice").uri,
        buckets=5,
    )

    assert_rows(compacted_df, expected)
    assert_rows(recompacted_df, expected)
    assert all(file.endswith(".snappy.orc") for file in compacted_df.inputFiles())
    for table, buckets in (("once", "2"), ("twice", "5")):
        metadata = {
            row[0]: row[1]
            for row in spark.sql(
                f"DESCRIBE EXTENDED {warehouse.table_name(table)}"
            ).collect()
        }
        assert (metadata["Num Buckets"], metadata["Bucket Columns"]) == (
            buckets,
            "[`time_start`]",
        )


def test_append_preserves_existing_catalog_table_format(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.table_name('gnss_files')} ({CATALOG_SCHEMA.toDDL()}) USING csv"
    )
    warehouse.catalog.append(
        create_df(spark, [("a", "obs", "/a", 1, 2)], CATALOG_SCHEMA)
    )
    assert table_to_rows(warehouse.catalog.read()) == [("a", "obs", "/a", 1, 2)]
    assert all(name.endswith(".csv") for name in warehouse.catalog.read().inputFiles())


def _make_observation_catalog(spark, *time_ranges):
    rows = [
        catalog_row(f"abcd{i}.obs", "obs", *time_range)
        for i, time_range in enumerate(time_ranges)
    ]
    return create_df(spark, rows, CATALOG_SCHEMA)
