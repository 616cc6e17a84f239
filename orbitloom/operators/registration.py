"""Validate and deduplicate delivered files for registration in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from orbitloom.functions.names import CATALOG_ROOT, base_name, catalog_path
from orbitloom.operators.coverage import with_coverage
from orbitloom.operators.skew import lookup_join
from orbitloom.schemas import FILE_KEY
from orbitloom.sources.scratch import materialise

# Uniquely identifies a delivery. Among duplicates of a file, the one with the smallest key is stored.
DELIVERY_KEY = ["origin", "delivery_id", "source_path"]


def archive_payloads(unpacked: DataFrame) -> DataFrame:
    """Convert the output of `archives.unpack` to the schema of `combine_payloads`."""
    return unpacked.selectExpr(
        "'packed' AS origin",
        "archive_id AS delivery_id",
        "source_path",
        "arrived_at",
        "name",
        "readable",
        "data",
    )


def combine_payloads(files: DataFrame, unpacked: DataFrame | None = None) -> DataFrame:
    """Union plain files and unpacked archives into one schema: delivery key, `arrived_at`, `name`, `readable` and `data`."""
    plain_payloads = files.select(
        lit("file").alias("origin"),
        "delivery_id",
        "source_path",
        "arrived_at",
        base_name("source_path").alias("name"),
        "readable" if "readable" in files.columns else lit(True).alias("readable"),
        col("content").cast("binary").alias("data"),
    )
    return (
        plain_payloads
        if unpacked is None
        else plain_payloads.unionByName(archive_payloads(unpacked))
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's type, time span and rejection `reason`, which is null for a valid file."""
    reason_sql = """CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN type IS NULL THEN 'unrecognised'
        WHEN try_cast(time_start AS INT) IS NULL OR try_cast(time_end AS INT) IS NULL THEN 'out_of_range'
        WHEN NOT contains(name, '.') THEN 'no_extension' END"""
    decoded = payloads.selectExpr("*", "if(readable, string(data), NULL) AS content")
    # An archive's path doesn't indicate the type of its content.
    classified = with_coverage(decoded, expr("if(origin = 'file', source_path, NULL)"))
    return classified.selectExpr(
        "* EXCEPT (content, readable)", f"{reason_sql} AS reason"
    )


def _to_catalog_rows(
    files: DataFrame, path_root: str, *extra_columns: Column | str
) -> DataFrame:
    time_columns = (col(name).cast("int") for name in ("time_start", "time_end"))
    return files.select(
        "name",
        "type",
        catalog_path(path_root).alias("path"),
        *time_columns,
        *extra_columns,
    )


def accepted_files(validated: DataFrame, path_root: str = CATALOG_ROOT) -> DataFrame:
    """Return a catalog row and the `delivery` key for every valid delivery, even if already registered."""
    return _to_catalog_rows(
        validated.filter("reason IS NULL"),
        path_root,
        struct(DELIVERY_KEY).alias("delivery"),
    )


def match_deliveries_to_catalog(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first `delivery`, the `reason` and the smallest `stored_path`, if any, for each file with a known type.

    Both sides are deduplicated to one row per file before the join, so duplicates can't cause fan-out.
    """
    first_delivery = F.min(struct(DELIVERY_KEY)).alias("delivery")
    delivered = (
        validated.filter("type IS NOT NULL")
        .groupBy(*FILE_KEY, "reason")
        .agg(first_delivery)
    )
    return delivered.join(
        catalog.groupBy(FILE_KEY).agg(F.min("path").alias("stored_path")),
        FILE_KEY,
        "left",
    )


def select_new_files(
    catalog_matches: DataFrame, path_root: str = CATALOG_ROOT
) -> DataFrame:
    """Return a catalog row and the first `delivery` key for each valid file not yet in the catalog.

    `catalog_matches` is the output of `match_deliveries_to_catalog`.
    """
    return _to_catalog_rows(
        catalog_matches.filter("reason IS NULL AND stored_path IS NULL"),
        path_root,
        "delivery",
    )


def receipts(
    validated: DataFrame,
    catalog_matches: DataFrame,
    path_root: str = CATALOG_ROOT,
    force: bool = False,
) -> DataFrame:
    """Return the ingest outcome and resulting storage path of each delivery.

    The outcome is a rejection reason, `present` (already in the catalog), `repeat` (duplicate of a plain file or
    of one with a lower ID) or `registered`. With `force`, every valid delivery is registered.
    """
    outcome_sql = f"""CASE
        WHEN {force} THEN coalesce(reason, 'registered')
        WHEN stored_path IS NOT NULL THEN 'present'
        WHEN reason IS NOT NULL THEN reason
        WHEN struct({", ".join(DELIVERY_KEY)}) > delivery THEN 'repeat'
        ELSE 'registered' END"""
    path = when(col("outcome") == "present", col("stored_path")).when(
        isnull("reason"), catalog_path(path_root)
    )
    outcomes = lookup_join(
        validated, catalog_matches.drop("reason"), FILE_KEY, "left"
    ).withColumn("outcome", expr(outcome_sql))
    source_columns = expr("if(origin = 'file', 'file', 'archive') AS source"), col(
        "delivery_id"
    ).alias("source_id")
    return outcomes.select(
        *source_columns, "source_path", "name", "outcome", path.alias("path")
    )


def preview_receipts(
    files: DataFrame, catalog: DataFrame, path_root: str = CATALOG_ROOT
) -> DataFrame:
    """Compute `receipts` for plain deliveries as a dry run, without storing or registering the files."""
    validated = materialise(validate_payloads(combine_payloads(files)).drop("data"))
    receipts_df = receipts(
        validated, match_deliveries_to_catalog(validated, catalog), path_root
    )
    return receipts_df.selectExpr("source_id AS delivery_id", "name", "outcome", "path")
