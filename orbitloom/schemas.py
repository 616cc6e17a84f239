"""Explicit schemas for the archive tables. Schemas are never inferred, so empty inputs need no special handling."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one nullable field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Catalog file types: station observations, navigation messages, orbits, clocks and ionosphere maps.
FILE_TYPES = ("obs", "rinex", "sp3", "clk", "ionex")

# Natural key that identifies a file across catalog rows and deliveries.
FILE_KEY = ["name", "type", "time_start", "time_end"]

# The 13 numeric columns of a solution, in solver output order.
SOLUTION_COLUMNS = (
    "latitude",
    "longitude",
    "height",
    "q",
    "ns",
    "sdn_m",
    "sde_m",
    "sdu_m",
    "sdne_m",
    "sdeu_m",
    "sdun_m",
    "age_s",
    "ratio",
)

CATALOG_SCHEMA = build_schema(
    name=STRING, type=STRING, path=STRING, time_start=INT, time_end=INT
)
INCOMING_FILES_SCHEMA = build_schema(
    delivery_id=LONG, source_path=STRING, arrived_at=TIMESTAMP, content=STRING
)
INCOMING_ARCHIVES_SCHEMA = build_schema(
    archive_id=LONG, source_path=STRING, arrived_at=TIMESTAMP, packed=BINARY
)
PROFILES_SCHEMA = build_schema(config=STRING, content=STRING)
SIDE_FILES_SCHEMA = build_schema(path=STRING, content=BINARY)
SOLVER_RUNS_SCHEMA = build_schema(
    run_id=LONG,
    batch_id=LONG,
    name=STRING,
    obs_path=STRING,
    config=STRING,
    host=STRING,
    started_at=TIMESTAMP,
    run_seconds=DOUBLE,
    exit_code=INT,
    console=STRING,
)
SOLVER_LINES_SCHEMA = build_schema(run_id=LONG, line_no=LONG, line=STRING)
SOLVER_OUTPUTS_SCHEMA = build_schema(file_id=LONG, path=STRING, content=STRING)
POSITIONS_SCHEMA = build_schema(
    name=STRING, timestamp=LONG, **dict.fromkeys(SOLUTION_COLUMNS, DOUBLE)
)
STATIONS_SCHEMA = build_schema(
    station=STRING,
    network=STRING,
    receiver=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    height=DOUBLE,
)

RECEIPTS_SCHEMA = build_schema(
    source=STRING,
    source_id=LONG,
    source_path=STRING,
    name=STRING,
    outcome=STRING,
    path=STRING,
)
REJECTED_FILES_SCHEMA = build_schema(
    origin=STRING, delivery_id=LONG, source_path=STRING, reason=STRING, data=BINARY
)
REJECTED_LINES_SCHEMA = build_schema(SOLVER_LINES_SCHEMA, tokens=INT, reason=STRING)
REJECTED_OUTPUT_SCHEMA = build_schema(
    path=STRING, name=STRING, line_no=LONG, line=STRING, tokens=INT, reason=STRING
)
TIMINGS_SCHEMA = build_schema(job=STRING, step=LONG, stage=STRING, seconds=DOUBLE)

# Schemas of the dataset tables, keyed by table name.
TABLE_SCHEMAS = {
    "gnss_files": CATALOG_SCHEMA,
    "incoming_files": INCOMING_FILES_SCHEMA,
    "incoming_archives": INCOMING_ARCHIVES_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "side_files": SIDE_FILES_SCHEMA,
    "solver_runs": SOLVER_RUNS_SCHEMA,
    "solver_lines": SOLVER_LINES_SCHEMA,
    "solver_outputs": SOLVER_OUTPUTS_SCHEMA,
    "stored_positions": POSITIONS_SCHEMA,
    "stations": STATIONS_SCHEMA,
}
