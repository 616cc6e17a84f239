"""The results table: positions stored as ORC, partitioned by day and updated atomically."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orbitloom.functions.sql import quote_literal
from orbitloom.functions.times import DAY, to_period_index
from orbitloom.schemas import INT, POSITIONS_SCHEMA, build_schema
from orbitloom.sources.folders import Folder
from orbitloom.sources.tables import VersionedTable

_STORED_SCHEMA = build_schema(POSITIONS_SCHEMA, revision=INT)

# The Hive metastore limits locations to 4,000 characters. Above this threshold, a merge compacts
# day partitions that are spread across versions to shorten the location.
_LOCATION_LENGTH_THRESHOLD = 2_500

# DESCRIBE EXTENDED rows that appear only for partitioned or bucketed tables.
_PARTITION_INFO_LABEL = "# Partition Information"
_NUM_BUCKETS_LABEL = "Num Buckets"


class ResultsTable:
    """Positions stored in a `VersionedTable` and exposed as a 15-column SQL table pointing at the current files.

    Updating the table location is a single catalog operation, so writes are atomic for readers. The constructor
    creates the table if it is missing, and updates a stale location left by an interrupted job.

    A table created by another application is rejected unless `take_over` is set. In that case it is left
    unchanged until the first write repoints it. Its original data files are left in place.
    """

    def __init__(self, table: str, folder: Folder, take_over: bool = False):
        self.spark = folder.spark
        self.table = table
        self.files = VersionedTable(
            folder, _STORED_SCHEMA, to_period_index("timestamp", DAY), "orc"
        )
        self._no_files = (folder / "empty").create().uri
        if not self.spark.catalog.tableExists(table):
            self._create()
        elif self._is_foreign():
            if take_over:
                return
            raise ValueError(
                f"table {table} belongs to something else; take it over or use another database"
            )
        if self._location() != self._current_files():
            self._point_at_files()

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.table} ({POSITIONS_SCHEMA.toDDL()}) USING orc LOCATION {quote_literal(self._no_files)}"
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} {clause}")

    def _description(self) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.table}").collect()
        }

    def _location(self) -> str:
        """Return the location URI of the SQL table, or an empty string if it is a view."""
        location = self._description().get("Location")
        return Folder(self.spark, location).uri if location else ""

    def _current_files(self) -> str:
        return self.files.pattern() or self._no_files

    def _is_foreign(self) -> bool:
        return not self._location().startswith(f"{self.files.folder.uri}/")

    def _has_plain_layout(self) -> bool:
        """Return whether the table is ORC, matches `POSITIONS_SCHEMA`, and is neither partitioned nor bucketed."""
        metadata = self._description()
        is_orc = (
            "orc"
            in f"{metadata.get('Provider')} {metadata.get('Serde Library')}".lower()
        )
        schema_matches = (
            self.spark.table(self.table).schema.simpleString().lower()
            == POSITIONS_SCHEMA.simpleString()
        )
        return (
            is_orc
            and schema_matches
            and metadata.keys().isdisjoint({_PARTITION_INFO_LABEL, _NUM_BUCKETS_LABEL})
        )

    def _point_at_files(self) -> None:
        self._alter(f"SET LOCATION {quote_literal(self._current_files())}")

    def _set_aside(self, backup_table: str) -> None:
        was_partitioned = _PARTITION_INFO_LABEL in self._description()
        self._alter(f"RENAME TO {backup_table}")
        self._create()
        self._point_at_files()
        if was_partitioned:
            # Some catalogs don't update partition locations when a managed table is renamed.
            self.spark.sql(f"REPAIR TABLE {backup_table} SYNC PARTITIONS")

    def read(self) -> DataFrame:
        """Read the stored positions."""
        return self.spark.table(self.table).select(POSITIONS_SCHEMA.names)

    def read_marked(self, revision: int) -> DataFrame:
        """Read the stored positions, with an `is_new` flag for rows added in the given revision."""
        return self.files.read().selectExpr(
            *POSITIONS_SCHEMA.names, f"revision = {revision} AS is_new"
        )

    def days_to_rewrite(self, positions: DataFrame) -> list[int]:
        """Return the day partitions to overwrite when merging `positions`.

        If the table is being taken over, its rows are first migrated into the versioned table.
        """
        if self._is_foreign():
            self.replace(self.read())
        days = set(self.files.partitions_of(positions))
        if len(self.files.pattern() or "") > _LOCATION_LENGTH_THRESHOLD:
            days |= self.files.changed_partitions()
        return sorted(days)

    def replace(
        self,
        positions: DataFrame,
        days: Iterable[int] | None = None,
        retained: DataFrame | None = None,
    ) -> int:
        """Overwrite all positions, or only the partitions in `days`, and return the new revision.

        `retained` holds the existing rows to preserve in those partitions. A table being taken over can't be
        repointed if its layout is incompatible, so it is renamed to `<table>_before_<revision>` just before the
        new table is created.
        """
        revision = self.files.version() + 1
        new_rows = positions.select(
            *POSITIONS_SCHEMA.names, lit(revision).alias("revision")
        )
        self.files.write(
            new_rows if retained is None else new_rows.unionByName(retained), days
        )
        if self._is_foreign() and not self._has_plain_layout():
            self._set_aside(f"{self.table}_before_{revision}")
        else:
            self._point_at_files()
        return revision
