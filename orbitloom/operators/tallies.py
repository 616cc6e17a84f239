"""Count and rank a catalog's jobs without enumerating every pair of observation and navigation files.

A window always starts when its observation file does. An observation file and a product set therefore match
the navigation files that start no later and end within a single time range, which the `reach` module aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from orbitloom.operators import matching
from orbitloom.operators.matching import (
    PRODUCT_PATH_COLUMNS,
    ROVER_PAIR_COLUMNS,
    SET_SPAN_COLUMNS,
    WINDOW_COLUMNS,
)
from orbitloom.operators.reach import (
    aggregate_ranges_per_span,
    aggregate_spans_per_range,
)
from orbitloom.operators.skew import lookup_join
from orbitloom.schemas import FILE_TYPES
from orbitloom.sources.scratch import materialise

_SPAN_COLUMNS = ["time_start", "time_end"]
_HAS_SPAN_SQL = "time_start IS NOT NULL AND time_end IS NOT NULL"


def count_product_sets(catalog: DataFrame) -> DataFrame:
    """Count the product sets for each span as `set_copies`. See `matching` for how the sets are formed."""
    clk_sp3_pairs = (
        catalog.filter("type IN ('clk', 'sp3')")
        .groupBy("time_start")
        .agg(expr("count_if(type = 'clk') * count_if(type = 'sp3') AS partners"))
    )
    ionex_counts = catalog.filter("type = 'ionex'").groupBy(_SPAN_COLUMNS).count()
    return ionex_counts.join(
        clk_sp3_pairs.filter("partners > 0"), "time_start"
    ).selectExpr(
        "time_start AS sat_time_start",
        "time_end AS sat_time_end",
        "count * partners AS set_copies",
    )


def _split_by_window_kind(ranges: DataFrame) -> DataFrame:
    """Split each range of navigation end times by window `kind`: `inverted`, `cut` (truncated) or `whole`."""
    first_valid_end = (
        "if(obs_start > obs_end, last_end + 1, greatest(first_end, obs_start))"
    )
    stack_expr = f"""stack(3,
        'inverted', first_end, least(last_end, {first_valid_end} - 1),
        'cut', {first_valid_end}, least(last_end, obs_end - 1L),
        'whole', greatest({first_valid_end}, obs_end), last_end) AS (kind, first_end, last_end)"""
    subranges = ranges.selectExpr(
        "* EXCEPT (first_end, last_end)", "obs_start AS start", stack_expr
    )
    return subranges.filter("first_end <= last_end")


def count_matches_by_span(catalog: DataFrame) -> DataFrame:
    """Count rover pairs and job inputs as `copies`, by observation span and whether the window is `inverted`.

    The product set span is populated for job input counts and null for rover pair counts.
    """
    observations, navigation = (
        catalog.filter(f"type = '{file_type}' AND {_HAS_SPAN_SQL}")
        .groupBy(_SPAN_COLUMNS)
        .count()
        .toDF(*columns)
        for file_type, columns in (
            ("obs", ["obs_start", "obs_end", "obs_copies"]),
            ("rinex", ["start", "end", "nav_copies"]),
        )
    )
    first_end, last_end = matching.matching_end_range("obs_end")
    pair_ranges = observations.withColumns(
        {"first_end": first_end, "last_end": last_end}
    )
    job_ranges = matching.join_covering_sets(observations, count_product_sets(catalog))
    ranges = job_ranges.unionByName(pair_ranges, allowMissingColumns=True)
    return aggregate_spans_per_range(
        materialise(_split_by_window_kind(ranges)), navigation, {"nav_copies": F.sum}
    ).selectExpr(
        "obs_start AS time_start",
        "obs_end AS time_end",
        *SET_SPAN_COLUMNS,
        "kind = 'inverted' AS inverted",
        "obs_copies * nav_copies * coalesce(set_copies, 1) AS copies",
    )


class FileJobCounts:
    """Job input counts for each file in a catalog.

    Different catalog rows can produce identical job inputs only if a path is `ambiguous`: registered with
    multiple spans. This is rare, as paths include their span. Pairs are enumerated only for such rover files.
    """

    def __init__(self, catalog: DataFrame):
        # Jobs use the name of observation files only, and ignore the end time of clock and orbit files.
        normalised = catalog.filter(f"type IN {FILE_TYPES}").withColumns(
            {
                "name": expr("if(type = 'obs', name, NULL)"),
                "time_end": expr("if(type IN ('clk', 'sp3'), time_start, time_end)"),
            }
        )
        files = (
            normalised.filter(_HAS_SPAN_SQL)
            .groupBy("name", "type", "path", *_SPAN_COLUMNS)
            .agg(count("*").alias("copies"))
        )
        is_ambiguous = expr(
            "min(time_start) < max(time_start) OR min(time_end) < max(time_end) AS ambiguous"
        )
        ambiguous = files.groupBy("type", "path").agg(is_ambiguous).filter("ambiguous")
        self._files = materialise(
            lookup_join(files, ambiguous, ["type", "path"], "left").fillna(
                {"ambiguous": False}
            )
        )
        product_sets = materialise(self._product_sets())
        self._ranges = materialise(
            matching.join_covering_sets(
                self._in_role("obs", "NOT ambiguous"), product_sets
            )
        )
        self._listed = self._list_ambiguous(product_sets)

    def _in_role(self, role: str, condition: str = "true") -> DataFrame:
        suffixes = {
            "name": "name",
            "path": "path",
            "time_start": "start",
            "time_end": "end",
            "copies": "copies",
        }
        columns = (
            f"{column} AS {role}_{suffix}" for column, suffix in suffixes.items()
        )
        files = self._files.filter(
            f"type = '{matching.FILE_TYPE_BY_ROLE[role]}' AND {condition}"
        )
        return files.selectExpr(*columns).withColumnRenamed("obs_name", "name")

    def _navigation(self) -> DataFrame:
        return self._in_role("nav", "NOT ambiguous").withColumnsRenamed(
            {"nav_start": "start", "nav_end": "end"}
        )

    def _product_sets(self) -> DataFrame:
        """Return product sets with `set_copies`. Each row represents `sets` distinct sets by their minimum paths."""

        def aggregate_products(role: str) -> DataFrame:
            # Keep one row per clock or orbit file for joining to ambiguous ionosphere files.
            exploded = self._in_role(role).selectExpr(
                "*", "explode(array(false, true)) AS ambiguous"
            )
            path_key = expr(f"if(ambiguous, {role}_path, NULL) AS {role}_itself")
            return exploded.groupBy(
                col(f"{role}_start").alias("time_start"), "ambiguous", path_key
            ).agg(
                expr(f"min({role}_path) AS {role}_path"),
                expr(f"count(*) AS {role}_files"),
                expr(f"sum({role}_copies) AS {role}_copies"),
            )

        join_keys = ["time_start", "ambiguous"]
        joined = (
            self._files.filter("type = 'ionex'")
            .join(aggregate_products("clk"), join_keys)
            .join(aggregate_products("sp3"), join_keys)
        )
        return joined.selectExpr(
            "clk_path",
            "sp3_path",
            "path AS ionex_path",
            "time_start AS sat_time_start",
            "time_end AS sat_time_end",
            "clk_files * sp3_files AS sets",
            "clk_copies * sp3_copies * copies AS set_copies",
        )

    def _list_ambiguous(self, product_sets: DataFrame) -> DataFrame:
        """Join the distinct rover pairs that have an ambiguous file to each covering product set, counting `copies`."""
        observations = self._in_role("obs", "ambiguous").withColumn(
            "meets_all", lit(True)
        )
        observations = observations.union(
            self._in_role("obs", "NOT ambiguous").withColumn("meets_all", lit(False))
        )
        navigation = self._in_role("nav").withColumn("meets_all", lit(True))
        navigation = navigation.union(
            self._in_role("nav", "ambiguous").withColumn("meets_all", lit(False))
        )
        pairs = matching.band_join(observations, navigation, "meets_all").groupBy(
            ROVER_PAIR_COLUMNS
        )
        pair_counts = pairs.agg(expr("sum(obs_copies * nav_copies) AS copies"))
        job_inputs = matching.containment_join(
            pair_counts, *WINDOW_COLUMNS, product_sets
        ).withColumn("copies", expr("copies * set_copies"))
        return (
            job_inputs.limit(0)
            if self._files.filter("ambiguous AND type IN ('obs', 'rinex')").isEmpty()
            else job_inputs
        )

    def by_observation(self) -> DataFrame:
        """Group job inputs by observation file, keeping inverted and non-inverted windows in separate groups.

        Each row contains the group's top-ranked input (by longest window, then by path), the number of
        distinct `inputs` in the group, and their total `copies`.
        """
        aggregations = {
            "nav_copies": F.sum,
            "nav_files": F.sum,
            "first_path": F.min,
            "latest": F.min,
        }
        latest_sort_key = "struct(-bigint(end) AS earliness, nav_path) AS latest"
        navigation = self._navigation().selectExpr(
            "*", "1L AS nav_files", "nav_path AS first_path", latest_sort_key
        )
        # All `whole` windows have the same length. Otherwise, the navigation file that ends last ranks first.
        negated_end = "greatest(latest.earliness, -bigint(obs_end))"
        best_path = "if(kind = 'whole', first_path, latest.nav_path)"
        group_keys = ["name", "obs_path", *PRODUCT_PATH_COLUMNS, "sets"]
        range_totals = aggregate_spans_per_range(
            _split_by_window_kind(self._ranges), navigation, aggregations
        ).selectExpr(
            *group_keys,
            "obs_start AS rover_time_start",
            "kind",
            f"named_struct('earliness', {negated_end}, 'nav_path', {best_path}) AS best",
            "nav_files",
            "obs_copies * nav_copies * set_copies AS copies",
        )
        ambiguous_inputs = self._listed.selectExpr(
            *group_keys,
            "rover_time_start",
            "concat(rover_time_end, ' ', nav_path) AS kind",
            "struct(-bigint(rover_time_end) AS earliness, nav_path) AS best",
            "1L AS nav_files",
            "copies",
        )
        # The same products may cover a group under several spans. The longest matches a superset of the others' files.
        agg_exprs = (
            "min(best) AS best",
            "max(nav_files) AS nav_files",
            "sum(copies) AS copies",
        )
        groups = (
            range_totals.union(ambiguous_inputs)
            .groupBy(*group_keys, "rover_time_start", "kind")
            .agg(*map(expr, agg_exprs))
        )
        return groups.selectExpr(
            "* EXCEPT (best, kind, nav_files, sets)",
            "best.nav_path",
            "int(-best.earliness) AS rover_time_end",
            "nav_files * sets AS inputs",
        )

    def _navigation_uses(self) -> DataFrame:
        ranges = self._ranges.withColumnRenamed("obs_start", "start")
        range_columns = ["start", "first_end", "last_end"]
        job_counts = ranges.selectExpr(
            *range_columns, "obs_copies * set_copies AS copies", "0L AS observations"
        )
        widest_ranges = ranges.groupBy("obs_path", "start", "first_end").agg(
            F.max("last_end").alias("last_end")
        )
        obs_counts = widest_ranges.selectExpr(
            *range_columns, "0L AS copies", "1L AS observations"
        )
        nav_totals = aggregate_ranges_per_span(
            self._navigation(),
            job_counts.union(obs_counts),
            {"copies": F.sum, "observations": F.sum},
        )
        ambiguous_totals = self._listed.groupBy("nav_path").agg(
            F.sum("copies"), count_distinct("obs_path")
        )
        usage = nav_totals.selectExpr(
            "nav_path AS path", "nav_copies * copies AS copies", "observations"
        ).union(ambiguous_totals)
        agg_exprs = (
            F.sum(column).alias(column) for column in ("copies", "observations")
        )
        return usage.groupBy("path", lit("nav").alias("role")).agg(*agg_exprs)

    def uses(self) -> DataFrame:
        """For each `path` and `role`, count the job inputs that use it (`copies`) and their distinct `observations`."""
        ranges = self._ranges.withColumnRenamed("obs_start", "start")
        range_totals = aggregate_spans_per_range(
            ranges, self._navigation(), {"nav_copies": F.sum}
        )
        group_keys = ["obs_path", "ionex_path", "sat_time_start"]
        job_counts = range_totals.selectExpr(
            *group_keys, "obs_copies * nav_copies * set_copies AS copies"
        )
        job_counts = job_counts.union(self._listed.select(job_counts.columns))
        job_counts = materialise(
            job_counts.groupBy(group_keys).agg(F.sum("copies").alias("copies"))
        )

        # Allocate each start time's jobs to its clock files in proportion to their copies; likewise for orbit files.
        products = self._files.filter("type IN ('clk', 'sp3')")
        products = products.selectExpr(
            "type", "path", "time_start AS sat_time_start", "copies AS own"
        )
        product_totals = products.groupBy("type", "sat_time_start").agg(
            F.sum("own").alias("rivals")
        )
        allocations = lookup_join(
            job_counts,
            products.join(product_totals, ["type", "sat_time_start"]),
            ["sat_time_start"],
        )
        usage = job_counts.selectExpr(
            "stack(2, obs_path, 'obs', ionex_path, 'ionex') AS (path, role)",
            "obs_path",
            "copies",
        )
        usage = usage.union(
            allocations.selectExpr(
                "path", "type", "obs_path", "copies DIV rivals * own"
            )
        )
        agg_exprs = F.sum("copies").alias("copies"), count_distinct("obs_path").alias(
            "observations"
        )
        return (
            usage.groupBy("path", "role")
            .agg(*agg_exprs)
            .unionByName(self._navigation_uses())
        )
