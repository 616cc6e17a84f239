"""Tests for rewriting profiles and distributing their auxiliary files."""

import pyarrow as pa
import pytest
from orbitloom.queries import all_queries, planning_sql, processing_sql
from orbitloom.queries.planning import localised_profiles
from orbitloom.schemas import SIDE_FILES_SCHEMA
from tests import awkward, samples
from tests.support import assert_matches_sql, write_dataset


@pytest.mark.parametrize(
    "name",
    ["localised_profiles", "job_commands", "job_profile_texts", "process_resume"],
)
def test_handles_large_number_of_profiles(spark, tmp_path, name):
    data_dir = write_dataset(
        tmp_path,
        gnss_files=[*samples.products(), samples.daily_observation("abcd.24o")],
        profiles=[
            (f"{i}.conf", f"file-dcbfile=/aux/a.atx\nfile-ionofile\nx={i}")
            for i in range(1_001)
        ],
        side_files=awkward.AUXILIARY_FILES,
    )
    sql = getattr(
        processing_sql if name.startswith("process") else planning_sql, name.upper()
    )
    assert (
        assert_matches_sql(all_queries()[name](spark, data_dir), sql, data_dir) == 1_001
    )
