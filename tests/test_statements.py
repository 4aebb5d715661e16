"""Every job with a DuckDB reference query returns the same rows without using a cross join."""

import re

import pytest

from soundshelf.jobs import JOBS
from tests.compare import assert_matches_sql, explain_plan, get_reference_sql
from tests.tables import SCHEMAS, write_tables


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, input_dir, name):
    result_df = JOBS[name](spark, input_dir)
    assert_matches_sql(result_df, get_reference_sql(name), input_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(result_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        *("table_profile", "summary_stats", "outlier_fences", "correlation_matrix"),
        *(
            "capping_density",
            "read_one_cluster",
            "evaluate_random_song",
            "precision_grid",
        ),
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    empty_dir = write_tables(tmp_path, **{table: [] for table in SCHEMAS})
    assert_matches_sql(JOBS[name](spark, empty_dir), get_reference_sql(name), empty_dir)
