"""Every job whose result SQL can state returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import os

import pytest

from freightline import jobs
from freightline.sql import statements
from tests.tables import assert_same_rows, duck, duck_rows, spark_rows

JOBS = sorted(statements())
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, job, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, job)(spark, data_dir)
    names, want = duck_rows(duck(data_dir), statements()[job])
    assert result.columns == names
    assert_same_rows(spark_rows(result), want)
