"""Tests for the lifecycle of intermediate tables."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from driftload.sources.folder import Folder
from driftload.sources.scratch import read_or_compute_table

APPLICATION_SCRIPT = """
import sys
from pathlib import Path
from driftload.sources.scratch import materialize, write_table
from tests.support import start_session

spark = start_session(Path(sys.argv[1]))
intermediate = materialize(spark.range(3), "test")
result = write_table(intermediate, f"{sys.argv[1]}/result")
print(intermediate.inputFiles()[0], result.inputFiles()[0])
"""


def test_application_exit_removes_intermediate_tables_and_keeps_results(tmp_path):
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    intermediate_path, result_path = (
        Path(urlparse(uri).path) for uri in stdout.split()[-2:]
    )
    assert result_path.exists() and not intermediate_path.parents[1].exists()


def test_table_is_recomputed_only_until_write_succeeds(spark, tmp_path):
    def read_or_compute_values(value_expr: str) -> list[int]:
        df = spark.range(3).selectExpr(f"{value_expr} AS value")
        result_df = read_or_compute_table(
            spark, Folder(spark, tmp_path), "numbers", lambda: df
        )
        return sorted(row.value for row in result_df.collect())

    with pytest.raises(PySparkException):
        read_or_compute_values("IF(id < 2, id, raise_error('stopped'))")
    assert read_or_compute_values("id") == [0, 1, 2]
    assert read_or_compute_values("id + 10") == [0, 1, 2]
