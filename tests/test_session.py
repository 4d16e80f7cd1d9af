"""Tests for cleanup of the shared checkpoint directory on process exit."""

import subprocess
import sys
from pathlib import Path

import mastwatch

PROGRAM = """
import sys
from mastwatch.session import build_session, materialize, work_folder

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
materialize(spark.range(3)).write.parquet(work_folder(spark) + "/result")
spark.stop()
"""


def test_exit_deletes_intermediate_tables_but_preserves_outputs_and_other_runs(
    tmp_path,
):
    (tmp_path / "mastwatch-earlier" / "table").mkdir(parents=True)
    project_root = Path(mastwatch.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", PROGRAM, str(tmp_path)],
        cwd=project_root,
        check=True,
        timeout=300,
    )
    assert sorted(path.name for path in tmp_path.glob("mastwatch-*/*")) == [
        "result",
        "table",
    ]
