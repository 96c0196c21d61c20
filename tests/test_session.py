"""Tests that intermediate files are cleaned up when the process that wrote them exits."""

import subprocess
import sys
from pathlib import Path

import comptoir

SPOOL_AND_STOP_SCRIPT = """
import sys
from comptoir.session import build_session, spooled
spark = build_session({"spark.master": "local[1]", "spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1]})
print(spooled(spark.range(3)).inputFiles()[0])
spark.stop()
"""


def test_exit_cleanup_removes_spool_files_and_preserves_unrelated_files(tmp_path):
    (tmp_path / "theirs.parquet").write_text("keep me")
    command = [sys.executable, "-c", SPOOL_AND_STOP_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(comptoir.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert str(tmp_path) in result.stdout
    assert [path.name for path in tmp_path.rglob("*.parquet")] == ["theirs.parquet"]
