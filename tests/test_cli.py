"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run(
        [sys.executable, "-m", "tendero", "--master", "local[2]", *args],
        capture_output=True, text=True, env=env, timeout=900,
    )


def test_cli_writes_a_job_result(sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "scorecard")
    done = _run("job", "plans.geography.geography_report", sf0001, "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
