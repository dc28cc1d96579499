"""Every module imports without a Spark session (no columns built at import time)."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import importlib, pkgutil, hourbook
from pyspark import SparkContext
names = [m.name for m in pkgutil.walk_packages(hourbook.__path__, "hourbook.")]
for name in names:
    importlib.import_module(name)
assert SparkContext._active_spark_context is None
print(len(names))
"""


def test_modules_import_without_a_session():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, env=env, timeout=120)
    assert done.returncode == 0, done.stderr
    assert int(done.stdout.strip().splitlines()[-1]) >= 30
