"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("claimlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with NULLs, repeated rows and repeated keys, next to the scale folders."""
    odd = DATA_ROOT / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows table folder next to the scale folders")
    return str(odd)


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)
