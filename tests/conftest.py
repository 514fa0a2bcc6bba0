"""Shared fixtures: one local Spark session and the test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import TABLE_SETS
from opendata_spark.session import build_session, ship_package

@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8, conf={"spark.opendata.output.dir": out})
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the environment names no checkpoint folder.
        session.sparkContext.setCheckpointDir(f"{out}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(params=TABLE_SETS, ids=lambda p: os.path.basename(p))
def tables_dir(request):
    return request.param
