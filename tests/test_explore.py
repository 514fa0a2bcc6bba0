"""Question answering, recommendations and first-look frames."""

from __future__ import annotations
from opendata_spark.plans import explore


def test_dashboard_adds_missing_shares(spark, tables_dir):
    frames = explore.dashboard_frames(spark, tables_dir).where("frame = 'missing'")
    assert frames.count() == 19
