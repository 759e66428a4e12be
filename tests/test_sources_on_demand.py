"""Sources open on first use, CSV columns may come in any order, and clean input publishes."""

from __future__ import annotations

import os

import pytest

from marketlens import jobs
from marketlens.sources.tables import read_source


def test_a_job_needs_only_its_own_sources(spark, odd, scratch):
    read_source(spark, odd, "geolocation").write.parquet(f"{scratch}/geolocation.parquet")
    assert jobs.zip_centroids(spark, scratch).count() == jobs.zip_centroids(spark, odd).count() > 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.latest_reviews(spark, scratch)
