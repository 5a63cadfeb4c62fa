"""Posting text written pair by pair."""

import pytest
from tallyspark.plans.text import jobs
from tallyspark.sources.posting_writer import write_postings


def test_nothing_to_write(spark, tmp_path):
    out = str(tmp_path / "none")
    write_postings(spark.createDataFrame([], jobs.TF_SCHEMA), out)
    assert spark.read.text(out).count() == 0
