"""Test the rolling checkpoint that lets recipe search keep a single copy of its candidates in Spark."""

import tracemalloc
from contextlib import closing

import pytest
from pricewright.runtime import files
from pricewright.runtime.scratch import RollingCheckpoint
from tests.support import collect_column


def test_rolling_checkpoint_retains_only_latest_version(spark):
    with closing(RollingCheckpoint("numbers")) as checkpoint:
        first_df = checkpoint.store(spark.range(3))
        second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
        assert sorted(collect_column(second_df, "id")) == [1, 2, 3]
        assert not files.exists(spark, first_df.inputFiles()[0])
    assert not files.exists(spark, second_df.inputFiles()[0])
