"""Tests that CSV output is written as part files small enough for a single task to read."""

import pytest

from pricewright.runtime.session import default_settings
from pricewright.sources import csv_files
from pricewright.sources.csv_files import read_csv, write_csv
from tests.support import collect_sorted_rows


@pytest.fixture
def remarks(spark):
    return spark.range(250, numPartitions=1).selectExpr(
        "id", "concat('first', chr(10), 'line, ', id) AS remark"
    )


def test_large_partition_is_written_as_size_limited_part_files(
    spark, remarks, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "FIELDS_PER_PART", 200)
    write_csv(remarks, tmp_path / "out.csv")
    df = read_csv(spark, tmp_path / "out.csv", remarks.schema)
    assert sorted(
        read_csv(spark, part_file, remarks.schema).count()
        for part_file in df.inputFiles()
    ) == [50, 100, 100]
    assert collect_sorted_rows(df) == collect_sorted_rows(remarks)


def test_write_csv_respects_session_max_records_per_file(spark, remarks, tmp_path):
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": 50}):
        write_csv(remarks, tmp_path / "out.csv")
    assert len(list((tmp_path / "out.csv").glob("part-*"))) == 5
