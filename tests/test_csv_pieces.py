"""Tests that splitting a large CSV file across tasks preserves its rows. All file contents are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from pricewright.runtime.session import default_settings
from pricewright.sources import csv_files
from pricewright.sources.csv_files import STRICT_READ_OPTIONS, read_csv_text

REMARKS = [
    "plain",
    '"two\nlines"',
    '5" pipe',
    '"say ""hi""\n\n7,é"',
    '""',
    "",
    '"\n"',
    '",\r\n"""',
    '"a\rb"',
]


def csv_text(first_id: int = 0, line_end: str = "\n") -> bytes:
    """Build CSV content whose middle record spans several input splits."""
    remarks = [*REMARKS * 12, '"' + "9,like a record\n" * 80 + '"', *REMARKS * 12]
    return line_end.join(
        ["id,remark", *(f"{n},{text}" for n, text in enumerate(remarks, first_id))]
    ).encode()


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGEST_WHOLE_FILE", 1000, raising=False)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        yield


def assert_matches_unchunked_read(spark, actual_df, path) -> None:
    expected_df = spark.read.options(**STRICT_READ_OPTIONS, multiLine=True).csv(
        str(path)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_large_files_are_split_across_tasks(spark, tmp_path):
    partition_dir = tmp_path / "all sales" / "year=2020"
    partition_dir.mkdir(parents=True)
    (partition_dir / "unix 1.csv").write_bytes(csv_text() + b"\n\n999,caf\xe9\n")
    (partition_dir / "windows.csv").write_bytes(
        b"\xef\xbb\xbf" + csv_text(1000, "\r\n")
    )
    (partition_dir / "small.csv").write_bytes(b'id,remark\n2000,"a\nb"\n')
    df = read_csv_text(spark, partition_dir.parent)
    assert_matches_unchunked_read(spark, df, partition_dir.parent)
    rows_per_task = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 436 and max(rows_per_task) < 50


def test_unsplittable_files_are_read_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGEST_WHOLE_FILE", 100)
    (tmp_path / "sound.csv").write_bytes(csv_text())
    (tmp_path / "returns.csv").write_bytes(csv_text(1000, "\r"))
    (tmp_path / "stray.csv").write_bytes(csv_text(2000).replace(b"plain", b'"pla"in'))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(csv_text(3000)))
    assert_matches_unchunked_read(spark, read_csv_text(spark, tmp_path), tmp_path)


@pytest.mark.parametrize(
    ("sound", "broken"),
    [(b"\n9,plain", b"\n9,plain,more"), (b"id,remark", b"remark,id")],
)
def test_split_file_raises_on_malformed_row_or_header_mismatch(
    spark, tmp_path, sound, broken
):
    (tmp_path / "a.csv").write_bytes(csv_text())
    (tmp_path / "b.csv").write_bytes(csv_text().replace(sound, broken))
    df = read_csv_text(spark, tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()
