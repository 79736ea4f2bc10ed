"""Test CSV I/O, versioned exports, snapshots and the shared checkpoint directory. All test data is synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from pricewright.cli import main
from pricewright.jobs.loading import load_csv
from pricewright.operators.networks import (
    apply_network,
    networks_from_table,
    reconstruction_errors,
)
from pricewright.operators.profile import describe_contents
from pricewright.runtime.scratch import get_checkpoint_root
from pricewright.sources.csv_files import export_versioned, read_csv, write_csv
from pricewright.sources.csv_lines import classify_lines, get_latest_records, read_lines
from pricewright.sources.snapshots import SnapshotTable
from pricewright.sources.tables import read_table, stream_table
from pricewright.sources.vectors import classify_vector_lines, parse_vectors
from tests.support import INF, collect_sorted_rows, collect_column


def test_read_csv_infers_schema_from_all_rows_and_parses_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Id,gappy,text,void,a.b\n1,NA,None,,1.5\n5000000000,2,"N/A",null,"2"\n'
    )
    df = read_csv(spark, tmp_path / "a.csv")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "double",
    ]
    assert collect_sorted_rows(df) == [
        (1, None, "None", None, 1.5),
        (5_000_000_000, 2, None, None, 2),
    ]


def test_schema_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("LotArea,Other,Id\n80.5,x,1\n")
    schema = StructType.fromDDL("key bigint, lot_area double, price double")
    options = {"aliases": {"Id": "key"}}
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "a.csv", schema, optional=["price"], **options)
    ) == [(1, 80.5)]
    with pytest.raises(ValueError, match="price"):
        read_table(spark, tmp_path / "a.csv", schema, **options)
    with pytest.raises(PySparkException, match="other.*double.*x"):
        read_table(
            spark, tmp_path / "a.csv", StructType.fromDDL("other double")
        ).collect()


def test_parquet_read_enforces_schema(spark, table, tmp_path):
    table("area int", 80).write.parquet(str(tmp_path / "t"))
    assert read_table(
        spark, tmp_path / "t", StructType.fromDDL("area double")
    ).dtypes == [("area", "double")]
    with pytest.raises(ValueError, match="price"):
        read_table(spark, tmp_path / "t", StructType.fromDDL("price double"))


def test_csv_round_trip_preserves_whitespace_quotes_and_precision(
    spark, table, tmp_path
):
    df = table(
        "text string, x double",
        (' a, "b" \\', 0.1 + 0.2),
        ("é\nline", 1e-300),
        (None, -INF),
    )
    write_csv(df, tmp_path / "out.csv")
    assert collect_sorted_rows(
        read_csv(spark, tmp_path / "out.csv", df.schema, multiline=True)
    ) == collect_sorted_rows(df)
    assert read_csv(spark, tmp_path / "out.csv", multiline=True).dtypes == df.dtypes


def test_export_uses_first_available_version(table, tmp_path):
    df = table("key double", 7.0).drop("id")
    (tmp_path / "new" / "out v_02.csv").mkdir(parents=True)
    names = [
        export_versioned(df, tmp_path / "new" / "out.csv", "key").rpartition("/")[2]
        for _ in range(3)
    ]
    assert names == ["out.csv", "out v_01.csv", "out v_03.csv"]
    assert [
        part.read_text() for part in (tmp_path / "new" / "out.csv").glob("part-*")
    ] == ["key\n7\n"]


@pytest.mark.parametrize(
    ("outcome", "lines"),
    [
        ("header", ["key,x,note", "key,"]),
        ("empty", [""]),
        (
            "bad_shape",
            ["1,2", "1,2,a,b", '1,2,"a', '1,2,a"b', '1,2,"a"b', '1,2, "a"', "NA,2"],
        ),
        ("no_id", [",2,a", '"NA",word,a']),
        (
            "bad_number",
            [
                "1.0,2,a",
                "1, 2,a",
                "1,inf,a",
                "1,1e,a",
                "1,.,a",
                "1,None,a",
                f"{'9' * 19},2,a",
            ],
        ),
        (
            "record",
            [
                "1,2,a",
                '"+1","-.5e3",""',
                "1,NaN,",
                '1,2,"' + 'long, ""remark"" ' * 20_000 + '"',
            ],
        ),
    ],
)
def test_line_classification(table, outcome, lines):
    schema = StructType.fromDDL("key bigint, x double, note string")
    classified_df = classify_lines(table("line_text string", *lines), schema)
    assert collect_column(classified_df, "outcome") == [outcome] * len(lines)


def test_deduplication_keeps_latest_record_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "key,note\n" + "".join(f'{n % 2},"say ""{n}"""\n' for n in range(2000))
    )
    schema = StructType.fromDDL("key bigint, note string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines_df = read_lines(spark, tmp_path)
        latest = collect_sorted_rows(
            get_latest_records(classify_lines(lines_df, schema), schema, ["line_id"]),
            "note",
            "n_versions",
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert latest == [('say "1998"', 1000), ('say "1999"', 1000)]


def test_vector_parsing_skips_header_and_label(table):
    classified_df = classify_vector_lines(
        table("line_text string", "label,p0,p1", "7,0.5,-2", "7,NA,1", "7,1"), width=2
    )
    assert collect_column(classified_df, "outcome") == [
        "header",
        "record",
        "malformed",
        "malformed",
    ]
    assert collect_sorted_rows(parse_vectors(classified_df, "id")) == [(2, [0.5, -2])]


def test_network_validation_and_forward_pass(table):
    schema = "net_name string, layer_no int, unit_no int, activation string, bias double, weights array<double>"
    units = [
        ("n", 2, 1, "linear", 1.0, [1.0, 10.0]),
        ("n", 1, 2, "relu", 0.0, [-1.0, 0.0]),
        ("n", 1, 1, "sigmoid", 0.0, [0.0, 1.0]),
    ]
    networks = networks_from_table(table(schema, *units), 2)
    vectors_df = table("v array<double>", [-2.0, 0.0], [2.0, -1e6])
    assert collect_column(apply_network(vectors_df, "v", networks["n"]), "output") == [
        [21.5],
        [1.0],
    ]
    with pytest.raises(ValueError, match="as many outputs"):
        reconstruction_errors(vectors_df, "id", "v", networks)
    with pytest.raises(ValueError, match="Layer 2 .* 2 weights for 1 inputs"):
        networks_from_table(table(schema, *units[:2]), 2)
    with pytest.raises(ValueError, match="softmax"):
        networks_from_table(table(schema, ("n", 1, 1, "softmax", 0.0, [1.0])), 1)


def test_failed_write_preserves_previous_snapshot_and_can_be_retried(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        snapshot_table.read()
    first_df = snapshot_table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        snapshot_table.replace(
            spark.range(100).selectExpr(
                "IF(id < 90, id, raise_error('stopped midway')) AS id"
            )
        )
    snapshot_table.stage(spark.range(4))
    assert snapshot_table.read().count() == 3
    snapshot_table.replace(spark.range(5), source="test")
    assert (
        snapshot_table.read().count(),
        snapshot_table.current().notes,
        first_df.count(),
    ) == (5, {"source": "test"}, 3)


def test_cluster_requires_shared_checkpoint_dir():
    def make_mock_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_root(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_mock_session({}))


@pytest.mark.parametrize("bad_line", ["2,cut", "2,one,too,many"])
def test_wrong_field_count_raises_regardless_of_column_pruning(
    spark, tmp_path, bad_line
):
    (tmp_path / "a.csv").write_text(f"key,a,b\n1,x,y\n{bad_line}\n")
    schema = StructType.fromDDL("key bigint, a string, b string")
    df = read_table(spark, tmp_path / "a.csv", schema)
    stream_writer = (
        stream_table(spark, tmp_path / "a.csv", schema)
        .select("key")
        .writeStream.trigger(availableNow=True)
    )
    actions = [df.count, df.select("key").collect, df.filter("key = 1").collect]
    actions += [lambda: stream_writer.format("noop").start().awaitTermination()]
    for action in [
        *actions,
        lambda: load_csv(spark, tmp_path / "a.csv", str(tmp_path / "table")),
    ]:
        with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
            action()
    assert not (tmp_path / "table").exists()


def test_load_combines_files_into_one_table_with_inferred_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'key,size,note,word\n1,-2," two\n""lines""",inf\n'
    )
    (tmp_path / "in" / "b.csv").write_text(
        "key,size,note,word\r\n2,NA,NA,1\r\n2,NA,NA,1\r\n"
    )
    main(["load", str(tmp_path / "in"), str(tmp_path / "table")])
    loaded_df = SnapshotTable(spark, str(tmp_path / "table")).read()
    assert collect_sorted_rows(loaded_df) == [
        (1, -2, ' two\n"lines"', "inf"),
        (2, None, None, "1"),
        (2, None, None, "1"),
    ]
    assert collect_sorted_rows(describe_contents(loaded_df)) == [
        ("key", "bigint", 3, 0, 5 / 3, None, None),
        ("note", "string", 3, 2, None, 12, 1),
        ("size", "double", 3, 2, 2, None, None),
        ("word", "string", 3, 0, None, 5, 0),
    ]
    assert describe_contents(loaded_df.limit(0)).isEmpty()


def test_retry_after_failed_export_reuses_original_path(spark, tmp_path):
    failing_df = spark.range(100).selectExpr(
        "IF(id < 90, id, raise_error('stopped midway')) AS id"
    )
    with pytest.raises(Exception, match="stopped midway"):
        export_versioned(failing_df, tmp_path / "output.csv")
    assert not (tmp_path / "output.csv").exists()
    assert export_versioned(spark.range(100), tmp_path / "output.csv") == str(
        tmp_path / "output.csv"
    )
    assert read_csv(spark, tmp_path / "output.csv").count() == 100
