"""Tests for batch job outputs, reporting and rerun behavior."""

import logging
import math
import os
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewright.cli import main
from pricewright.houses.features import HouseFeatures
from pricewright.houses.pricing import (
    PriceEstimator,
    PriceModel,
    PriceTarget,
    training_rows,
)
from pricewright.houses.schema import (
    HEADER_ALIASES,
    MEASURE_COLUMNS,
    SALE_SCHEMA,
    DEFAULT_RANK_MAPS,
)
from pricewright.houses.validation import cross_validate_with_preparation
from pricewright.jobs import deliveries, images
from pricewright.jobs.evaluation import evaluate_on_deliveries
from pricewright.jobs.preparation import (
    prepare_tables,
    prepare_trimmed_tables,
    validate_and_publish,
)
from pricewright.jobs.pricing import price_houses
from pricewright.jobs.tokens import prepare_tokens
from pricewright.learners import LEARNERS, ElasticNet, ElasticNetCV
from pricewright.learners.selection import select_interactions
from pricewright.operators.metrics import rmse
from pricewright.operators.networks import networks_from_table
from pricewright.operators.recipes import (
    Operand,
    Recipe,
    form_recipes,
    recipes_to_table,
)
from pricewright.operators.roles import roles_of
from pricewright.plans.catalog import QUERIES
from pricewright.sources.csv_files import read_csv, write_csv
from pricewright.sources.snapshots import SnapshotTable
from tests.brute_force import load, load_labeled_sales
from tests.support import (
    SMALL_ENSEMBLE_PARAMS,
    INF,
    assert_same_table,
    collect_sorted_rows,
)

SAMPLE_RECIPES = [
    Recipe.of(Operand("total_sqf", "log")),
    Recipe.of(Operand("overall_qual")),
    Recipe.of(Operand("neighborhood_index"), "multiply", Operand("time_index")),
]


def read_snapshot(spark, *path_parts):
    return SnapshotTable(spark, str(Path(*path_parts))).read()


@pytest.fixture
def inputs(tables):
    return tables.path("house_train"), tables.path("house_score")


def test_default_rank_maps_match_sample_data(tables):
    assert tables.rank_maps() == DEFAULT_RANK_MAPS


def test_price_houses_reports_metrics_and_versions_output(
    spark, inputs, small_dir, tmp_path, caplog
):
    recipes = [
        *SAMPLE_RECIPES,
        Recipe("per_pool", Operand("lot_area"), "divide", Operand("pool_area")),
    ]
    with caplog.at_level(logging.INFO, "pricewright"):
        first = price_houses(
            spark, *inputs, str(tmp_path / "prices.csv"), recipes=recipes
        )
    assert first.rejected_recipes == ["per_pool"]
    assert (
        first.n_sales_left_out
        == len(load(small_dir, "house_train")) - len(load_labeled_sales(small_dir))
        > 0
    )
    assert (
        f"{first.validation.mean_rmse:.6f}" in caplog.text
        and first.scoring_rmse is None
    )
    holdout_df = first.validation.out_of_fold(first.training_rows).where(
        first.validation.folds.holds(2)
    )
    assert rmse(holdout_df, "log_price", "prediction") == pytest.approx(
        first.validation.fits[1].rmse
    )

    rerun_options = {"recipes": recipes[:1], "n_folds": None}
    second = price_houses(spark, *inputs, str(tmp_path / "prices.csv"), **rerun_options)
    assert second.export_path.endswith("prices v_01.csv")
    assert collect_sorted_rows(
        read_csv(spark, first.export_path)
    ) == collect_sorted_rows(first.prices, "house_id", "sale_price")
    train_df, score_df = (
        read_snapshot(spark, tmp_path, "prepared", name) for name in ("train", "score")
    )
    assert score_df.columns == ["house_id", "log(total_sqf)"]
    assert train_df.columns == [
        "house_id",
        "log_price",
        "log_net_price",
        "log(total_sqf)",
    ]


@pytest.mark.parametrize("learner", LEARNERS)
def test_price_houses_cross_validates_and_predicts_with_each_learner(
    spark, inputs, small_dir, tmp_path, learner
):
    options = {
        "recipes": SAMPLE_RECIPES,
        "learner_settings": SMALL_ENSEMBLE_PARAMS.get(learner),
        "write_prepared": False,
    }
    run = price_houses(
        spark,
        *inputs,
        str(tmp_path / "prices.csv"),
        learner=learner,
        n_folds=2,
        **options,
    )
    assert run.validation.mean_rmse < load_labeled_sales(small_dir).y.std()
    assert run.prices.where("sale_price > 0").count() == len(
        load(small_dir, "house_score")
    )


def test_price_model_excludes_features_ignored_by_learner(tables):
    model = PriceEstimator(
        HouseFeatures(SAMPLE_RECIPES), ElasticNet(ignore=["overall_qual"])
    ).fit(tables.sales())
    expected = PriceEstimator(HouseFeatures(SAMPLE_RECIPES[::2]), ElasticNet()).fit(
        tables.sales()
    )
    assert model.regressor.features == expected.regressor.features
    assert model.regressor.weights == pytest.approx(expected.regressor.weights)


def test_price_houses_scores_labeled_data_without_log_transform(
    spark, inputs, tmp_path
):
    options = {
        "recipes": SAMPLE_RECIPES,
        "target": PriceTarget(use_log=False),
        "n_folds": None,
        "write_prepared": False,
    }
    run = price_houses(
        spark,
        inputs[0],
        inputs[0],
        str(tmp_path / "prices.csv"),
        time_grain="month",
        **options,
    )
    assert (
        run.scoring_rmse == pytest.approx(run.model.regressor.train_rmse)
        and run.scoring_rmse > 1000
    )
    assert run.prices.where("prediction != sale_price").isEmpty()


@pytest.mark.parametrize(
    ("options", "name"),
    [
        ({"learner": "crystal_ball"}, "crystal_ball"),
        ({"recipes": [Recipe.of(Operand("moat_depth"))]}, "moat_depth"),
        ({"recipes": [Recipe.of(Operand("sale_price", "log"))]}, "sale_price"),
        ({"recipes": [Recipe.of(Operand("house_id"))]}, "house_id"),
        ({"recipes": [Recipe("log_price", Operand("lot_area"))]}, "log_price"),
    ],
)
def test_price_houses_reports_invalid_option_and_writes_nothing(
    spark, inputs, tmp_path, options, name
):
    with pytest.raises(ValueError, match=name):
        price_houses(spark, *inputs, str(tmp_path / "prices.csv"), **options)
    assert not list(tmp_path.iterdir())


def test_cli_prices_csv_input_and_reuses_saved_model(
    spark, tables, small_dir, tmp_path, capsys
):
    headers = {name: name.title().replace("_", "") for name in SALE_SCHEMA.names}
    headers |= {name: header for header, name in HEADER_ALIASES.items()}
    for name in ("house_train", "house_score"):
        pdf = pd.read_parquet(tables.path(name), dtype_backend="pyarrow").rename(
            columns=headers
        )
        pdf[sorted(pdf.columns)].to_csv(
            tmp_path / f"{name}.csv", index=False, na_rep="NA"
        )
    sales_path, houses_path, output_path, model_path, recipes_path = (
        str(tmp_path / name)
        for name in (
            "house_train.csv",
            "house_score.csv",
            "out.csv",
            "model",
            "recipes",
        )
    )
    recipes_to_table(spark, SAMPLE_RECIPES).write.parquet(recipes_path)
    main(
        [
            "price",
            sales_path,
            houses_path,
            output_path,
            "--recipes",
            recipes_path,
            "--save-model",
            model_path,
            "--folds",
            "0",
        ]
    )
    main(["score", model_path, houses_path, output_path])

    expected = (
        PriceEstimator(HouseFeatures(SAMPLE_RECIPES))
        .fit(tables.sales())
        .transform(tables.houses())
    )
    export_paths = capsys.readouterr().out.splitlines()
    assert len(export_paths) == 2
    for export_path in export_paths:
        assert_same_table(
            read_csv(spark, export_path).toArrow(),
            expected.select("house_id", "sale_price").toArrow(),
        )


def test_cli_retrains_and_merges_from_delivery_files(
    spark, tables, inputs, small_dir, tmp_path, capsys
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    lines = load(small_dir, "sale_file_lines").sort_values(["delivered_at", "line_id"])
    for mtime, (name, file_lines) in enumerate(lines.groupby("file_name", sort=False)):
        (landing_dir / name).write_text("\n".join(file_lines.line_text))
        os.utime(landing_dir / name, (mtime, mtime))

    main(["retrain", inputs[0], str(landing_dir), inputs[1], str(tmp_path / "run")])
    export_df = read_csv(spark, capsys.readouterr().out.strip())
    assert_same_table(
        export_df.toArrow(),
        QUERIES["retrain_after_deliveries"](spark, small_dir).toArrow(),
    )

    main(["merge", inputs[0], str(landing_dir), str(tmp_path / "history")])
    expected = deliveries.upsert(
        tables.sales(), deliveries.get_latest_sales(tables.read("sale_file_lines"))
    )
    assert_same_table(
        read_snapshot(spark, tmp_path, "history", "sales").toArrow(), expected.toArrow()
    )


def test_price_houses_accepts_selected_interactions(spark, tables, inputs, tmp_path):
    selected = select_interactions(
        training_rows(tables.sales()), ["lot_area", "overall_qual"], "log_price"
    ).kept
    run = price_houses(
        spark,
        *inputs,
        str(tmp_path / "prices.csv"),
        recipes=selected,
        n_folds=None,
        write_prepared=False,
    )
    assert run.model.regressor.features == [recipe.name for recipe in selected]


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "neighborhood_price_index" in capsys.readouterr().out
    main(
        [
            "query",
            "neighborhood_price_index",
            small_dir,
            "--output",
            str(tmp_path / "index"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "index")).selectExpr(
        "avg(price_index)"
    ).first()[0] == pytest.approx(1)


def test_prepared_tables_include_labels_roles_and_case_sensitive_levels(
    spark, tables, tmp_path
):
    prepare_tables(tables.sales(), tables.houses(), str(tmp_path), use_log=False)
    train_df, score_df = (
        spark.read.parquet(str(tmp_path / name / "version-000001"))
        for name in ("train", "score")
    )
    assert [name for name in train_df.columns if name not in score_df.columns] == [
        "price",
        "net_price",
    ]
    indicators = {
        row[1:3]: row for row in read_snapshot(spark, tmp_path, "indicators").collect()
    }
    for level in ("Quorramere", "QUORRAMERE"):
        actual = train_df.where(
            f"array_contains(indicators, {indicators['neighborhood', level].indicator_no})"
        )
        expected = training_rows(tables.sales()).where(f"neighborhood = '{level}'")
        assert collect_sorted_rows(actual, "house_id") == collect_sorted_rows(
            expected, "house_id"
        )
    roles = roles_of(train_df)
    assert list(roles) == train_df.columns
    assert (roles["price"], roles["misc_val_plain"]) == ("label", "pass-through")
    assert (roles["lot_area_log"], roles["fence"]) == ("continuous", "ordinal")
    assert (
        roles["has_pool"]
        == roles["indicators"]
        == indicators["garage_type", "0"].role
        == "categorical"
    )
    assert train_df.where("price - net_price != misc_val_plain").isEmpty()


def test_trimmed_tables_include_passthrough_ordinal_and_label_columns(tables, tmp_path):
    train_df, score_df, _ = prepare_trimmed_tables(
        tables.sales(), tables.houses(), str(tmp_path)
    )
    assert set(train_df.columns) - set(score_df.columns) == {
        "log_price",
        "log_net_price",
    }
    assert (roles_of(score_df)["fence"], roles_of(score_df)["misc_val"]) == (
        "ordinal",
        "pass-through",
    )
    assert not [
        name for name in score_df.columns if name.startswith(("pool_", "street"))
    ]


def test_tables_with_infinite_feature_are_not_published(spark, table, tmp_path):
    valid_df = table("x double, y double", (1.0, 2.0))
    validate_and_publish(valid_df, valid_df, ["x", "y"], str(tmp_path))
    with pytest.raises(ValueError, match=r"in: y \(score\)$"):
        validate_and_publish(
            valid_df.limit(0),
            table("x double, y double", (1.0, INF)),
            ["x", "y"],
            str(tmp_path),
        )
    assert (
        collect_sorted_rows(read_snapshot(spark, tmp_path, "train"))
        == collect_sorted_rows(read_snapshot(spark, tmp_path, "score"))
        == collect_sorted_rows(valid_df)
    )


def test_merge_is_idempotent_and_quarantines_malformed_lines(spark, tables, tmp_path):
    lines = tables.read("sale_file_lines")
    merged_df = deliveries.merge_deliveries(tables.sales(), lines, str(tmp_path)).table
    rerun = deliveries.merge_deliveries(merged_df, lines, str(tmp_path))
    assert (
        merged_df.schema == SALE_SCHEMA
        and rerun.audit.where("merge_action = 'inserted'").isEmpty()
    )
    assert_same_table(
        read_snapshot(spark, tmp_path, "sales").toArrow(), merged_df.toArrow()
    )
    outcomes = {
        row.outcome for row in read_snapshot(spark, tmp_path, "quarantine").collect()
    }
    assert "bad_shape" in outcomes and not outcomes & {"header", "record"}


def test_refresh_index_is_idempotent(tables, tmp_path):
    diffs = [
        deliveries.refresh_index(
            tables.sales(), tables.read("sale_file_lines"), str(tmp_path)
        )
        for _ in range(2)
    ]
    has_changed = "old_sales != new_sales OR abs(old_index - new_index) > 1e-12"
    assert [diff.where(has_changed).isEmpty() for diff in diffs] == [False, True]


def test_retrain_versions_model_and_export_on_each_run(spark, tables, tmp_path):
    lines = tables.read("sale_file_lines")
    first = deliveries.retrain(tables.sales(), lines, tables.houses(), str(tmp_path))
    second = deliveries.retrain(
        tables.sales(), lines.union(lines), tables.houses(), str(tmp_path)
    )
    assert first.model_path != second.model_path and second.export_path.endswith(
        "output v_01.csv"
    )
    assert (
        PriceModel.load(first.model_path).preparation.fills
        == second.model.preparation.fills
    )
    assert_same_table(
        *(read_csv(spark, run.export_path).toArrow() for run in (first, second))
    )


def test_image_jobs_load_valid_images_and_track_skipped_lines(
    spark, tables, table, tmp_path
):
    image_line = ",".join(["5"] * 785)
    header = ",".join(["label", *(f"pixel{n}" for n in range(784))])
    lines = table(
        "line_text string", header, image_line, image_line[:-2], ""
    ).withColumnRenamed("id", "image_id")
    assert collect_sorted_rows(images.load_images(lines, str(tmp_path))) == [
        (2, [5] * 784)
    ]
    assert collect_sorted_rows(
        read_snapshot(spark, tmp_path, "quarantine"), "image_id"
    ) == [(3,), (4,)]
    networks = networks_from_table(tables.read("net_weights"), images.N_PIXELS)
    for input_df, n_skipped in [
        (lines, 3),
        (lines.where("image_id > 2"), 2),
        (lines.limit(0), 0),
    ]:
        assert images.reconstruct(input_df, networks).n_skipped == n_skipped


def test_prepare_tokens_partitions_by_split_and_counts_out_of_range_ids(
    spark, tables, small_dir, tmp_path
):
    token_lists = load(small_dir, "token_lists")
    dataset = prepare_tokens(tables.read("token_lists"), str(tmp_path))
    assert (
        dataset.n_ignored
        == sum(
            not 0 <= token < 10_000
            for ids in token_lists.token_ids.dropna()
            for token in ids
        )
        > 0
    )
    validation_df = spark.read.parquet(
        str(tmp_path / "version-000001" / "split_name=validation")
    )
    assert (
        validation_df.count() == len(token_lists) // 5
        and validation_df.first().vector.size == 10_000
    )


def test_shared_pass_cross_validation_matches_separate_fits(spark, tables):
    validate = partial(
        cross_validate_with_preparation,
        tables.sales(),
        HouseFeatures(SAMPLE_RECIPES),
        n_folds=3,
    )
    shared = validate(ElasticNet(alpha=0.01, l1_share=0.5))
    separate = validate(ElasticNetCV(alphas=[0.01]))
    assert_same_table(shared.report(spark).toArrow(), separate.report(spark).toArrow())


def test_price_model_output_schema_is_independent_of_feature_count(tables):
    recipes = [*SAMPLE_RECIPES, *form_recipes(MEASURE_COLUMNS)]
    narrow_model, wide_model = (
        PriceEstimator(HouseFeatures(recipes[:count])).fit(tables.sales())
        for count in (100, 200)
    )
    assert (
        narrow_model.transform(tables.houses()).dtypes
        == wide_model.transform(tables.houses()).dtypes
    )


def test_multiline_csv_matches_parquet_rows_and_prices(spark, tables, tmp_path):
    multiline_col = F.expr(
        "IF(house_id % 10 = 0, concat('a \"shed\",', chr(10), 'see notes'), misc_feature)"
    )
    sales = tables.sales().withColumn("misc_feature", multiline_col)
    paths = [str(tmp_path / f"{n}.csv") for n in range(3)]
    write_csv(sales, paths[0])
    write_csv(tables.houses().withColumn("misc_feature", multiline_col), paths[1])
    run = price_houses(
        spark, *paths, recipes=SAMPLE_RECIPES, n_folds=None, write_prepared=False
    )
    multiline_dfs = [
        df.where("contains(misc_feature, chr(10))")
        for df in (run.training_rows, training_rows(sales))
    ]
    assert (
        collect_sorted_rows(multiline_dfs[0], "house_id", "misc_feature")
        == collect_sorted_rows(multiline_dfs[1], "house_id", "misc_feature")
        != []
    )
    expected = (
        PriceEstimator(HouseFeatures(SAMPLE_RECIPES))
        .fit(sales)
        .transform(tables.houses())
    )
    assert_same_table(
        *(
            prices.select("house_id", "sale_price").toArrow()
            for prices in (run.prices, expected)
        )
    )


def test_cli_prepares_csv_tables_with_monthly_index(spark, tables, inputs, tmp_path):
    recipes = [Recipe.of(Operand("time_index"))]
    recipes_to_table(spark, recipes).write.parquet(str(tmp_path / "recipes"))
    options = [
        "--recipes",
        str(tmp_path / "recipes"),
        "--format",
        "csv",
        "--time-grain",
        "month",
    ]
    main(["prepare", *inputs, str(tmp_path), *options])
    monthly_model = HouseFeatures(recipes, time_grain="month").fit(
        training_rows(tables.sales())
    )
    output_df = read_csv(spark, tmp_path / "score" / "version-000001")
    assert_same_table(
        output_df.toArrow(),
        monthly_model.select(tables.houses(), ["house_id"]).toArrow(),
    )
    assert output_df.select("time_index").distinct().count() > 30


def test_feature_summary_matches_between_csv_and_parquet(tables, tmp_path):
    prepare = partial(
        prepare_trimmed_tables, tables.sales(), tables.houses(), str(tmp_path)
    )
    assert_same_table(
        *(prepare(file_format=fmt).summary.toArrow() for fmt in ("csv", "parquet"))
    )


def test_evaluation_writes_prices_and_labeled_tables(spark, tables, tmp_path):
    evaluate = partial(
        evaluate_on_deliveries,
        tables.sales(),
        folder=str(tmp_path),
        recipes=SAMPLE_RECIPES,
    )
    prices = evaluate(tables.read("sale_file_lines"), file_format="csv").prices
    train_df, score_df = (
        read_snapshot(spark, tmp_path, name) for name in ("train", "score")
    )
    assert (
        train_df.columns
        == score_df.columns
        == ["house_id", "log_price", "log_net_price", *(r.name for r in SAMPLE_RECIPES)]
    )
    expected = score_df.selectExpr("house_id", "expm1(log_price) AS known_price")
    assert_same_table(
        prices.where("predicted_price > 0").select(expected.columns).toArrow(),
        expected.toArrow(),
    )
    empty_input_metrics = evaluate(tables.read("sale_file_lines").limit(0)).errors
    assert [row[:4] for row in empty_input_metrics.collect()] == [("all", 0, 0, None)]
