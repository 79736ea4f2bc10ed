"""Run the pricing jobs and queries from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.fields import PERIODS
from pricewright.houses.inputs import (
    read_houses,
    read_rank_maps,
    read_recipes,
    read_sales,
)
from pricewright.houses.pricing import PriceModel, PriceTarget
from pricewright.houses.schema import KEY, PRICE, DEFAULT_RANK_MAPS
from pricewright.jobs.deliveries import merge_deliveries, retrain
from pricewright.jobs.evaluation import evaluate_on_deliveries
from pricewright.jobs.loading import load_csv
from pricewright.jobs.preparation import prepare_tables
from pricewright.jobs.pricing import price_houses
from pricewright.learners import LEARNERS
from pricewright.plans.catalog import QUERIES
from pricewright.runtime.session import tune_for_wide_tables
from pricewright.sources.csv_files import export_versioned
from pricewright.sources.csv_lines import read_lines
from pricewright.sources.snapshots import FILE_FORMATS


def _get_spark_session() -> SparkSession:
    return tune_for_wide_tables(
        SparkSession.builder.appName("pricewright").getOrCreate()
    )


def _read_feature_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {
        "recipes": read_recipes(spark, args.recipes) if args.recipes else None,
        "rank_maps": (
            read_rank_maps(spark, args.ranks) if args.ranks else DEFAULT_RANK_MAPS
        ),
        "time_grain": args.time_grain,
        "file_format": args.format,
    }


def _sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_sales(spark, args.sales, multiline=args.multiline)


def _read_houses_from_args(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_houses(spark, args.houses, multiline=args.multiline)


def _run_price(args: argparse.Namespace) -> None:
    """Fit a model on historical sales and export a predicted price for each house."""
    spark = _get_spark_session()
    result = price_houses(
        spark,
        args.sales,
        args.houses,
        args.output,
        learner=args.learner,
        learner_settings=args.settings,
        target=PriceTarget(args.log, args.net_of_extras),
        n_folds=args.folds,
        multiline=args.multiline,
        **_read_feature_options(spark, args),
    )
    if args.save_model:
        result.model.save(args.save_model)
    print(result.export_path)


def _run_score(args: argparse.Namespace) -> None:
    """Score houses with a saved model and export the predicted prices."""
    houses = _read_houses_from_args(_get_spark_session(), args)
    print(
        export_versioned(
            PriceModel.load(args.model).transform(houses).select(KEY, PRICE),
            args.output,
            KEY,
        )
    )


def _run_prepare(args: argparse.Namespace) -> None:
    """Write the sales and the houses as numeric feature tables."""
    spark = _get_spark_session()
    sales = _sales(spark, args)
    houses = _read_houses_from_args(spark, args)
    prepare_tables(
        sales,
        houses,
        args.folder,
        use_log=args.log,
        **_read_feature_options(spark, args),
    ).summary.show()


def _run_merge(args: argparse.Namespace) -> None:
    """Merge a directory of delivered CSV files into the sales table."""
    spark = _get_spark_session()
    result = merge_deliveries(
        _sales(spark, args), read_lines(spark, args.deliveries), args.folder
    )
    result.audit.groupBy("merge_action").count().show()


def _run_retrain(args: argparse.Namespace) -> None:
    """Merge a directory of delivered CSV files into the sales table, retrain and export new prices."""
    spark = _get_spark_session()
    sales = _sales(spark, args)
    houses = _read_houses_from_args(spark, args)
    print(
        retrain(
            sales, read_lines(spark, args.deliveries), houses, args.folder
        ).export_path
    )


def _run_evaluate(args: argparse.Namespace) -> None:
    """Fit on historical sales and report the error on new sales from a directory of delivered CSV files."""
    spark = _get_spark_session()
    sales = _sales(spark, args)
    lines = read_lines(spark, args.deliveries)
    evaluation = evaluate_on_deliveries(
        sales, lines, args.folder, **_read_feature_options(spark, args)
    )
    evaluation.errors.orderBy("delivery_month", ascending=False).show()


def _run_load(args: argparse.Namespace) -> None:
    """Load arbitrary CSV files into a table, inferring the schema."""
    load_csv(
        _get_spark_session(), args.csv, args.table, multiline=args.multiline
    ).printSchema()


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query over a directory of tables."""
    if args.name not in QUERIES:
        raise SystemExit(
            f"Unknown query {args.name!r}; the command 'list' shows them all"
        )
    result = QUERIES[args.name](_get_spark_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name in positional_args:
            command.add_argument(arg_name)
        if {"sales", "houses", "csv"} & set(positional_args):
            help_text = "no quoted text in CSV inputs spans lines, so large files are split without being copied"
            command.add_argument(
                "--single-line", dest="multiline", action="store_false", help=help_text
            )
        return command

    price = add_command("price", _run_price, "sales", "houses", "output")
    price.add_argument("--learner", choices=LEARNERS, default="ols")
    price.add_argument(
        "--settings",
        type=json.loads,
        help='changed settings of the learner, as in {"seed": 1}',
    )
    price.add_argument(
        "--folds", type=int, default=5, help="folds of the cross-validation; 0 skips it"
    )
    price.add_argument(
        "--net-of-extras",
        action="store_true",
        help="model the price less the worth of extras",
    )
    price.add_argument("--save-model", metavar="PATH")
    prepare = add_command("prepare", _run_prepare, "sales", "houses", "folder")
    for command in (price, prepare):
        command.add_argument(
            "--recipes",
            metavar="PATH",
            help="table of the features to use; all if omitted",
        )
        command.add_argument(
            "--no-log",
            dest="log",
            action="store_false",
            help="leave prices and extras unlogged",
        )
    for command in (
        price,
        prepare,
        add_command(
            "evaluate", _run_evaluate, "sales", "deliveries", "recipes", "folder"
        ),
    ):
        command.add_argument(
            "--ranks",
            metavar="PATH",
            help="table of the grades' ranks; the standard ones if omitted",
        )
        command.add_argument(
            "--time-grain",
            choices=PERIODS,
            default="season",
            help="period of the time index",
        )
        command.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="of the feature tables",
        )
    add_command("load", _run_load, "csv", "table")
    add_command("score", _run_score, "model", "houses", "output")
    add_command("merge", _run_merge, "sales", "deliveries", "folder")
    add_command("retrain", _run_retrain, "sales", "deliveries", "houses", "folder")
    add_command("query", _run_query, "name", "data_dir").add_argument(
        "--output", metavar="PATH", help="write Parquet here"
    )
    add_command("list", _run_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    args.run(args)
