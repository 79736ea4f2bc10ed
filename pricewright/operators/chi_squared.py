"""Chi-squared selection of the non-negative features most dependent on a class label."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.numeric import non_negative_or_null
from pricewright.functions.sql import array_of, array_lookup, quote
from pricewright.operators.columns import drop_columns, select_columns, require_columns
from pricewright.runtime.execution import cached, create_small_dataframe
from pricewright.runtime.stage import Fittable, Fitted


@dataclass
class ChiSquaredModel(Fitted):
    """Drops the candidates that were not selected. ``scores`` holds the selected features, highest score first."""

    candidates: Sequence[str]
    scores: dict[str, float]

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, rank, score)
            for rank, (name, score) in enumerate(self.scores.items(), start=1)
        ]
        return create_small_dataframe(
            spark, rows, "column_name string, rank_no int, chi2_score double"
        )

    def select(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns followed by the selected features."""
        return select_columns(df, [*keep, *self.scores])

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.scores)
        return drop_columns(
            df, [name for name in self.candidates if name not in self.scores]
        )


@dataclass
class ChiSquaredSelector(Fittable):
    """Scores each feature by comparing its per-class sums with those expected from the class frequencies.

    Negative and missing values count as 0, and a feature that sums to 0 is never selected. This differs
    from MLlib's selector, which tests a contingency table of distinct values. Per-class aggregates stay
    distributed, so there is no limit on the number of classes.
    """

    columns: Sequence[str]
    label: str
    count: int = 30

    def _fit(self, df: DataFrame) -> ChiSquaredModel:
        require_columns(df, [*self.columns, self.label])
        sums = array_of(
            f"sum(coalesce({non_negative_or_null(f'double({quote(name)})')}, 0D))"
            for name in self.columns
        )
        by_label = df.filter(f"{quote(self.label)} IS NOT NULL").groupBy(
            F.col(quote(self.label)).alias("label")
        )
        with cached(
            by_label.agg(F.expr("count(*) AS n_rows"), F.expr(f"{sums} AS sums"))
        ) as class_df:
            by_feature = class_df.selectExpr(
                "n_rows", "posexplode(sums) AS (column_no, observed)"
            ).groupBy("column_no")
            means = dict(
                by_feature.agg(F.expr("sum(observed) / sum(n_rows)")).collect()
            )
            expected = f"(n_rows * {array_lookup((means.get(i, 0.0) for i in range(len(self.columns))), 'column_no')})"
            scores = by_feature.agg(
                F.expr(f"sum(try_divide(pow(observed - {expected}, 2), {expected}))")
            ).collect()
        ranked = sorted(
            (-score, self.columns[column_no])
            for column_no, score in scores
            if score is not None
        )
        return ChiSquaredModel(
            self.columns, {name: -neg_score for neg_score, name in ranked[: self.count]}
        )
