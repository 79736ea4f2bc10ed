"""Principal component analysis (PCA) of centred, unscaled columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import quote
from pricewright.operators.columns import require_columns
from pricewright.operators.moments import array_moments, require_finite
from pricewright.runtime.blocks import (
    double_array,
    from_matrix,
    multiply_rows,
    to_matrix,
)
from pricewright.runtime.stage import Fittable, Fitted


@dataclass
class PrincipalComponentsModel(Fitted):
    """Appends the component scores ``pc01``, ``pc02``, ..., which are null for rows with a missing input."""

    columns: Sequence[str]
    means: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray

    @property
    def score_columns(self) -> list[str]:
        return [
            f"pc{component_no:02d}"
            for component_no in range(1, len(self.variances) + 1)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        means, loadings = self.means, self.loadings

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return from_matrix(multiply_rows(to_matrix(vectors) - means, loadings))

        projected_df = df.withColumn(
            "_scores", project(F.expr(double_array(map(quote, self.columns))))
        )
        score_exprs = [
            f"_scores[{index}] AS {name}"
            for index, name in enumerate(self.score_columns)
        ]
        return projected_df.selectExpr("* EXCEPT (_scores)", *score_exprs)


@dataclass
class PrincipalComponents(Fittable):
    """Fits the top ``count`` components by variance (default: all) in one pass. Input must have no missing values.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Unlike MLlib's
    PCA, the model centres its input.
    """

    columns: Sequence[str]
    count: int | None = None

    def _fit(self, df: DataFrame) -> PrincipalComponentsModel:
        if self.count is not None and not 0 < self.count <= len(self.columns):
            raise ValueError(
                f"{len(self.columns)} columns cannot give {self.count} components"
            )
        moments = array_moments(df, double_array(map(quote, self.columns)))
        require_finite(moments, self.columns)
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
        top_indices = np.argsort(-eigenvalues)[: self.count]
        loadings = eigenvectors[:, top_indices]
        signs = np.sign(
            loadings[np.abs(loadings).argmax(axis=0), np.arange(len(top_indices))]
        )
        return PrincipalComponentsModel(
            self.columns,
            moments.mean,
            loadings * signs,
            eigenvalues[top_indices].clip(min=0),
        )
