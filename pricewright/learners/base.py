"""Base classes for learners and their fitted models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from pricewright.learners.validation import CrossValidation, cross_validate
from pricewright.operators.columns import LABEL, ROLE, require_columns
from pricewright.operators.splits import Folds
from pricewright.runtime.stage import Fittable, Fitted


@dataclass
class Regressor(Fitted):
    """Appends a ``prediction`` column, which is null if any feature is null. Features are matched by name."""

    features: Sequence[str]


@dataclass(kw_only=True)
class Learner(Fittable):
    """Fits a ``Regressor`` for the ``label`` column on rows whose features are all finite.

    ``features`` defaults to all numeric and boolean columns that are not labels.
    The ``ignore`` columns and the unique ``key`` are always excluded.
    """

    label: str = "label"
    key: str = "id"
    features: Sequence[str] | None = None
    ignore: Sequence[str] = ()
    seed: int = 0

    def feature_names(self, df: DataFrame) -> list[str]:
        numeric_cols = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, (NumericType, BooleanType))
        ]
        non_label_cols = [
            name for name in numeric_cols if df.schema[name].metadata.get(ROLE) != LABEL
        ]
        candidates = non_label_cols if self.features is None else self.features
        feature_cols = [
            name
            for name in candidates
            if name not in (self.label, self.key, *self.ignore)
        ]
        if not feature_cols:
            raise ValueError("There is no feature to fit on")
        require_columns(df, [*feature_cols, self.label])
        return feature_cols

    def cross_validate(
        self, df: DataFrame, folds: Folds, *, refit: bool = False
    ) -> CrossValidation:
        """Run k-fold cross-validation. If ``refit`` is set, also fit on the full dataset."""
        return cross_validate(self, df, folds, self.label, refit=refit)
