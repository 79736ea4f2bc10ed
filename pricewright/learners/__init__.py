"""Regression learners. Each is a ``pyspark.ml`` estimator over named columns and can be selected by name."""

from pricewright.learners.base import Learner
from pricewright.learners.linear import (
    ElasticNet,
    ElasticNetCV,
    LassoCV,
    LeastSquares,
    StochasticGradient,
)

LEARNERS: dict[str, type[Learner]] = {
    "ols": LeastSquares,
    "elastic_net": ElasticNet,
    "elastic_net_cv": ElasticNetCV,
    "lasso_cv": LassoCV,
    "sgd": StochasticGradient,
}


def make_learner(name: str, **settings) -> Learner:
    """Create a learner by name, overriding its defaults with ``settings``."""
    if name not in LEARNERS:
        raise ValueError(f"Unknown learner {name!r}; choose from {', '.join(LEARNERS)}")
    return LEARNERS[name](**settings)
