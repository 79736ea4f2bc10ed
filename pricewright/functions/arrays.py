"""NumPy versions of the transforms and operations in ``functions.numeric``. Undefined results are NaN or infinite."""

import numpy as np

ARRAY_TRANSFORMS = {
    "plain": lambda x: x,
    "log": np.log1p,
    "inverse": lambda x: np.where(x > -1, 1 / (1 + x), np.nan),
    "root": np.sqrt,
    "quadratic": lambda x: x * x,
    "cubic": lambda x: x * x * x,
}

ARRAY_OPERATIONS = {
    "add": np.add,
    "subtract": np.subtract,
    "multiply": np.multiply,
    "divide": np.divide,
}
