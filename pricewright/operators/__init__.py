"""Schema-agnostic DataFrame operators.

Stateless operators are functions that take and return DataFrames. Operators that learn from data
are ``pyspark.ml`` estimators, whose fitted models can be saved and applied to other DataFrames.
"""
