"""Dataclass-based ``pyspark.ml`` stages that can be used in a ``Pipeline``, saved and loaded."""

import dataclasses
import importlib
import itertools
import json

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.ml.util import JavaMLWritable, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricewright.runtime import files

_LOADABLE_PACKAGES = ("pricewright.", "pyspark.ml.")


class _Stage(Params, MLWritable, MLReadable):
    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Fittable(_Stage, Estimator):
    """Base class for dataclass estimators, which learn parameters from a DataFrame in ``fit``."""


class Fitted(_Stage, Model):
    """Base class for dataclass models, which hold fitted parameters and apply them in ``transform``."""


def _class_path(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _resolve_class(class_path: str) -> type:
    """Import a class named in saved metadata. Only this package's dataclasses and MLlib models are allowed."""
    module, _, name = class_path.rpartition(".")
    cls = (
        getattr(importlib.import_module(module), name)
        if module.startswith(_LOADABLE_PACKAGES)
        else None
    )
    if not (
        isinstance(cls, type)
        and (dataclasses.is_dataclass(cls) or issubclass(cls, JavaMLWritable))
    ):
        raise ValueError(f"A saved stage may not name {class_path}")
    return cls


def _metadata_file(path: str) -> str:
    return files.join(path, "metadata", "part-00000")


class _StageWriter(MLWriter):
    """Serializes a stage's fields to JSON, saving DataFrames and MLlib models in separate subdirectories."""

    def __init__(self, stage: _Stage):
        super().__init__()
        self._stage = stage
        self._folders = (f"part-{i}" for i in itertools.count())

    def saveImpl(self, path: str) -> None:
        if files.exists(self.sparkSession, path):
            raise FileExistsError(f"{path} already exists")
        files.create_text_atomically(
            self.sparkSession,
            _metadata_file(path),
            json.dumps(self._encode(self._stage, path)),
        )

    def _encode(self, value, path: str):
        if dataclasses.is_dataclass(value):
            fields = {
                f.name: self._encode(getattr(value, f.name), path)
                for f in dataclasses.fields(value)
            }
            return {"class": _class_path(value), "fields": fields}
        if isinstance(value, DataFrame):
            subdir = next(self._folders)
            value.write.parquet(files.join(path, subdir))
            return {"table": subdir, "schema": value.schema.jsonValue()}
        if isinstance(value, JavaMLWritable):
            subdir = next(self._folders)
            value.save(files.join(path, subdir))
            return {"class": _class_path(value), "folder": subdir}
        if isinstance(value, np.ndarray):
            return {
                "array": value.ravel().tolist(),
                "shape": value.shape,
                "type": value.dtype.name,
            }
        if isinstance(value, dict):
            return {"entries": self._encode(list(value.items()), path)}
        if isinstance(value, (list, tuple)):
            return [self._encode(item, path) for item in value]
        return value


class _StageReader(MLReader):
    def __init__(self, expected_type: type):
        super().__init__()
        self._expected = expected_type

    def load(self, path: str):
        stage = self._decode(
            json.loads(files.read_text(self.sparkSession, _metadata_file(path))), path
        )
        if not isinstance(stage, self._expected):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self._expected.__name__}"
            )
        return stage

    def _decode(self, encoded, path: str):
        match encoded:
            case {"class": class_path, "fields": fields}:
                return _resolve_class(class_path)(
                    **{name: self._decode(item, path) for name, item in fields.items()}
                )
            case {"table": subdir, "schema": schema}:
                return self.sparkSession.read.schema(
                    StructType.fromJson(schema)
                ).parquet(files.join(path, subdir))
            case {"class": class_path, "folder": subdir}:
                return _resolve_class(class_path).load(files.join(path, subdir))
            case {"array": values, "shape": shape, "type": dtype}:
                return np.array(values, dtype=dtype).reshape(shape)
            case {"entries": entries}:
                return dict(self._decode(entries, path))
            case list():
                return [self._decode(item, path) for item in encoded]
        return encoded
