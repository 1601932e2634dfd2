"""Model persistence, so that a fitted model can be reused across corpora.

A model is a dataclass of settings, arrays and nested models. Arrays are stored in one NumPy archive and everything
else in the snapshot manifest. Nothing is pickled, so loading a model never executes code from its files.
"""

import io
from collections.abc import Callable, Mapping
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_args, get_origin

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from reelscore.sources import folders, saves

Model = TypeVar("Model")

ARCHIVE = "arrays.npz"


def save_model(spark: SparkSession, model: object, location: str) -> None:
    """Save the model as a new snapshot at `location`. If the save fails, any previous snapshot remains usable."""
    arrays, archive = {}, io.BytesIO()
    metadata = _serialize(model, "model", arrays)
    np.savez_compressed(archive, **arrays)
    snapshot_dir = saves.begin_snapshot(spark, location)
    folders.write_bytes(spark, f"{snapshot_dir}/{ARCHIVE}", archive.getvalue())
    saves.commit_snapshot(
        spark, snapshot_dir, [], kind=type(model).__name__, model=metadata
    )


def load_model(spark: SparkSession, model_cls: type[Model], location: str) -> Model:
    """Load the model from the latest committed snapshot at `location`. Its class must be `model_cls`."""
    snapshot_dir, manifest = saves.get_latest_snapshot(spark, location)
    if manifest.get("kind") != model_cls.__name__:
        raise ValueError(f"The save at {snapshot_dir} is no {model_cls.__name__}.")
    with np.load(
        io.BytesIO(folders.read_bytes(spark, f"{snapshot_dir}/{ARCHIVE}"))
    ) as arrays:
        return _deserialize(model_cls, manifest["model"], arrays)


def load_or_fit(
    spark: SparkSession,
    model_cls: type[Model],
    location: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model at `location`, fitting and saving it first if missing. If `location` is None, return `fit()`."""
    if location is None:
        return fit()
    if saves.find_latest_snapshot(spark, location) is None:
        save_model(spark, fit(), location)
    return load_model(spark, model_cls, location)


def _serialize(value: object, path: str, arrays: dict[str, np.ndarray]) -> object:
    """Convert a value to a JSON-serializable form. Each array is stored in `arrays` and replaced by its key."""
    if is_dataclass(value):
        value = {field.name: getattr(value, field.name) for field in fields(value)}
    if isinstance(value, dict):
        return {
            name: _serialize(item, f"{path}.{name}", arrays)
            for name, item in value.items()
        }
    if isinstance(value, np.ndarray | pd.Index):
        arrays[path] = np.asarray(value)
        return path
    return value


def _deserialize(cls: Any, value: Any, arrays: Mapping[str, np.ndarray]) -> Any:
    if is_dataclass(cls):
        return cls(
            **{
                field.name: _deserialize(field.type, value[field.name], arrays)
                for field in fields(cls)
            }
        )
    if get_origin(cls) is dict:
        return {
            name: _deserialize(get_args(cls)[1], item, arrays)
            for name, item in value.items()
        }
    if cls is np.ndarray:
        return arrays[value]
    if cls is pd.Index:
        return pd.Index(arrays[value])
    return tuple(value) if get_origin(cls) is tuple else value
