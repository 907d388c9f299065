"""Save and load fitted models for reuse across runs and corpora.

A model is a dataclass of arrays, numbers, dictionaries of numbers and nested dataclasses. It is
stored as a small Parquet table with one row per array, and loading it never executes stored code.
"""

import io
from collections.abc import Callable, Iterator
from typing import get_args, get_origin, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reelrank.sources.storage import is_committed, write_table


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write ``model`` to ``path``, overwriting any existing data."""
    names, contents = [], []
    for name, values in _flatten_to_arrays(type(model).__name__, model):
        np.save(buffer := io.BytesIO(), values, allow_pickle=False)
        names.append(name)
        contents.append(buffer.getvalue())
    model_df = spark.createDataFrame(pa.table({"name": names, "content": contents}))
    write_table(model_df.coalesce(1), path)


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load the ``model_class`` instance that :func:`save_model` wrote to ``path``."""
    rows = spark.read.parquet(path).collect()
    arrays = {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }
    try:
        return _restore_from_arrays(model_class.__name__, model_class, arrays)
    except KeyError as missing:
        raise ValueError(
            f"{path} holds no {model_class.__name__}: it lacks {missing}"
        ) from None


def load_or_fit_model[Model](
    spark: SparkSession,
    model_class: type[Model],
    path: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, fitting and saving it first if it does not exist.

    If ``path`` is None, fit and return the model without saving it.
    """
    if path is None:
        return fit()
    if not is_committed(spark, path):
        save_model(spark, fit(), path)
    return load_model(spark, model_class, path)


def _flatten_to_arrays(name: str, value: object) -> Iterator[tuple[str, np.ndarray]]:
    if isinstance(value, dict):
        children = value
    elif fields := get_type_hints(type(value)):
        children = {field: getattr(value, field) for field in fields}
    else:
        yield name, np.asarray(value)
        return
    for key, child in children.items():
        yield from _flatten_to_arrays(f"{name}.{key}", child)


def _restore_from_arrays(name: str, target_type: type, arrays: dict[str, np.ndarray]):
    if get_origin(target_type) is dict:
        keys = (
            key.removeprefix(f"{name}.") for key in arrays if key.startswith(f"{name}.")
        )
        return {
            key: _restore_from_arrays(f"{name}.{key}", get_args(target_type)[1], arrays)
            for key in keys
        }
    if fields := get_type_hints(target_type):
        return target_type(
            **{
                key: _restore_from_arrays(f"{name}.{key}", field_type, arrays)
                for key, field_type in fields.items()
            }
        )
    return arrays[name] if target_type is np.ndarray else target_type(arrays[name])
