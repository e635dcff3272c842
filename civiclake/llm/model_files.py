"""Saves and loads the arrays of a trained model, so that it can be trained once and reused across jobs."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from civiclake.runtime import create_small_df
from civiclake.sources.tables import Table


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Overwrite the table at `path` with one ``.npy`` row per array. Pickling is disabled, so loading runs no code."""
    rows = []
    for name, values in arrays.items():
        np.save(buffer := io.BytesIO(), values, allow_pickle=False)
        rows.append((name, buffer.getvalue()))
    Table(spark, path).overwrite(
        create_small_df(spark, rows, "name string, npy binary").coalesce(1)
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {
        name: np.load(io.BytesIO(content))
        for name, content in Table(spark, path).read().collect()
    }
