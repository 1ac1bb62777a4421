"""Hooks for caller code: per-task resources, scalar and table functions callable from SQL."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riverbed.session import ship_package


def map_with_resource(df: DataFrame, open_fn: Callable[[], object],
                      row_fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_fn: Callable[[object], None], schema: T.StructType | None = None) -> DataFrame:
    """Run ``row_fn(resource, batch)`` over every Arrow batch of a task, with one resource per task.

    The resource is opened before the task's first row and closed after its last one, also when
    the task fails, so connections or clients are shared by all rows of a task and never leak.
    """
    ship_package(df.sparkSession)
    out_schema = schema or df.schema

    def run(batches):
        resource = open_fn()
        try:
            for pdf in batches:
                yield row_fn(resource, pdf)
        finally:
            close_fn(resource)
    return df.mapInPandas(run, out_schema)
