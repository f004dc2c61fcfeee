"""Intermediate tables in the shared folder, and values shared with tasks."""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..runtime import shared_root


_built: dict[str, object] = {}


def built_once(spark: SparkSession, source: object, build: Callable) -> Callable:
    """A function that gives ``build(source)`` inside tasks.

    ``source`` is broadcast, and every Python worker builds from it once; only
    the latest result is kept.
    """
    name, shared = uuid.uuid4().hex, spark.sparkContext.broadcast(source)

    def get():
        if name not in _built:
            _built.clear()
            _built[name] = build(shared.value)
        return _built[name]

    return get


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing has been written to."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back, so that
    later steps neither repeat its work nor depend on any executor."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
