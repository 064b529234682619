"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there, never to an executor's local disk, so losing an
executor only requires rerunning its in-flight tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakewright.runtime import filesystem
from lakewright.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders_in_scope: ContextVar[list[str]] = ContextVar("scratch folders")
_folder_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless the session runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="lakewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    path = f"{get_checkpoint_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    filesystem.create_folder(spark, path, temporary=True)
    _folders_in_scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch folders created inside the block on exit.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_context, folders = copy_context(), []
    token = _folders_in_scope.set(folders)
    try:
        yield lambda rows, label: outer_context.copy().run(materialize, rows, label)
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            filesystem.remove_owned_folder(spark, folder)


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty catalog database located in a scratch folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = filesystem.qualify_path(spark, create_scratch_folder(spark, label))
    spark.sql(f"CREATE DATABASE {name} LOCATION {{location}}", location=location)
    return name


def materialize(
    rows: DataFrame, label: str, *, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage, and gives downstream plans accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    rows.write.parquet(f"{folder}/rows", compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the scratch folder of a :func:`materialize` result once it isn't needed. No-op for other DataFrames."""
    if df in _folder_by_dataframe:
        filesystem.remove_owned_folder(df.sparkSession, _folder_by_dataframe.pop(df))


def materialize_and_measure(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate ``metrics`` observed during the write."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        label,
    )
    return df, observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. This is cheaper than Parquet for narrow rows that are read in full."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
