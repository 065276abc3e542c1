"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, is computed once however often it is read, and tells the
planner its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallymart.session import is_local
from tallymart.sources.files import TempFolder

_scope: ContextVar[list[TempFolder]] = ContextVar("scratch_scope")
_staged: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _create_scoped_folder(spark: SparkSession, label: str) -> TempFolder:
    folder = TempFolder(spark, _shared_root(spark), f"tallymart-{label}")
    _scope.get([]).append(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the `scratch_scope` or application exits."""
    return _create_scoped_folder(spark, label).path


def create_app_scoped_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is kept until application exit, regardless of scope."""
    return TempFolder(spark, _shared_root(spark), f"tallymart-{label}").path


def _write(frame: DataFrame, folder: TempFolder) -> DataFrame:
    frame.write.mode("append").parquet(folder.path)
    staged_df = frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
    _staged[staged_df] = folder
    return staged_df


def stage(frame: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to a scratch folder and read it back."""
    return _write(frame, _create_scoped_folder(frame.sparkSession, "stage"))


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `build`, then delete any intermediate results it staged."""
    folder = _create_scoped_folder(spark, "stage")
    with scratch_scope():
        return _write(build(), folder)


def discard(*frames: DataFrame) -> None:
    """Delete the scratch folders of staged DataFrames. They must no longer be in use."""
    for frame in frames:
        if folder := _staged.pop(frame, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Intended for jobs that publish their results. DataFrames staged inside can't be read afterwards.
    """
    folders: list[TempFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
