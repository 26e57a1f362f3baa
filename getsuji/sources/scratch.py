"""Intermediate results that outlive executors, kept in the cluster's shared `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from getsuji import settings
from getsuji.sources.filesystem import HadoopPath, OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_block_scratch_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_block")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="getsuji-"))
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared checkpoint directory."""
    folder = HadoopPath(spark, _get_checkpoint_dir(spark)).new_folder(purpose)
    _block_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Results must be persisted elsewhere."""
    created_folders: list[OwnedFolder] = []
    token = _block_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _block_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialise(df: DataFrame, short_files: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Unlike a checkpoint, this allows column pruning and gives the planner the actual size, so size estimates do not
    compound in iterative self-joins. With `short_files`, each file is capped at the per-task row limit.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    options = (
        {"maxRecordsPerFile": settings.limit(spark, settings.TASK_ROWS)}
        if short_files
        else {}
    )
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
