"""Intermediate data, stored in the cluster's shared checkpoint directory so that it survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderwatch.storage.folders import Folder
from orderwatch.storage.formats import PARQUET


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orderwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results reused by several branches of a plan."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step, for jobs that store the result of every step.

    Shuffle files would otherwise accumulate across steps until the next garbage collection. The config is
    session-wide, so it also applies to any other query that the session starts while the block is active.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


class ScratchDir(Folder):
    """A temporary directory private to this job, deleted when its ``with`` block exits or the application ends."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/orderwatch-{uuid.uuid4().hex}"
        )
        self.create()
        self._files.deleteOnExit(self._root)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame as Parquet and read it back.

        Unlike a checkpoint, the copy supports column and partition pruning, and gives the
        optimizer accurate size statistics.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        with PARQUET.writer_by(df, partition_by) as writer:
            writer.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
