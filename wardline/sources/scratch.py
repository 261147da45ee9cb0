"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing truncates lineage, protects against executor loss, enables column pruning in later
steps, and gives Spark a known table size for choosing join strategies.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardline.concurrency import run_concurrently
from wardline.sources.files import Folder, RunFolder, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, as a default output location."""
    return RunFolder(spark, get_checkpoint_dir(spark), f"wardline-{label}").path


class Scratch:
    """Storage for a job's intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self._spark = spark
        self._folder = RunFolder(spark, get_checkpoint_dir(spark), f"wardline-{label}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self._folder / generate_unique_name()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently."""
        return run_concurrently(
            self._spark, *[lambda df=df: self.keep(df) for df in dfs]
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()


class Staging(Scratch):
    """Scratch space whose named tables can be reused by a later run with the same ``cache_key``.

    ``cache_key`` must identify all inputs of those tables. They are retained if the process crashes
    or exits with a ``resumable_error``. A run deletes only the tables that it wrote itself.
    """

    def __init__(
        self, spark: SparkSession, cache_key: str, resumable_error: type[Exception]
    ):
        super().__init__(spark)
        self._work = cache_key
        self._stop = resumable_error
        self._steps: list[Scratch] = []

    def once(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df``, or reuse an earlier run's completed output for ``name``."""
        checkpoint_dir = Folder(self._spark, get_checkpoint_dir(self._spark))
        label = f"staged-{self._work}-{name}"
        if success_markers := checkpoint_dir.matching(f"wardline-{label}-*/*/_SUCCESS"):
            path = checkpoint_dir / min(success_markers).rpartition("/")[0]
            return self._spark.read.schema(df.schema).parquet(path)
        self._steps.append(step := Scratch(self._spark, label))
        return step.keep(df)

    def all_once(self, **named_dfs: DataFrame) -> list[DataFrame]:
        """Run :meth:`once` concurrently for several independent DataFrames."""
        return run_concurrently(
            self._spark, *[partial(self.once, *item) for item in named_dfs.items()]
        )

    def __exit__(self, exc_type: object, exc_value: object, traceback: object) -> None:
        for scratch in (
            [self] if isinstance(exc_value, self._stop) else [self, *self._steps]
        ):
            scratch._folder.discard()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space with eager shuffle file cleanup, for jobs with many large steps.

    Otherwise shuffle files remain until the next garbage collection, and the job needs disk space
    for all of its shuffles rather than just the largest.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        if previous != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without cleanup, so lazy results can read it after the job returns."""
    return Scratch(df.sparkSession).keep(df)


def run_with_scratch(
    spark: SparkSession, job: Callable[[Scratch], DataFrame]
) -> DataFrame:
    """Run ``job`` with scratch space, materialize its result and delete the intermediate tables."""
    with Scratch(spark) as scratch:
        return materialize(job(scratch))
