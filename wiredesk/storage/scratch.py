"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir`` to outlive executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wiredesk.session import is_local
from wiredesk.storage.folders import OwnedFolder

# Computes a DataFrame once and returns one that reads the stored rows.
MaterializeFn = Callable[[DataFrame], DataFrame]


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint root shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="wiredesk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for jobs with no explicit output folder."""
    return OwnedFolder(spark, shared_root(spark), prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate their lineage, for results reused by several branches of a plan."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def already_stored(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Use in place of ``materialize`` when they are cheap to read again."""
    return rows


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Lazily checkpoint ``rows`` to keep an iterative plan small until a later ``materialize`` stores the result.

    Each iteration's shuffles run once. Spark writes only the last checkpoint in a lineage, so until then an
    iteration is read from its shuffle output, which is recomputed if an executor is lost.
    """
    shared_root(rows.sparkSession)
    return rows.checkpoint(eager=False)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a ``MaterializeFn`` whose files are deleted on exit, so that long-running jobs don't leak storage."""
    folder = OwnedFolder(spark, shared_root(spark), "scratch")
    table_ids = count()

    def materialize_to_scratch(rows: DataFrame) -> DataFrame:
        path = f"{folder.path}/{next(table_ids)}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    try:
        yield materialize_to_scratch
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
