"""Materialize intermediate results in the cluster's shared scratch directory, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from firmlake.session import is_local
from firmlake.storage import files
from firmlake.storage.parquet import write_parquet

_temporary_stages: ContextVar[list[str] | None] = ContextVar(
    "temporary_stages", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, or else the checkpoint directory already in use.

    Only a local session may have neither. It then gets a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="firmlake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_checkpoint_dir(spark)}/firmlake/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage. Best for narrow rows that are read back in full."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet staging table.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. Iterative joins need
    these because size estimates multiply with every iteration. The table is deleted when the enclosing
    ``temporary_stages`` block exits or, outside such a block, when the application ends.
    """
    staging_dir = new_folder(frame.sparkSession, "stage")
    temp_dirs = _temporary_stages.get()
    if temp_dirs is not None:
        temp_dirs.append(staging_dir)
    staged_df = write_parquet(frame, staging_dir, partition_by)
    if temp_dirs is None:
        hadoop_fs, hadoop_path = files.resolve_path(frame.sparkSession, staging_dir)
        hadoop_fs.deleteOnExit(hadoop_path)
    return staged_df


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``stage`` created inside the block."""
    temp_dirs: list[str] = []
    token = _temporary_stages.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for staging_dir in temp_dirs:
            hadoop_fs, hadoop_path = files.resolve_path(spark, staging_dir)
            hadoop_fs.delete(hadoop_path, True)
