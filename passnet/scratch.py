"""Materialize intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from passnet.sources.storage import ManagedFolder, write_parquet

# ``spark.checkpoint.dir`` cannot be set at runtime, so derived sessions inherit the directory through this key.
INHERITED_CHECKPOINT_DIR_KEY = "spark.passnet.inheritedCheckpointDir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session that runs in one process may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(
        INHERITED_CHECKPOINT_DIR_KEY, None
    ) or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir := configured_dir or sc.getCheckpointDir():
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="passnet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch directory."""
    return f"{_get_current_scratch_dir(spark)}/passnet-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new scratch directory and delete it on exit.

    Intended for jobs that write their output to tables. DataFrames created in the block must not outlive it.
    """
    scratch_dir = ManagedFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_scratch_dir.set(scratch_dir.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that scans it.

    Unlike a checkpoint, the scan has accurate size statistics and supports column pruning, so the
    optimizer's estimation errors do not compound across loop iterations.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_measured(
    frame: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect aggregate metrics in the same pass, always including the ``rows`` count."""
    observed_df, observation = _observe_metrics(frame, measures)
    return materialize(observed_df), observation.get


class IterationStateStore:
    """Stores the state of an iterative algorithm in scratch tables, retaining only the latest."""

    def __init__(self):
        self._newest: ManagedFolder | None = None

    def advance(
        self, state_df: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_measured``, but also delete the previous state, which must not be read again."""
        state_dir = ManagedFolder(
            state_df.sparkSession, _get_current_scratch_dir(state_df.sparkSession)
        )
        observed_df, observation = _observe_metrics(state_df, measures)
        materialized_df = _write_and_read_back(observed_df, f"{state_dir.path}/state")
        previous_dir, self._newest = self._newest, state_dir
        if previous_dir:
            previous_dir.remove()
        return materialized_df, observation.get


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scoped_scratch_dir.get() or get_checkpoint_dir(spark)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _observe_metrics(
    df: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = (
        measure.alias(name)
        for name, measure in {"rows": F.count("*"), **measures}.items()
    )
    return df.observe(observation, *metric_columns), observation
