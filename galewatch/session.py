"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from galewatch.sources.files import TempFolderManager

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings are tuned for the workload and do not affect query results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()
_run_folders = TempFolderManager()
_staging_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "galewatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in local_mode_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode.

    A streaming query would otherwise keep 200 state stores on one machine.
    """
    if not _is_local_mode(spark):
        return {}
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="galewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return _run_folders.new(f"{get_shared_folder(spark)}/galewatch/{name}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_table(rows: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back, giving Spark accurate size statistics.

    A checkpoint from `materialize` inherits its plan's size estimate, which for a join is the product
    of both sides. With iterative joins, the estimate grows until planning takes longer than execution.
    In a loop, pass the previous iteration as ``replaces`` so that at most two staging tables exist at once.
    """
    spark = rows.sparkSession
    path = get_run_folder(spark, "step")
    rows.write.parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staging_folders[staged_df] = path
    if replaces is not None:
        discard(replaces)
    return staged_df


def discard(staged_df: DataFrame) -> None:
    """Delete the table that `stage_as_table` wrote for ``staged_df``. No-op for any other DataFrame."""
    if path := _staging_folders.pop(staged_df, None):
        _run_folders.remove(staged_df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent actions in parallel threads to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
