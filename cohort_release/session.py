"""Helpers for Spark session setup, checkpointing to shared storage, and concurrent actions."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

# These settings do not affect results; the library also runs in any caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Checkpoints contain original ids, so let Spark delete them once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Every wave repeats the same steps, and their generated code exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has one entry per history, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

Result = TypeVar("Result")


def session_builder(app_name: str = "cohort-release") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory, and set it as the checkpoint directory if none is set.

    A local session defaults to a temporary directory, which is deleted on exit because it contains original ids.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="cohort-release-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared directory."""
    return path or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and observe aggregate metrics in the same pass, avoiding a separate job per metric."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def collect_metrics(df: DataFrame, *metrics: Column) -> list[Any]:
    """Compute global aggregates as observed metrics, which takes one job and no shuffle."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(f"total_{i}") for i, metric in enumerate(metrics))
    )
    observed_df.write.format("noop").mode("append").save()
    values = observation.get
    return [values[f"total_{i}"] for i in range(len(metrics))]


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for compact storage, column pruning and size stats."""
    path = resolve_output_folder(df.sparkSession, None, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    get_shared_folder(dfs[0].sparkSession)
    return run_concurrently(dfs[0].sparkSession, [df.checkpoint for df in dfs])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    The actions inherit the caller's job group. If one fails, its error is raised after all have finished.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_cols).limit(0)
