"""Session setup, shared scratch storage and helpers for reusing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of coins, so it is kept on disk and not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes; at the default of 100, every run recompiles them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="marketlake-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate and a join multiplies two estimates, so in a
    # loop the digit count doubles with every join. Rebuilding from the RDD resets the statistics.
    rebuilt_jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(rebuilt_jdf, spark)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect numeric or string ``aggregates`` in the same job."""
    observed_df = rows.observe(
        "figures", *[agg.alias(f"figure{i}") for i, agg in enumerate(aggregates)]
    )
    checkpointed_df = materialize(observed_df)
    # An Observation would wait for an event, which a busy listener bus may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("figures")
    return checkpointed_df, [metrics.get(i) for i in range(len(aggregates))]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all before returning or raising."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
