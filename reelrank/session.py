"""Spark session setup and helpers for configuration, parallelism and caching."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The Spark UI is off by default. Omitting call sites from error messages speeds up query planning.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

# These settings make large runs faster and more reliable without affecting results. Jobs apply them to their own
# writes and streams unless the session already sets them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches use off-heap memory, with one copy in the JVM and one in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Parquet page skipping uses the individual IDs in an IN filter only for lists up to this length.
    "spark.sql.parquet.pushdown.inFilterThreshold": "500",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active ``default_settings`` contexts using each (session, config key) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def open_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a session, applying recommended defaults unless ``settings`` or the cluster overrides them."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **settings})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config defaults without overriding values set explicitly on the session."""
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in values
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, values[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes stages by input bytes and would coalesce such a stage into too few tasks.
    """
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
