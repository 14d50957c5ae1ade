"""Spark session configuration tuned for the library's jobs. The jobs also run unchanged in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above 8000 bytes, which the widest feature projections would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One pass over the features generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, a streaming query would recompile all its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("signalframe").config(
        map={**DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    """Apply ``options`` without overriding values already set on the session."""
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of a ``with`` block."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    set_defaults(spark, options)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Create a session with the same executors and config, applying ``options`` without affecting other jobs."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **options}.items():
        if initial_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries, unless another provider is already configured."""
    set_defaults(spark, _ROCKSDB_STATE_STORE_CONF)
