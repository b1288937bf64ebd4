"""Spark session setup and tuning. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that must be set before Spark starts.
STARTUP_CONF = {
    "spark.app.name": "episurv",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, but there are far more than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless overridden by the cluster, spark-submit or the caller.
RECOMMENDED_CONF = {
    # Size estimates from compressed files can be many times too low, so rely on them only for tiny tables.
    # Larger tables are broadcast only after AQE has measured their size from shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is not given, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.config(map={**STARTUP_CONF, **(conf or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in RECOMMENDED_CONF.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``conf``, isolated from other jobs and threads."""
    cloned = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(conf)
    ).items() - cloned.conf.getAll.items():
        cloned.conf.set(key, value)
    return cloned


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting in bytes, parsing unit suffixes such as '128m'."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Streaming queries started inside the block keep the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
