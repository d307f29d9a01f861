"""SparkSession creation and recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming deduplication retains IDs for as long as duplicates may arrive, so keep state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training loops cycle through more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression would double the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_tuning_config(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_CONFIG`` settings not already set on the session. None of them affect query results."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "tastemill", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """A tuned session in UTC. Master, sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONFIG, **(config_overrides or {})}
    )
    return apply_tuning_config(builder.getOrCreate())
