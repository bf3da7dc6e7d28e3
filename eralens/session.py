"""SparkSession setup with defaults tuned for these jobs.

Any other session gives the same results, but may not handle skewed keys or large streaming state.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle: one era can hold most rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because the deduplication state for redelivered messages outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Datasets consist of many small files; the 4 MB default would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the default INT96 encoding, this lets pushed-down timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "eralens", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. Master and memory come from ``spark-submit``.

    For an active session, only settings that are modifiable at runtime and not already set apply.
    """
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    active_session = SparkSession.getActiveSession()
    if active_session is None:
        return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key in conf.keys() - active_session.conf.getAll.keys():
        if active_session.conf.isModifiable(key):
            active_session.conf.set(key, conf[key])
    return active_session
