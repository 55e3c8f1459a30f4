"""Recommended Spark settings. The library works without them and never modifies a session it is given."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile methods above 8000 bytes, which a comparison of many columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job over many datasets needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The monitors keep state for every key they have seen, which would soon exhaust executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression slows down building plans with many columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "counterpart") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving the master and checkpoint directory to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
