"""SparkSession setup and the default configuration the jobs rely on."""

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # A guest account or a blockbuster can dominate the rating log, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and a scoring stage that exceeds it runs ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming deduplication keys never expire, so keep the state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs reuse the same generated code across iterations.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression would double the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelscore", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Master and memory come from spark-submit or `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: dict[str, str] = RUNTIME_DEFAULTS
) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which Spark would over-coalesce based on data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
