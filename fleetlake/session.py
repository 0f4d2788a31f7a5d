"""Spark session configuration for the CLI and tests.

Results do not depend on these settings: timestamps are ``timestamp_ntz`` throughout and every cast
that can fail is guarded, so the jobs also run in a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster, spark-submit or the caller sets them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A straggler on a hot key costs more than the extra shuffle that skew handling may add.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_settings(cores: int, memory: str) -> dict[str, str]:
    """Return settings for batch jobs in local mode, where no cluster configuration applies."""
    jvm_options = (
        "-XX:+IgnoreUnrecognizedVMOptions",
        "-XX:+UseParallelGC",
        "-XX:+UseTransparentHugePages",
        # Methods generated for wide rows are otherwise too large to be JIT-compiled.
        "-XX:-DontCompileHugeMethods",
        "-XX:ReservedCodeCacheSize=512m",
    )
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    app_name: str = "fleetlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
