"""Build a SparkSession tuned for coldtrail jobs. The jobs also work with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Jobs run many small queries, so minimize the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
    # Outputs have their own completion marker, so skip the _SUCCESS file.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

LOCAL_SETTINGS = {
    # Some kernels stall a loopback TCP connection when its buffers fill in both directions, which happens to Python
    # worker connections with wide records. On a cluster, also set spark.python.unix.domain.socket.dir to a short path.
    "spark.python.unix.domain.socket.enabled": "true",
    # Favor throughput over short GC pauses for batch jobs.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("coldtrail").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=settings or {}).getOrCreate()
