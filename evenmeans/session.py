"""SparkSession setup for the CLI and tests. Library functions work with any session."""

from pyspark.sql import SparkSession

# Small Arrow batches let Python process one cached block while Spark sends the next.
TUNING_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# For single-machine workloads: small input splits and memory pages, and low per-job overhead.
LOCAL_MODE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, **extra_conf: str) -> SparkSession:
    """Get or create a session. Leave `master` unset under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("evenmeans").config(map=TUNING_CONF)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_MODE_CONF)
    return builder.config(map=extra_conf).getOrCreate()
