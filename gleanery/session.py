"""SparkSession setup with the configuration these jobs are tuned for. The jobs also run in any existing session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
DEFAULT_SPARK_CONF = {
    # An Arrow batch defaults to 10,000 text rows, and the JVM and Python each hold several off-heap copies of it.
    BATCH_BYTES_SETTING: str(BATCH_BYTES),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One graph search iteration or streaming micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "gleanery", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size from ``DEFAULT_SPARK_CONF`` to an externally created session, unless already set.

    Spark reads this setting at execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
