"""SparkSession builders with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Station files are small and tables compress well, so favor bytes over file count to size tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and its resources come from ``spark-submit``."""
    merged_conf = {**DEFAULT_SPARK_CONF, **(conf or {})}
    return SparkSession.builder.appName("isotach").config(map=merged_conf).getOrCreate()


def build_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(conf or {})})
