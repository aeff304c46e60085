"""A Spark session tuned for these jobs. The library gives the same results in any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is then faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Compressed lines are expensive to parse, so even a 256 KB split justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "dayvane", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
