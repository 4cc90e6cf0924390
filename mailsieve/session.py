"""SparkSession factory with defaults tuned for this library. Results do not depend on these settings."""

import os

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes iterative jobs slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# TCP adds about 40 ms of startup latency per Python task. Use Unix domain sockets in local mode only, because
# container paths on a cluster may exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running with ``spark-submit``."""
    defaults = (
        SETTINGS | LOCAL_SETTINGS if master and master.startswith("local") else SETTINGS
    )
    builder = SparkSession.builder.appName("mailsieve").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
