"""Validate log files delivered by agencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds.web_logs import LINE_PATTERN
from lotlake.functions.text import lines


def locate_malformed_log_lines(files: DataFrame) -> DataFrame:
    """Return every line that a load would reject, with its file, sender and 1-based line number."""
    return (
        files.select(
            "file_id", "sender", F.posexplode(lines("content")).alias("index", "value")
        )
        .filter(~F.col("value").rlike(LINE_PATTERN))
        .select("file_id", (F.col("index") + 1).alias("line_no"), "sender", "value")
    )
