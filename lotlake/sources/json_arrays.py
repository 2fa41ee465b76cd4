"""Split a single large JSON array across tasks.

Spark reads a multi-line JSON file in a single task and holds all of its elements in memory. JSON
strings can't contain raw line breaks, so in an indented array the same newline and indentation
mark the start of each element. The text reader can use that as its line separator.
"""

import re

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from lotlake.session import new_work_folder


def convert_to_json_lines(spark: SparkSession, file: str) -> str:
    """Convert an indented array to JSON Lines in the shared folder and return the output path.

    Each line is wrapped in its own array, so inconsistent indentation produces multi-element or
    malformed lines but never silently drops an element.
    """
    first_tokens = spark.read.text(file).select(
        F.regexp_extract("value", r"^\s*(\[\s*$|\{)", 0)
    )
    match = re.match(
        r"\s*\[ *(\n\s*\{)", "\n".join(token for (token,) in first_tokens.take(2))
    )
    if not match:
        raise ValueError(
            f"{file} can't be split: its elements don't start on lines of their own"
        )

    fragment = F.trim(F.regexp_replace("value", r"[\r\n\t]", " "))
    observation = Observation()
    folder = new_work_folder(spark, "json-lines")
    (
        spark.read.text(file, lineSep=match[1])
        .select(fragment.alias("piece"))
        .filter("piece != '['")
        .observe(
            observation, F.count_if(F.col("piece").endswith("]")).alias("brackets")
        )
        .select(F.concat(F.lit("[{"), F.rtrim("piece", F.lit(",]")), F.lit("]")))
        .write.text(folder, compression="lz4")
    )
    if observation.get["brackets"] != 1:
        raise ValueError(f"{file} is cut off, or isn't a single JSON array")
    return folder
