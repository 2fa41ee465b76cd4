"""The web server's access log, delivered as text files with one request per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.operators import cleaning, parsing

SCHEMA = "value string"

# Matches a logged request. The line may contain other text before or after it.
REQUEST_PATTERN = (
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} - IP: \S+ - Action: \S+ - Endpoint: \S+"
    r' - Status: \d{3} - User-Agent: ".*"'
)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Index of each field in the space-delimited request; the last field holds the remainder.
FIELD_POSITIONS = {"ip": 4, "action": 7, "endpoint": 10, "status": 13, "user_agent": 16}
# User agent components. The lookahead in the browser pattern is only an optimization.
USER_AGENT_PATTERNS = {
    "platform": r"^([^ ]+)",
    "os_device": r"\(([^)]+)\)",
    "browser_engine": r"(AppleWebKit/\d+\.\d+)",
    "browser": r"(?=[CSFE])((?:Chrome|Safari|Firefox|Edge)/[\d.]+)",
}
# HTTP status code range (inclusive) of each category.
STATUS_CATEGORIES = {
    "Success": (200, 299),
    "Client Error": (400, 499),
    "Server Error": (500, 599),
}
OTHER_STATUS = "Other"

COLUMNS = (
    "timestamp",
    *FIELD_POSITIONS,
    *USER_AGENT_PATTERNS,
    "date",
    "hour",
    "status_category",
)
# Only a line feed ends a line; other Unicode line separators are ordinary text.
LINE_PATTERN = f"(?d){REQUEST_PATTERN}"


def rebalance_by_date(lines: DataFrame) -> DataFrame:
    """Repartition log lines by request date, splitting skewed dates across partitions."""
    request_date = F.substring(
        F.regexp_extract("value", LINE_PATTERN, 0), 1, len("yyyy-MM-dd")
    )
    with_date_df = cleaning.require_columns(lines, ["value"]).withColumn(
        "_request_date", request_date
    )
    return with_date_df.hint("rebalance", "_request_date").drop("_request_date")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Replace `value` with the parsed request fields, which are all null for a malformed line.

    The regex runs once per line. Fields are then extracted by position, which is much cheaper
    than matching the line again for each field.
    """
    request = F.regexp_extract("value", LINE_PATTERN, 0)
    tokenized_df = cleaning.require_columns(lines, ["value"]).withColumn(
        "value",
        parsing.evaluate_once(F.split(request, " ", FIELD_POSITIONS["user_agent"] + 1)),
    )
    fields = {
        name: F.get("value", position) for name, position in FIELD_POSITIONS.items()
    }
    quoted_agent = fields["user_agent"]
    return tokenized_df.withColumns(
        {
            "timestamp": F.concat(F.get("value", 0), F.lit(" "), F.get("value", 1)),
            **fields,
            "status": fields["status"].cast("int"),
            "user_agent": F.substring(quoted_agent, 2, F.length(quoted_agent) - 2),
        }
    ).drop("value")


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Drop the rows that `parse_log_lines` could not parse."""
    return parsed.filter(F.col("ip").isNotNull())


def parse_user_agent(requests: DataFrame) -> DataFrame:
    """Extract the platform, device, engine and browser from `user_agent`, each '' if absent."""
    return parsing.extract_fields(requests, "user_agent", USER_AGENT_PATTERNS)


def with_status_category(requests: DataFrame) -> DataFrame:
    """Add `status_category`; redirects and informational codes are 'Other'."""
    return cleaning.bucket_ranges(
        requests, "status", "status_category", STATUS_CATEGORIES, OTHER_STATUS
    )


def clean_web_logs(lines: DataFrame) -> DataFrame:
    """Return one row per well-formed line, including duplicates. Invalid timestamps become null."""
    return (
        parse_log_lines(lines)
        .transform(drop_malformed)
        .transform(parsing.parse_timestamp, "timestamp", TIME_FORMAT)
        .transform(cleaning.uppercase_columns, ["action"])
        .transform(parse_user_agent)
        .transform(parsing.derive_date_hour, "timestamp")
        .transform(with_status_category)
    )
