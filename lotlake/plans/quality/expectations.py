"""Rule-based validation of raw feeds before ingestion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import ads, posts, transactions
from lotlake.functions.numbers import parse_number
from lotlake.operators.schemas import union_with_label
from lotlake.operators.validation import (
    Rule,
    allowed,
    check_rules,
    in_range,
    not_null,
    unique,
)


def feed_rules() -> dict[str, list[Rule]]:
    """Return the rules for each raw table. Each violation is a value or row dropped on load."""
    return {
        "ad_events": [
            *map(not_null, ads.REQUIRED_COLUMNS),
            allowed("event_type", ads.EVENT_FLAGS.values(), F.upper("event_type")),
        ],
        "car_transactions": [
            not_null(transactions.KEY),
            unique(transactions.KEY),
            *(
                in_range(
                    name,
                    *bounds,
                    parse_number(F.col(name), transactions.NUMERIC_TYPES[name])
                )
                for name, bounds in transactions.VALID_RANGES.items()
            ),
        ],
        "social_posts": [
            *(
                in_range(name, None, limit)
                for name, limit in posts.COUNTER_LIMITS.items()
            ),
            allowed("action", posts.ACTIONS, F.lower(F.trim("action"))),
        ],
    }


def quality_report(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Report the violations of every rule, scanning each table once."""
    results = {
        name: check_rules(tables[name], rules[name]) for name in rules if rules[name]
    }
    return union_with_label("table_name", results)
