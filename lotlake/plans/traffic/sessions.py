"""Session metrics. A session is a visitor's consecutive requests with no long inactivity gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.times import seconds_since_year_one, truncate_to_day
from lotlake.operators.groups import Measure
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.operators.sessions import merge_spans, sessionize, aggregate_slot_spans
from lotlake.plans.traffic.requests import (
    CART,
    CHECKOUT,
    LISTING_PREFIX,
    ORDER_CONFIRMED,
    is_error,
    page,
    is_success_or_redirect,
)

MAX_PAUSE = 30 * 60
FUNNEL = ("listing", "cart", "checkout", "confirmed")


def session_counts() -> dict[str, Measure]:
    """Return the measures that count requests and errors per session."""
    return {"requests": (F.sum, F.lit(1)), "errors": (F.sum, is_error().cast("int"))}


def visitor_sessions(
    requests: DataFrame, key: str = "ip", max_pause: int = MAX_PAUSE
) -> DataFrame:
    """Return one row per session, with its start, end, request count and error count."""
    return sessionize(
        filter_valid_timestamps(requests), key, max_pause, **session_counts()
    )


def landing_page_bounce(requests: DataFrame, max_pause: int = MAX_PAUSE) -> DataFrame:
    """Compute session, bounce and conversion metrics per landing page."""
    sessions = sessionize(
        filter_valid_timestamps(requests),
        "ip",
        max_pause,
        requests=(F.sum, F.lit(1)),
        entry=(F.min, F.struct("timestamp", page())),
        ordered=(F.max, (page() == ORDER_CONFIRMED) & is_success_or_redirect()),
    )
    bounces = F.count_if(F.col("requests") == 1)
    return sessions.groupBy(F.col("entry.page").alias("landing_page")).agg(
        F.count("*").alias("sessions"),
        bounces.alias("bounces"),
        (bounces / F.count("*")).alias("bounce_rate"),
        F.avg("requests").alias("mean_requests"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
        F.count_if("ordered").alias("ordering_sessions"),
    )


def checkout_funnel(requests: DataFrame, max_pause: int = MAX_PAUSE) -> DataFrame:
    """Count the sessions per day that complete each `FUNNEL` stage in order.

    Each time slot is reduced to a transition table that maps the number of stages completed before
    the slot to the number completed after it. A slot has at most one step per second and stage,
    and a session only folds over its slots, so neither grows with request volume.
    """
    step = seconds_since_year_one(F.col("timestamp")) * len(FUNNEL) + _stage()
    spans = aggregate_slot_spans(
        filter_valid_timestamps(requests),
        "ip",
        max_pause,
        F.sort_array(F.collect_set(step)).alias("steps"),
    ).withColumn(
        "leads_to",
        F.transform(F.lit(list(range(len(FUNNEL) + 1))), _advance_funnel_stage),
    )

    slots = F.sort_array(F.collect_list(F.struct("session_start", "leads_to")))
    stages_completed = F.aggregate(
        slots, F.lit(0), lambda acc, slot: slot["leads_to"][acc]
    )
    return (
        merge_spans(spans, "ip", max_pause, stages_completed.alias("passed"))
        .groupBy(truncate_to_day("session_start").alias("day"))
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(F.col("passed") > stage).alias(name)
                for stage, name in enumerate(FUNNEL)
            ),
        )
    )


def _stage() -> Column:
    """Return the `FUNNEL` index of a successful or redirected funnel request, otherwise null."""
    return F.when(
        is_success_or_redirect(),
        F.when(page().startswith(LISTING_PREFIX), 0)
        .when(page() == CART, 1)
        .when(page() == CHECKOUT, 2)
        .when(page() == ORDER_CONFIRMED, 3),
    )


def _advance_funnel_stage(passed_before: Column) -> Column:
    """Return the completed stage count after a slot, advancing only on the next expected stage."""
    return F.aggregate(
        "steps",
        passed_before,
        lambda acc, step: acc + (step % len(FUNNEL) == acc).cast("int"),
    )
