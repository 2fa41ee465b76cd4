"""Bot detection based only on session behaviour.

Humans follow the site's links between sections, with highly variable gaps between requests.
A simple crawler stays in one section at a fixed interval, regardless of its rate or user agent.
A disguised crawler varies its sections and intervals, but navigates randomly at a fairly steady
rate. Baseline distributions are therefore learned from all sessions, and each session is scored
on its divergence from the baseline and its probability of being a disguised crawler.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.operators.sessions import sessionize
from lotlake.plans.traffic.navigation import page_views
from lotlake.plans.traffic.sessions import MAX_PAUSE
from lotlake.session import materialize

# Sections are identified by the first path segment. Unlisted values share one catch-all section.
SECTIONS = ("", "search", "cars", "listing", "cart", "checkout", "api")
# Pauses are binned by powers of two: 0, 1, 2 to 3, 4 to 7 seconds and so on.
PAUSE_CLASSES = MAX_PAUSE.bit_length() + 1
# Smooth each session with this many baseline pseudo-counts, so short sessions aren't outliers.
PRIOR_REQUESTS = 10
# Lower bound on each bin's baseline share.
MIN_SHARE = 0.001
# Prior odds of a disguised crawler, and the ratio of baseline to crawler log-pause stddev.
DISGUISE_ODDS, STEADINESS = 0.02, 2
AUTOMATION_THRESHOLD = 0.6


def score_automated_sessions(requests: DataFrame) -> DataFrame:
    """Return each session with three bot signals and a `score` from 0 (normal) to 1 (automated)."""
    views = page_views(requests).withColumns(
        {
            "section": _section_index("page"),
            "next_section": _section_index("next_page"),
            "pace": F.log1p("pause"),
            "rhythm": F.ceil(F.log2(F.col("pause") + 0.75)),
        }
    )
    num_bins = {"section": len(SECTIONS) + 1, "rhythm": PAUSE_CLASSES}
    bin_columns = {
        feature: [f"{feature}_{n}" for n in range(size)]
        for feature, size in num_bins.items()
    }
    measures = {
        name: (F.sum, F.expr(f"int({feature} <=> {bin_index})"))
        for feature, names in bin_columns.items()
        for bin_index, name in enumerate(names)
    }
    log_pause = F.col("pace")
    measures |= {
        "aimlessness": (F.sum, _random_navigation_log_odds(views, num_bins["section"])),
        "pauses": (F.sum, log_pause.isNotNull().cast("int")),
        "pace": (F.sum, log_pause),
        "squared_pace": (F.sum, log_pause * log_pause),
    }
    sessions = materialize(
        sessionize(views, "ip", MAX_PAUSE, requests=(F.sum, "copies"), **measures)
    )

    # Weight sessions equally so that a few high-volume ones can't dominate the baseline.
    baseline = sessions.selectExpr(
        *(
            f"greatest(avg(try_divide({name}, {' + '.join(names)})), {MIN_SHARE}) AS {name}"
            for names in bin_columns.values()
            for name in names
        )
    ).first()
    divergences = {
        f"{feature}_divergence": _divergence({name: baseline[name] for name in names})
        for feature, names in bin_columns.items()
    }
    human_score = F.exp(-sum(map(F.col, divergences))) * (1 - F.col("disguise"))
    return (
        sessions.withColumns(
            {**divergences, "disguise": _disguised_crawler_probability(sessions)}
        )
        .drop(*measures)
        .withColumn("score", 1 - human_score)
        .withColumn("automated", F.col("score") >= AUTOMATION_THRESHOLD)
    )


def _section_index(page_column: str) -> Column:
    return F.array_position(
        F.lit(list(SECTIONS)), F.split_part(page_column, F.lit("/"), F.lit(2))
    )


def _random_navigation_log_odds(views: DataFrame, num_sections: int) -> Column:
    """Return each section transition's log-likelihood ratio of random to baseline navigation."""
    transitions = np.zeros((num_sections, num_sections))
    counts = views.groupBy("section", "next_section").count().dropna()
    for source, target, count in counts.collect():
        transitions[source, target] = count
    marginal = (transitions.sum(axis=0) + 1) / (transitions.sum() + num_sections)
    conditional = (transitions + PRIOR_REQUESTS * marginal) / (
        transitions.sum(axis=1, keepdims=True) + PRIOR_REQUESTS
    )
    flat_index = F.col("section") * num_sections + F.col("next_section")
    return F.get(
        F.lit(np.log(marginal / conditional).ravel().tolist()), flat_index.cast("int")
    )


def _disguised_crawler_probability(sessions: DataFrame) -> Column:
    """Estimate the probability of a disguised crawler from transitions and log-pause variance."""
    degrees_of_freedom = F.greatest(F.col("pauses") - 1, F.lit(0))
    sum_of_squares = F.col("squared_pace") - F.try_divide(F.col("pace") ** 2, "pauses")
    variance = (
        sessions.agg(F.avg(F.try_divide(sum_of_squares, degrees_of_freedom))).first()[0]
        or 1.0
    )
    timing_log_ratio = degrees_of_freedom * math.log(STEADINESS) - (
        STEADINESS**2 - 1
    ) * sum_of_squares / (2 * variance)
    log_likelihood_ratio = F.coalesce(
        F.col("aimlessness") + timing_log_ratio, F.lit(0.0)
    )
    return (1 + F.tanh((math.log(DISGUISE_ODDS) + log_likelihood_ratio) / 2)) / 2


def _divergence(baseline: dict[str, float]) -> Column:
    """Compute the Kullback-Leibler divergence of a session's smoothed shares from the baseline."""
    total_sql = " + ".join(baseline)
    terms = []
    for name, weight in baseline.items():
        baseline_share = weight / sum(baseline.values())
        share_sql = f"({name} + {PRIOR_REQUESTS * baseline_share}D) / ({total_sql} + {PRIOR_REQUESTS})"
        terms.append(f"{share_sql} * ln({share_sql} / {baseline_share}D)")
    return F.expr(f"greatest({' + '.join(terms)}, 0)")
