"""Metrics per car make across multiple feeds.

Each feed is aggregated separately and the small results are unioned, which avoids joins between
feeds and prevents double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.feeds.posts import UNKNOWN
from lotlake.functions.numbers import total
from lotlake.functions.times import truncate_to_month
from lotlake.operators.groups import Measure, partial_aggregates
from lotlake.operators.parsing import filter_valid_timestamps
from lotlake.operators.schemas import merge_schemas
from lotlake.plans.marketing.kpis import counts_and_spend
from lotlake.plans.social.sentiment import score_counts, with_mean_score, with_scores

MIN_PAIRS = 3
# Correlations below this magnitude are treated as floating-point noise.
NOISE_TOLERANCE = 1e-9


def make_consistency(
    events: DataFrame, transactions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Count each make's rows per feed and its distinct spellings across feeds."""
    spellings_by_feed = {
        "ad_rows": events.select(F.col("car_name").alias("spelling")),
        "transaction_rows": transactions.select(F.col("car_name").alias("spelling")),
        "post_rows": posts.select(F.col("car_make").alias("spelling")),
    }
    counts = (
        df.groupBy("spelling").agg(F.count("*").alias(name))
        for name, df in spellings_by_feed.items()
    )
    return (
        _with_make(merge_schemas(*counts), "spelling")
        .groupBy("make")
        .agg(
            *(total(name).alias(name) for name in spellings_by_feed),
            F.count_distinct("spelling").alias("spellings"),
        )
        .withColumn("in_all", F.least(*spellings_by_feed) > 0)
    )


def make_monthly_overview(
    events: DataFrame, transactions: DataFrame, posts: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Aggregate ad spend, sales and sentiment by make and month."""
    ads = _aggregate_monthly_by_make(
        events, "car_name", "timestamp", **counts_and_spend()
    )
    monthly = _combine_monthly_metrics(
        ads, _monthly_sales(transactions), _monthly_posts(posts, lexicon)
    )
    return (
        with_mean_score(monthly)
        .select(
            "make",
            "month",
            "clicks",
            "spend",
            "transactions",
            "revenue",
            "posts",
            "mean_score",
        )
        .withColumn(
            "revenue_per_spend", F.expr("CASE WHEN spend > 0 THEN revenue / spend END")
        )
    )


def sentiment_sales_correlation(
    transactions: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    lags: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Correlate each make's monthly sentiment with its sales `lag_months` later."""
    monthly = _combine_monthly_metrics(
        _monthly_sales(transactions), _monthly_posts(posts, lexicon)
    )
    window = Window.partitionBy("make").orderBy(F.year("month") * 12 + F.month("month"))
    sales_by_lag = (
        F.sum("transactions").over(window.rangeBetween(lag, lag)) for lag in lags
    )
    candidate_pairs = (
        with_mean_score(monthly)
        .withColumn(
            "later", F.map_from_arrays(F.lit(list(lags)), F.array(*sales_by_lag))
        )
        .filter("posts > 0")
        .select("make", "mean_score", F.explode("later").alias("lag_months", "sales"))
    )
    score, sales = (
        F.when(F.col("sales") > 0, F.col(name)) for name in ("mean_score", "sales")
    )
    has_variance = (F.min(score) < F.max(score)) & (F.min(sales) < F.max(sales))
    pearson = F.try_divide(
        F.covar_pop(score, sales), F.stddev_pop(score) * F.stddev_pop(sales)
    )
    correlation = F.when(F.abs(pearson) < NOISE_TOLERANCE, 0.0).otherwise(pearson)
    return candidate_pairs.groupBy("make", "lag_months").agg(
        F.count(sales).alias("pairs"),
        F.when(has_variance & (F.count(sales) >= MIN_PAIRS), correlation).alias(
            "correlation"
        ),
    )


def _with_make(rows: DataFrame, column: str) -> DataFrame:
    """Add a trimmed, lowercase `make` column and drop rows where it is null, empty or unknown."""
    return rows.withColumn("make", F.lower(F.trim(column))).filter(
        ~F.col("make").isin("", UNKNOWN)
    )


def _aggregate_monthly_by_make(
    rows: DataFrame, make: str, time: str, **measures: Measure
) -> DataFrame:
    grouped = filter_valid_timestamps(rows, time).groupBy(
        make, truncate_to_month(time).alias("month")
    )
    return _with_make(grouped.agg(*partial_aggregates(measures)), make).drop(make)


def _monthly_sales(transactions: DataFrame) -> DataFrame:
    measures = {"transactions": (F.sum, F.lit(1)), "revenue": (F.sum, "amount")}
    return _aggregate_monthly_by_make(
        transactions, "car_name", "transaction_date", **measures
    )


def _monthly_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    return _aggregate_monthly_by_make(
        with_scores(posts, lexicon), "car_make", "timestamp", **score_counts()
    )


def _combine_monthly_metrics(*feeds: DataFrame) -> DataFrame:
    unioned = merge_schemas(*feeds)
    metric_cols = [name for name in unioned.columns if name not in ("make", "month")]
    return unioned.groupBy("make", "month").agg(
        *(total(name).alias(name) for name in metric_cols)
    )
