import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotlake.definitions import definition
from lotlake.llm import bloom
from lotlake.llm.line_dedup import dedupe_lines
from lotlake.llm.queries import repeated_line_losses
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
)


def brute_force_line_dedup(
    rows, min_documents=10, keep_first=False, min_chars=1
) -> list[tuple]:
    def iter_lines(doc_id, text):
        for line_number, line in enumerate((text or "").split("\n")):
            location = (-1 if doc_id is None else doc_id, text or "", line_number)
            yield line, ascii_lower(line).strip(" \t\n\x0b\x0c\r"), location

    locations = defaultdict(set)
    for row in rows:
        for _, key, location in iter_lines(*row):
            locations[key].add(location)

    def should_keep(key, location):
        is_rare = len({occurrence[:2] for occurrence in locations[key]}) < min_documents
        return (
            is_rare
            or len(key) < min_chars
            or (keep_first and location == min(locations[key]))
        )

    result = []
    for doc_id, text in rows:
        lines = list(iter_lines(doc_id, text))
        retained = [line for line, key, location in lines if should_keep(key, location)]
        result.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return result


def make_docs_with_shared_lines() -> list[tuple]:
    rng = random.Random(4)
    pool = [f"line {n}" for n in range(40)]
    pool += ["HOT", " hot\r", "\x0bHot", "é", "É", "", " ", "\xa0é"]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for n in range(100)]
    return rows + edge_case_documents() + [(500, "one document")] * 12


def run_line_dedup(spark, rows, **options) -> list:
    result = dedupe_lines(documents(spark, rows), **options)
    return result.select("doc_id", "text", "n_lines", "n_dropped").collect()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"keep_first": True},
        {"min_documents": 2, "min_chars": 2, "keep_first": True},
    ],
)
def test_matches_brute_force(spark, options):
    rows = make_docs_with_shared_lines()
    assert_same_rows(
        run_line_dedup(spark, rows, **options), brute_force_line_dedup(rows, **options)
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SHARD_BITS", 64)
    rows = make_docs_with_shared_lines()
    assert_same_rows(
        run_line_dedup(spark, rows, max_filter_bytes=24), brute_force_line_dedup(rows)
    )


def test_bloom_filter_finds_all_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    values = spark.range(0, 1_000_000, numPartitions=3).withColumn(
        "hash", F.xxhash64("id")
    )
    is_duplicate = F.col("id") % 100 == 0
    is_candidate = bloom.might_be_duplicate(
        F.col("hash"), values.union(values.filter(is_duplicate)).select("hash")
    )
    candidate_counts = dict(
        values.filter(is_candidate).groupBy(is_duplicate).count().collect()
    )
    assert candidate_counts[True] == 10_000 and candidate_counts[False] < 10_000


def test_handles_extra_columns_empty_input_and_invalid_threshold(spark):
    assert_other_columns_preserved(
        dedupe_lines(documents(spark, make_docs_with_shared_lines()))
    )
    assert run_line_dedup(spark, []) == []
    with pytest.raises(ValueError, match="at least 2"):
        run_line_dedup(spark, [], min_documents=1)


def test_sample_matches_sql(spark, sample_zone):
    expected = definition("repeated_line_losses")
    assert_matches_sql(repeated_line_losses(spark, sample_zone), sample_zone, expected)
