import random
import re
from collections import Counter

import pytest

from lotlake.llm.line_frequency import LineThresholds, remove_frequent_lines
from lotlake.llm.queries import quality_verdicts
from lotlake.llm.text_statistics import with_text_statistics
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def run_cleaning(spark, rows, **thresholds) -> dict:
    docs = documents(spark, rows, ", source string")
    result = remove_frequent_lines(docs, limits=LineThresholds(**thresholds))
    return {row.doc_id: (row.clean_text, row.depleted) for row in result.collect()}


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    rows = edge_case_documents() + [
        (n, " ".join(rng.choices("ab", k=n))) for n in range(80)
    ]
    rows += [(100, "x " * 8), (101, "x " * 9), (102, "a|b\n \na|b\n \na|b \n<#>")]
    result = with_text_statistics(documents(spark, rows))
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", *METRIC_COLUMNS).collect(), expected)
    corpora.assert_other_columns_preserved(result)


@pytest.mark.usefixtures("like_a_cluster")
def test_removes_frequent_lines_per_host(spark):
    rows = [
        (n, f"{generate_prose(n, 30)}\n\n  PAGE \t{n} of 99", "big") for n in range(11)
    ]
    rows += [
        (n, f"Ten times\n{generate_prose(n, 30)}\nten times", "big")
        for n in range(20, 30)
    ]
    rows += [
        (40, f"{generate_prose(40, 30)}\npage 1 of 2", "other"),
        (41, "Hi\npage 3 of 4", "big"),
    ]
    expected = {doc_id: (text, False) for doc_id, text, _ in rows}
    expected |= {n: (f"{generate_prose(n, 30)}\n", False) for n in range(11)} | {
        41: ("Hi", True)
    }
    assert run_cleaning(spark, rows) == expected


def test_removes_lines_above_max_host_share_for_small_hosts(spark):
    rows = [(n, f"Menu\n{generate_prose(n, 30)}", None) for n in range(3)] + [
        (3, generate_prose(3, 30), None)
    ]
    assert run_cleaning(spark, rows) == {
        n: (generate_prose(n, 30), False) for n in range(4)
    }
    assert run_cleaning(spark, rows, max_host_share=0.75)[0] == (rows[0][1], False)


def test_flags_mostly_boilerplate_document_as_depleted(spark):
    rows = [
        (n, f"{generate_prose(99, 500)}\n{generate_prose(n, 25 + 200 * n)}", "host")
        for n in range(3)
    ]
    assert {n: depleted for n, (_, depleted) in run_cleaning(spark, rows).items()} == {
        0: True,
        1: False,
        2: False,
    }


def test_preserves_edge_case_rows_and_counts_duplicates_once(spark):
    rows = [(*row, "host") for row in edge_case_documents()] + [
        (1, "Only here", None)
    ] * 20
    result = remove_frequent_lines(documents(spark, rows, ", source string"))
    actual = result.select(
        "doc_id", "clean_text", "n_frequent_lines", "depleted"
    ).collect()
    assert_same_rows(actual, [(doc_id, text, 0, False) for doc_id, text, _ in rows])
    corpora.assert_other_columns_preserved(result)
    assert run_cleaning(spark, []) == {}


def test_sample_verdicts_match_reference_without_python_udfs(spark, sample_zone):
    result = quality_verdicts(spark, sample_zone)
    rows = corpora.stored_rows(sample_zone, "documents", "doc_id", "text")
    actual = result.collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(n, *compute_expected_metrics(text)) for n, text in rows],
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert sum(row.kept for row in actual) > 0.98 * sum(
        not row.base_failed for row in actual
    )
    assert not re.search("Python|Arrow|Pandas", corpora.get_executed_plan(result))
