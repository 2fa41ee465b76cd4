"""Tests for credential detection and redaction. All credentials, users and servers are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lotlake.llm.credentials import (
    DETECTORS,
    SPANS_TYPE,
    find_credentials,
    redact_spans,
)
from lotlake.llm.queries import secret_findings
from lotlake.session import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import documents, edge_case_documents

ACCESS = "AKIA" + "MADEUP01" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "MadeUp0/" * 5
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
CREDENTIAL_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), match.end(), kind)
        for kind, pattern, group, min_length in CREDENTIAL_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_high_confidence_spans_match_reference_regex_search(spark):
    rng = random.Random(10)
    parts = [
        ACCESS,
        "AKIA",
        HEX,
        "abc",
        "ToKeN",
        "secret",
        "apikey",
        *"= :'\"\n😀é",
        "=",
        "toKen",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=40))) for n in range(300)
    ] + edge_case_documents()
    rows += [
        (500, "token=secret: abcdefghij"),
        (None, f"x {HEX}"),
        (501, f"{HEX} " * 3000),
    ]
    rows += [(502, ACCESS)] * 2
    findings_df = find_credentials(documents(spark, rows))
    actual = [
        (row.doc_id, [span[:3] for span in row.secret_spans if not span.weak])
        for row in findings_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, find_high_confidence_spans(text)) for doc_id, text in rows]
    )
    corpora.assert_other_columns_preserved(findings_df)
    assert find_credentials(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "pwd=hunt": [],
        f"{OPAQUE} and pwd=hunt": [],
        "user=ann on host=db.example": [],
        f"https://code.example/commit/{HEX}": [HEX],
        "user=ann\npwd=hunt": ["user=ann", "pwd=hunt"],
        "user=ann\n \npwd=hunt": [],
        "[a]\nuser=ann\n[b]\npwd=hunt\nhost=db.example": [
            "pwd=hunt",
            "host=db.example",
        ],
        f"{OPAQUE} {ACCESS}": [OPAQUE, ACCESS],
        f"{'Ab' * 20} {ACCESS}": [ACCESS],
        "user=ann" + " " * 200 + "pwd=hunt": ["user=ann", "pwd=hunt"],
        "user=ann" + " " * 201 + "pwd=hunt": [],
        "db_user: ann, password: longenough": ["user: ann", "password: longenough"],
        "see sql://ann:hunt@db.example/x": ["sql://", "ann:hunt"],
    }
    rows = find_credentials(documents(spark, enumerate(cases))).collect()
    assert {
        r.text: [r.text[s.start : s.end] for s in r.secret_spans] for r in rows
    } == cases


def test_prefilter_does_not_drop_matches(spark):
    rng = random.Random(12)
    parts = [
        ACCESS,
        HEX,
        OPAQUE,
        "User=ann",
        "login: ann",
        "pwd=hunt",
        "TOKEN : madeup123",
    ]
    parts += [
        "host=db.example",
        "server: db.example",
        "sql://ann:hunt@db",
        "ftp://files",
        "plain",
    ]
    docs_df = documents(
        spark, [(n, " ".join(rng.choices(parts, k=2))) for n in range(500)]
    )
    detectors_without_prefilter = [
        replace(detector, signs=("",)) for detector in DETECTORS
    ]
    actual, expected = (
        dict(
            find_credentials(docs_df, detectors)
            .select("doc_id", "secret_spans")
            .collect()
        )
        for detectors in (DETECTORS, detectors_without_prefilter)
    )
    assert actual == expected
    assert len({span.kind for spans in actual.values() for span in spans}) == len(
        DETECTORS
    )


def test_redaction_merges_overlapping_spans(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX: "[REDACTED]",
        f'😀 token = "{HEX}" é {ACCESS}': '😀 [REDACTED]" é [REDACTED]',
        "user=ann pwd=hunt\nend": "[REDACTED] [REDACTED]\nend",
    }
    findings_df = find_credentials(documents(spark, enumerate(cases)))
    redacted_df = findings_df.select(
        "text", redact_spans(F.col("text"), F.col("secret_spans"))
    )
    assert dict(redacted_df.collect()) == cases


def test_redaction_matches_per_character_masking(spark):
    rng, rows, expected = random.Random(11), [], []
    for _ in range(300):
        text = "".join(rng.choices("ab é中😀\n\x00\ufeff\ufffe", k=24))
        starts = rng.choices(range(24), k=rng.randint(0, 6))
        spans = [
            {"start": start, "end": min(start + rng.randint(1, 8), 24)}
            for start in starts
        ]
        masked_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        masked_text = "".join(
            "#" if offset in masked_offsets else char
            for offset, char in enumerate(text)
        )
        rows.append((text, spans))
        expected.append((text, re.sub("#+", "#", masked_text)))
    input_df = create_small_dataframe(spark, rows, f"text string, spans {SPANS_TYPE}")
    redacted_df = input_df.select(
        "text", redact_spans(F.col("text"), F.col("spans"), "#")
    )
    assert_same_rows(redacted_df.collect(), expected)


def test_redaction_handles_long_text_with_many_secrets(spark):
    filler = "é😀 " * 100
    findings_df = find_credentials(
        documents(spark, [(1, f"{filler}{ACCESS}" * 10_000)])
    )
    redacted_text = findings_df.select(
        redact_spans(F.col("text"), F.col("secret_spans"))
    ).first()[0]
    assert redacted_text.split("[REDACTED]") == [filler] * 10_000 + [""]


def test_secret_findings_match_reference_without_python_udfs(spark, large_zone):
    expected = []
    for doc_id, text in corpora.stored_rows(large_zone, "documents", "doc_id", "text"):
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (
            sum(span[2] == kind for span in spans) for kind, *_ in CREDENTIAL_PATTERNS
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    findings_df = secret_findings(spark, large_zone)
    assert_same_rows(findings_df.drop("spans").collect(), expected)
    assert not re.search("Python|Arrow|Pandas", corpora.get_executed_plan(findings_df))
