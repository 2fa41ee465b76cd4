import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotlake.llm.tokenizing import TOKEN, Codec, read_tokenizer
from lotlake.session import materialize_for_join, create_small_dataframe
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
)

FOOTER = "All rights reserved by the made-up publisher."
# Fake credential for testing.
SECRET = "password=madeup123456"


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose with symbols."""
    return generate_prose(seed, 150).upper().replace(" ", "$$! ")


def write_corpus(spark, folder, rows, labels) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    conflicting_columns = {
        name: F.lit(name) for name in ("quality_score", "n_dropped", "secret_spans")
    }
    docs_df.withColumns(conflicting_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rows = [(n, f"{generate_prose(n, 150)}\n{FOOTER}") for n in range(40)]
    rows += [(n, junk(n)) for n in range(100, 140)]
    rows += [(n, generate_prose(200, 150)) for n in range(200, 212)]
    rows += [(300, generate_prose(300, 150)), (301, generate_prose(300, 150) + " more")]
    rows += [(400, f"{generate_prose(400, 150)} {SECRET} end"), *edge_case_documents()]
    labels = (
        [(n, 1) for n in range(30)] + [(n, 0) for n in range(100, 130)] + [(900, None)]
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_packed_tokens_reflect_filtering_deduplication_and_redaction(spark, corpus):
    packed_rows = corpus_pipeline.run(spark, corpus).filter("doc_id < 900").collect()
    tokens_without_eos = [row.token_ids[: -TOKEN.itemsize] for row in packed_rows]
    texts = Codec(read_tokenizer("byte_bpe_50k.json")).decode(tokens_without_eos)
    expected = {n: generate_prose(n, 150) for n in [*range(40), 200, 300]}
    expected |= {
        0: f"{generate_prose(0, 150)}\n{FOOTER}",
        400: f"{generate_prose(400, 150)} [REDACTED] end",
    }
    assert dict(zip((row.doc_id for row in packed_rows), texts.to_pylist())) == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_schema(spark, corpus, stage):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    result_df = materialize_for_join(stage(spark, docs_df, corpus))
    assert result_df.dtypes == docs_df.dtypes
    assert_other_columns_preserved(result_df)
    assert result_df.filter(
        "NOT n_chars <=> length(text) OR n_dropped != 'n_dropped'"
    ).isEmpty()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
