import zlib

import numpy as np
from pyspark.sql import functions as F

from lotlake.llm.compression_classifier import train_classifier, with_quality_score
from lotlake.llm.corpus import is_held_out, quality_classifier, read_table
from lotlake.llm.queries import quality_scores
from lotlake.session import create_small_dataframe
from tests.llm import corpora
from tests.llm.corpora import documents, edge_case_documents, generate_prose


def generate_document_text(doc_id: int) -> str:
    """Generate clean prose for odd IDs and prose corrupted with symbols for even IDs."""
    return (
        generate_prose(doc_id, 150)
        if doc_id % 2
        else generate_prose(doc_id, 150).upper().replace(" ", "$$! ")
    )


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def train_test_classifier(spark, **sample_limits):
    docs_df = documents(
        spark,
        [(n, generate_document_text(n)) for n in range(100)] + edge_case_documents(),
    )
    label_rows = [(n, n % 2) for n in range(100)] + [
        (900, 1),
        (901, None),
        (None, 0),
        (903, 7),
    ]
    return train_classifier(docs_df, labels(spark, label_rows), **sample_limits)


def test_classifies_unseen_texts(spark):
    scores = train_test_classifier(spark).scores(
        [generate_document_text(n).encode() for n in range(200, 240)]
    )
    assert scores[1::2].min() > 0.9 and scores[::2].max() < 0.1


def test_score_uses_full_text(spark):
    text_with_corrupt_suffix = generate_document_text(201) + "".join(
        generate_document_text(n) for n in range(300, 310, 2)
    )
    assert (
        train_test_classifier(spark).scores([text_with_corrupt_suffix.encode()])[0]
        < 0.3
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    for sample_limit in ({"max_rows": 4}, {"max_bytes": 5000}):
        classifier = train_test_classifier(spark, **sample_limit)
        assert 0 < len(classifier.good + classifier.bad) <= 6000
        assert classifier == train_test_classifier(spark, **sample_limit)


def test_scores_edge_case_documents(spark):
    scored_df = with_quality_score(
        documents(spark, edge_case_documents()), train_test_classifier(spark)
    )
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.quality_score <= 1 for row in rows
    )
    assert len({row.quality_score for row in rows if not row.text}) == 1
    corpora.assert_other_columns_preserved(scored_df)


def test_training_handles_single_class_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, generate_document_text(1)), (3, generate_document_text(3))]
    )
    text = generate_document_text(5).encode()
    assert (
        train_classifier(docs_df, labels(spark, [(1, 1), (3, 1)])).scores([text])[0]
        > 0.5
    )
    empty_classifier = train_classifier(documents(spark, []), labels(spark, []))
    assert empty_classifier.scores([text, b""]).tolist() == [0.5, 0.5]
    assert with_quality_score(documents(spark, []), empty_classifier).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, sample_zone):
    docs_df, labels_df = (
        read_table(spark, sample_zone, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(is_held_out(5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = labels_df.withColumn("quality", flipped_quality)
    assert quality_classifier(docs_df, flipped_labels_df) == quality_classifier(
        docs_df, labels_df
    )


def test_held_out_accuracy_and_calibration(spark, large_zone):
    true_labels = dict(corpora.stored_rows(large_zone, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, large_zone).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    actual, score, predicted = np.array(
        [(true_labels[r.doc_id], r.score, r.predicted) for r in held_out_rows]
    ).T
    assert (predicted == actual).mean() > 0.98
    assert predicted[actual == 1].mean() > 0.99 and predicted[actual == 0].mean() < 0.1
    assert ((score - actual) ** 2).mean() < 0.02 and abs(
        score.mean() - actual.mean()
    ) < 0.02
