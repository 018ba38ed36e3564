"""Test the subword quality classifier on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from swellcast.llm import queries
from swellcast.llm.quality_classifier import (
    QualityModel,
    TrainingParams,
    fit_quality_model,
)
from tests.llm.texts import make_df, make_random_text

FAST_TRAINING_CONFIG = TrainingParams(max_examples=80, shards=2, rounds=2, steps=200)
LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(seed, label, length=30):
    """Generate random, effectively unique words in which only the suffix predicts the label."""
    return " ".join(
        word + ("ment" if label else "zzq")
        for word in make_random_text(seed, length).split()
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [(n, make_synthetic_text(n, n % 2)) for n in [*range(120), 0]] + [
        (120, None),
        (None, "x"),
    ]
    labels = [(n, n % 2) for n in range(121)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    return fit_quality_model(
        make_df(spark, docs), labels_df, training=FAST_TRAINING_CONFIG
    )


def test_classifies_unseen_words_by_subwords_without_truncation(spark, classifier):
    positive_prefix_text = (
        f"{make_synthetic_text('c', 1, 2_000)} {make_synthetic_text('d', 0, 50_000)}"
    )
    bodies = [
        make_synthetic_text("a", 1),
        make_synthetic_text("b", 0),
        positive_prefix_text,
    ]
    scored = (
        classifier.score(make_df(spark, enumerate(bodies))).orderBy("doc_id").collect()
    )
    assert [row.predicted for row in scored] == [1, 0, 0]


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (None, " ", None),
        (3, "é😀", "a"),
        (3, "é😀", "b"),
    ]
    docs = make_df(spark, rows).withColumn("score", lit("old"))
    scores = [row.score for row in classifier.score(docs).collect()]
    assert (
        len(scores) == 5
        and len(set(scores)) == 2
        and all(0 < score < 1 for score in scores)
    )
    assert (
        classifier.score(docs, cutoff=max(scores)).filter("predicted = 1").count() >= 2
    )
    assert classifier.score(make_df(spark, [])).collect() == []


def test_model_save_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.subwords == classifier.subwords
    assert np.array_equal(
        loaded.vectors @ loaded.output, classifier.vectors @ classifier.output
    )


def test_empty_training_set_gives_neutral_score(spark):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    untrained = fit_quality_model(
        make_df(spark, []), empty_labels_df, training=FAST_TRAINING_CONFIG
    )
    assert untrained.score(make_df(spark, [(1, "anything")])).first().score == 0.5


def test_query_meets_per_class_recall_on_held_out_documents(
    spark, data_dir, stored_rows
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in stored_rows("labels", "doc_id", "quality")
        if rows_by_id[row[0]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[n].predicted == label
                    for n, true_label in held_out
                    if true_label == label
                ]
            )
            >= 0.9
        )
