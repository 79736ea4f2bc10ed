import math

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm.quality_classifier import (
    Ftrl,
    QualityClassifier,
    extract_hashed_features,
)
from pricewright.llm.queries import classify_quality, read_corpus_table
from pricewright.runtime.execution import create_small_dataframe
from tests.llm.corpus import documents, prose
from tests.support import collect_column


def spam(seed: int, n_words: int) -> str:
    return prose(seed, n_words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, (prose if n % 2 else spam)(n, 40)) for n in range(200)]
    return documents(spark, [*rows, rows[1], (200, None), (201, ""), (None, "no key")])


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        *((n, n % 2) for n in range(202)),
        (0, 1),
        (3, None),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(docs, labels):
    return QualityClassifier(labels).fit(docs)


def test_ftrl_update_matches_published_formula():
    optimizer = Ftrl(alpha=0.3, beta=1, l1=0.2, l2=0.1)
    state = np.zeros((2, 1))
    z = 0.0
    n = 0.0
    for value, label in [(1.0, 1), (0.5, 1), (2.0, 0), (1.0, 1), (0.1, 0)]:
        weight = (
            0
            if abs(z) <= 0.2
            else -(z - math.copysign(0.2, z)) / ((1 + math.sqrt(n)) / 0.3 + 0.1)
        )
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        z = z + gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.3 * weight
        n = n + gradient**2
        optimizer.update(state, np.array([0]), np.array([value]), label)
        assert state.ravel().tolist() == pytest.approx([z, n])


def test_hashed_features_are_independent_of_batching():
    texts = ["a b c a b c", "c", None, "c c A1!", ""]
    offsets, indices, values = extract_hashed_features(pa.array(texts), 1000)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        _, expected_indices, expected_values = extract_hashed_features(
            pa.array([text], pa.string()), 1000
        )
        assert np.array_equal(indices[start:stop], expected_indices) and np.array_equal(
            values[start:stop], expected_values
        )


def test_scores_unseen_and_edge_case_texts(model, table):
    texts = [
        prose(900, 50),
        prose(900, 50),
        spam(901, 50),
        f"{prose(902, 2000)} {spam(903, 100_000)}",
        None,
        "",
        " ",
    ]
    scores = collect_column(
        model.transform(
            table("text string, score string", *((text, "old") for text in texts))
        ),
        "score",
    )
    assert scores[0] == scores[1] > 0.9 and max(scores[2:4]) < 0.2
    assert scores[4:] == [pytest.approx(1 / (1 + math.exp(-model.weights[0])))] * 3


def test_model_is_sparse_and_independent_of_partitioning(model, docs, labels):
    assert np.array_equal(
        QualityClassifier(labels.repartition(3)).fit(docs.repartition(5)).weights,
        model.weights,
    )
    assert np.count_nonzero(model.weights) < 5000


def test_max_examples_limits_training_set(model, docs, labels):
    limited_model = QualityClassifier(
        labels, max_examples=2, n_epochs=1, optimizer=Ftrl(l1=0)
    ).fit(docs)
    assert 0 < np.count_nonzero(limited_model.weights) <= 2 * 4 * 40


def test_empty_tables(spark, model, docs, labels):
    assert model.transform(documents(spark, [])).collect() == []
    untrained_model = QualityClassifier(labels.limit(0), n_epochs=1).fit(docs)
    assert {row.score for row in untrained_model.transform(docs).collect()} == {0.5}


def test_held_out_recall_per_class(spark, medium_dir):
    predictions_df = classify_quality(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    hits_df = predictions_df.filter("held_out").selectExpr(
        "quality", "int(quality = predicted) AS hit"
    )
    recalls = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert recalls[0] > 0.8 and recalls[1] > 0.97
