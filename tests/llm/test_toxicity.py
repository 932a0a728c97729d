import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import EDGE_CASE_TEXTS, frame, random_text
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.toxicity import Examples, fit_weights, extract_features, score, train

# Synthetic insults, each with a distinct prefix.
INSULTS = [f"{consonant}{vowel}xgub" for consonant in "dfghjp" for vowel in "aeiou"]


def make_toxic_text(rng, num_words):
    """Generate text with synthetic insults that share one stem and have random suffixes."""
    return " ".join(
        f"{random_text(rng, 20)} Grumb{random_text(rng, 1)}!"
        for _ in range(num_words // 20)
    )


def make_varied_toxic_text(rng, num_words):
    """Generate text with one insult per 40 words, without repeating any insult."""
    parts = [
        f"{random_text(rng, 39)} {insult}"
        for insult in rng.sample(INSULTS, num_words // 40)
    ]
    return " ".join([*parts, random_text(rng, num_words % 40)])


def test_detects_unlabelled_toxic_documents_from_few_positive_labels(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, make_toxic_text(rng, 60) if doc_id % 5 == 0 else random_text(rng, 60))
        for doc_id in range(600)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=1_000),
        (None, rows[0][1]),
        rows[1],
        (2_000, make_toxic_text(rng, 100_000)),
    ]
    docs = frame(spark, rows + edge_cases).selectExpr(
        "*", "'replaced' as score", "true as toxic"
    )
    positives_df = frame(
        spark, [*zip(range(0, 200, 5)), (0,), (None,), (9_999,)], "doc_id long"
    )

    scores = collect_sorted(
        score(docs, train(docs, positives_df, 0.2, max_unlabelled=500)),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert {doc_id for doc_id, value in scores if value >= 0.5} == {
        *range(0, 600, 5),
        None,
        2_000,
    }


@pytest.fixture(scope="module")
def model_of_varied_insults(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            (
                make_varied_toxic_text(rng, 200)
                if doc_id % 5 == 0
                else random_text(rng, 200)
            ),
        )
        for doc_id in range(600)
    ]
    return train(
        frame(spark, rows), frame(spark, [*zip(range(0, 400, 5))], "doc_id long"), 0.2
    )


def test_detects_toxic_text_when_no_insult_is_repeated(spark, model_of_varied_insults):
    rng, lengths = random.Random(1), (450, 700, 1_200)
    rows = [
        (num_words, make_varied_toxic_text(rng, num_words)) for num_words in lengths
    ]
    rows += [(-num_words, random_text(rng, num_words)) for num_words in lengths]
    scores = collect_sorted(
        score(frame(spark, rows), model_of_varied_insults), "doc_id", "score"
    )
    assert {doc_id for doc_id, value in scores if value >= 0.5} == {*lengths}


def test_detects_toxic_passage_anywhere_in_long_clean_text(
    spark, model_of_varied_insults
):
    rng = random.Random(2)
    positions = (0, 200, 10_111, 20_000)
    clean_words = random_text(rng, 20_000).split()
    passage = make_varied_toxic_text(rng, 200)
    rows = [
        (pos, " ".join([*clean_words[:pos], passage, *clean_words[pos:]]))
        for pos in positions
    ] + [(-1, " ".join(clean_words))]
    scores = collect_sorted(
        score(frame(spark, rows), model_of_varied_insults), "doc_id", "score"
    )
    assert {doc_id for doc_id, value in scores if value >= 0.5} == {*positions}


@pytest.mark.parametrize("words", [300, 301, 450, 451, 700_000])
def test_single_occurrence_feature_value_is_independent_of_text_length(words):
    texts = [
        b"a " * pos + b"ox " + b"a " * (words - pos - 1)
        for pos in (0, words // 2, words - 1)
    ]
    row_indices, *_, values = extract_features(
        texts, only=extract_features([b"ox"])[-2]
    )
    assert set(row_indices) == {0, 1, 2} and values == pytest.approx(0.16)


def test_scores_equal_prior_without_positive_labels(spark):
    docs = frame(spark, [(1, "some words"), (2, None)])
    model = train(docs, docs.limit(0), 0.1)
    assert collect_sorted(score(docs, model), "score") == [(pytest.approx(0.1),)] * 2


def test_overfitting_positives_does_not_push_negative_class_risk_below_zero():
    toxic = Examples(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = Examples(1_000, np.arange(20), np.arange(20), np.ones(20))
    parameters = np.append(*fit_weights(toxic, unlabelled, 0.3, np.zeros(20)))
    assert (
        unlabelled.loss(parameters, False)[0] - 0.3 * toxic.loss(parameters, False)[0]
        > -0.05
    )


def test_held_out_auc_and_accuracy_meet_thresholds(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir("0.01"), "labels")
    predictions = (
        queries.toxicity_scores(spark, data_dir("0.01"))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs, labels_df = (
        queries.read_table(spark, data_dir("0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    baseline_model, flipped_model = (
        queries.toxicity_model(docs, df) for df in (labels_df, flipped_df)
    )
    assert (
        baseline_model.weights.size
        and baseline_model.weights.tolist() == flipped_model.weights.tolist()
    )
