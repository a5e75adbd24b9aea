"""The "toxic" words in this file are nonsense placeholders created for testing."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.llm import crf, queries
from chainlake.llm.tables import read_corpus_table
from chainlake.llm.toxic_cues import fit_from_document_labels
from chainlake.llm.toxicity import SPANS_TYPE, drop_toxic, fit_toxicity, score_toxicity
from chainlake.llm.word_features import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, rows

TOXIC_WORDS = ["zorgle", "zorgles", "zorgling", "Quaxx", "jyxtö"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("size", [1, 2, 5, 8, 9])
def test_forward_backward_matches_brute_force_enumeration(size):
    scores = np.random.default_rng(size).normal(0, 3, size)
    coupling = 1.7
    is_first = np.arange(size) % 4 == 0
    tags = np.array(list(itertools.product([0, 1], repeat=size)))
    pair_counts = (tags[:, :-1] * tags[:, 1:] * ~is_first[1:]).sum(axis=1)
    weights = np.exp(tags @ scores + coupling * pair_counts)
    posterior = crf.forward_backward(scores, coupling, is_first)
    assert posterior.marginals == pytest.approx(weights @ tags / weights.sum())
    assert posterior.pairs == pytest.approx(weights @ pair_counts / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_word_features_are_independent_of_batch_position_and_case():
    single_text = TokenizedTexts(["😀 Ärger, sagt er"])
    batch = TokenizedTexts(["", "other text " * 99, "ärger SAGT er", "?"])
    assert (single_text.features(20) == batch.features(20)[:, -3:]).all()
    assert list(zip(single_text.starts, single_text.ends)) == [
        (2, 7),
        (9, 13),
        (14, 16),
    ]


def insulting(seed):
    rng = random.Random(seed)
    words = random_words(seed, 120)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the rows repeat one toxic text containing a rare benign word."""
    toxic_texts = [
        *map(insulting, range(40)),
        *(f"{insulting(0)} a xylophone {n}" for n in range(150)),
    ]
    clean_texts = [
        *(" ".join(random_words(seed, 120)) for seed in range(100, 350)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    df = add_conflicting_columns(
        documents(spark, toxic_texts + clean_texts), "toxic", "spans"
    )
    return fit_from_document_labels(df, table(spark, LABEL_SCHEMA, labels))


def test_scoring_returns_predictions_and_span_offsets(spark, model):
    clean_text = " ".join(random_words(900, 150_000))
    texts = [
        "😀 ba QUAXX, de zorgled",
        f"{clean_text} jyxtö ba zorgle",
        clean_text,
        "a xylophone",
    ]
    df = add_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "score", "spans"
    )
    actual = rows(score_toxicity(df, model))
    assert [predicted for _, _, predicted, _ in actual] == [1, 1] + [0] * (
        len(actual) - 2
    )
    assert all(0 <= score <= 1 for _, score, _, _ in actual)
    span_texts = [
        [text[start:end] for start, end in row[3]] for text, row in zip(texts, actual)
    ]
    assert span_texts == [["QUAXX", "zorgled"], ["jyxtö", "zorgle"], [], []]


def test_drop_toxic_preserves_clean_rows(spark, model):
    input_rows = [
        (None, "ba de"),
        (1, None),
        (2, "fi go"),
        (2, "fi go"),
        (3, insulting(999)),
    ]
    df = add_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows), "score", "predicted"
    )
    assert rows(drop_toxic(df, model)) == rows(df)[:-1]
    assert rows(drop_toxic(documents(spark, []), model)) == []


def test_learns_context_dependent_phrases_from_span_labels(spark):
    examples = []
    for seed in range(60):
        prefix = " ".join(random_words(seed, 9))
        suffix = " ".join(random_words(-seed - 99, 9))
        span = {"start": len(prefix) + 1, "end": len(prefix) + 13}
        examples.append((f"{prefix} soggy turnip {suffix}", True, [span]))
        examples.append((f"{prefix} soggy {suffix} turnip {prefix}", False, None))
    tagger = fit_toxicity(
        table(spark, f"text string, toxic boolean, spans {SPANS_TYPE}", examples)
    )
    scores, spans = tagger.tag(["ba soggy turnip de", "ba soggy de turnip fi"])
    assert spans.to_pylist() == [[{"start": 3, "end": 15}], []]
    assert tagger.coupling > 0 and scores[1] < 0.3 < scores[0]


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained_model = fit_from_document_labels(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    scores, spans = untrained_model.tag([insulting(1), ""])
    assert scores.max() < 0.3 and spans.to_pylist() == [[], []]


def test_held_out_accuracy(spark):
    """Use sf0.1, as smaller scale factors have only two toxic training documents in one language."""
    input_dir = data_dir("sf0.1")
    scored_df = queries.document_toxicity(spark, input_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_corpus_table(spark, input_dir, "labels"), "doc_id"
    )
    positive_rates = dict(rows(labelled_df.groupBy("toxic").agg(F.avg("predicted"))))
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
