"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm import crf
from chainlake.llm.tasks import derive_columns, null_to_empty
from chainlake.llm.word_features import TokenizedTexts

THRESHOLD = 0.3

# Features are hashed into 2 ** FEATURE_BITS buckets, which bounds the model size.
FEATURE_BITS = 22

# Maximum documents and characters per class (toxic, clean) in the tagger's training sample.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 1_000_000

# The document score is fitted on the marginals of at most this many documents.
SCORE_DOCUMENTS = 20_000

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_CHAIN_PENALTY = 0.5
_SCORE_PENALTY = 0.05
_ITERATIONS = 30

# Added to the word count when computing density, to avoid inflated scores for short texts.
_SMOOTHING_WORDS = 50

# Prior for the score weights: without training data, every text is scored as non-toxic.
_DEFAULT_SCORE_WEIGHTS = np.array([-4.0, 0, 0, 0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def tags_to_spans(tokens: TokenizedTexts, is_tagged: np.ndarray) -> pa.ListArray:
    """Return the start and end offsets of every run of tagged tokens in each text."""
    is_continuation = is_tagged & np.roll(is_tagged, 1) & ~tokens.is_first
    is_start = is_tagged & ~is_continuation
    is_end = is_tagged & ~np.roll(is_continuation, -1)
    spans = pa.StructArray.from_arrays(
        [tokens.starts[is_start], tokens.ends[is_end]], ["start", "end"]
    )
    offsets = np.searchsorted(tokens.text[is_start], np.arange(len(tokens.counts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger, with sparse ``weights`` for hash buckets ``slots``, and a document scorer."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    score_weights: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(2**FEATURE_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        return dense_weights

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's probability of being in a toxic span, given its whole text."""
        scores = self._table[tokens.features(FEATURE_BITS)].sum(axis=0) + self.bias
        return crf.forward_backward(scores, self.coupling, tokens.is_first).marginals

    def tag(self, texts: Sequence[str]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxicity probability and predicted toxic spans."""
        tokens = TokenizedTexts(texts)
        marginals = self.marginals(tokens)
        scores = _sigmoid(
            _compute_score_features(tokens, marginals) @ self.score_weights
        )
        return scores, tags_to_spans(tokens, marginals > 0.5)


def _compute_score_features(
    tokens: TokenizedTexts, marginals: np.ndarray
) -> np.ndarray:
    """Compute per-text features: intercept, max marginal, and toxic token soft count and density.

    Marginals are squared so that many small probabilities do not add up over a long text.
    """
    max_marginal = np.zeros(len(tokens.counts))
    np.maximum.at(max_marginal, tokens.text, marginals)
    soft_count = np.bincount(tokens.text, marginals**2, len(max_marginal))
    density = np.sqrt(100 * soft_count / (tokens.counts + _SMOOTHING_WORDS))
    return np.column_stack(
        (np.ones_like(max_marginal), max_marginal, np.log1p(soft_count), density)
    )


def _sample_examples(
    examples_df: DataFrame, max_documents: int, max_chars: int
) -> pa.Table:
    """Sample distinct texts in hash order, skipping any that would exceed the limits."""
    keyed_df = examples_df.withColumn("key", F.xxhash64("text"))
    lengths_df = keyed_df.select("key", F.length("text").alias("chars")).filter(
        F.col("chars") <= max_chars
    )
    sampled_keys = []
    for key, num_chars in (
        lengths_df.distinct().orderBy("key").limit(max_documents).collect()
    ):
        if num_chars <= max_chars:
            sampled_keys.append(key)
            max_chars -= num_chars
    is_sampled = F.expr(f"key IN ({', '.join(map(str, sampled_keys)) or 'NULL'})")
    return keyed_df.filter(is_sampled).dropDuplicates(["key"]).toArrow().sort_by("key")


def _spans_to_tags(
    tokens: TokenizedTexts, spans: Sequence[Sequence[dict[str, int]] | None]
) -> np.ndarray:
    """Return a mask of the tokens that overlap a span in their text."""
    tags = np.zeros(len(tokens.text), bool)
    for end, count, text_spans in zip(np.cumsum(tokens.counts), tokens.counts, spans):
        token_slice = slice(end - count, end)
        for span in text_spans or ():
            first_token = np.searchsorted(
                tokens.ends[token_slice], span["start"], "right"
            )
            tags[token_slice][
                first_token : np.searchsorted(tokens.starts[token_slice], span["end"])
            ] = True
    return tags


def _fit_tagger(sample: pa.Table) -> ToxicityModel:
    tokens = TokenizedTexts(sample["text"].to_pylist())
    features = tokens.features(FEATURE_BITS)
    is_used = np.zeros(2**FEATURE_BITS, bool)
    is_used[features] = True
    feature_indices = (np.cumsum(is_used, dtype=np.int32) - 1)[features]
    tags = _spans_to_tags(tokens, sample["spans"].to_pylist())
    weights, *crf_params = crf.fit_linear_chain_crf(
        feature_indices, tags, tokens.is_first, _CHAIN_PENALTY, _ITERATIONS
    )
    slots = np.flatnonzero(is_used)
    return ToxicityModel(
        slots, weights[: len(slots)], *crf_params, _DEFAULT_SCORE_WEIGHTS
    )


def _fit_score_weights(
    examples_df: DataFrame, tagger: ToxicityModel, max_documents: int
) -> np.ndarray:
    """Fit a logistic regression of document labels on tagger features computed on the executors.

    Most of these documents are unseen by the tagger, so the fit reflects its false positive rate.
    """
    broadcast_tagger = examples_df.sparkSession.sparkContext.broadcast(tagger)

    def extract_features(texts: pa.Array) -> list:
        tokens = TokenizedTexts(texts.to_pylist())
        return [
            _compute_score_features(
                tokens, broadcast_tagger.value.marginals(tokens)
            ).tolist()
        ]

    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(1, examples_df.count())))
    sampled_df = examples_df.withColumn("lot", hash_bucket).filter(
        hash_bucket < max_documents
    )
    features_df = derive_columns(
        sampled_df,
        ["lot", "toxic"],
        [F.col("text")],
        extract_features,
        "evidence array<double>",
    )
    sample = features_df.orderBy("lot").limit(max_documents).toArrow()
    features = np.array(sample["evidence"].to_pylist()).reshape(
        -1, len(_DEFAULT_SCORE_WEIGHTS)
    )
    is_toxic = sample["toxic"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (np.logaddexp(0, logits) - is_toxic * logits).sum()
        gradient = (_sigmoid(logits) - is_toxic) @ features
        deviation = weights - _DEFAULT_SCORE_WEIGHTS
        return (
            loss + _SCORE_PENALTY * deviation @ deviation / 2,
            gradient + _SCORE_PENALTY * deviation,
        )

    return crf.minimize(objective, _DEFAULT_SCORE_WEIGHTS, 5 * _ITERATIONS)


def fit_toxicity(
    examples_df: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_chars: int = SAMPLE_CHARS,
    max_score_documents: int = SCORE_DOCUMENTS,
) -> ToxicityModel:
    """Train a model on a materialized table of ``text``, a boolean ``toxic`` and toxic ``spans``.

    Tokens in the spans are the positive labels for the tagger, which trains on at most
    ``max_documents`` and ``max_chars`` per class. A logistic regression on at most
    ``max_score_documents`` then maps its marginals to the probability of ``toxic``. Unlabelled
    rows are ignored, and without toxic examples the model flags nothing.
    """
    examples_df = examples_df.select(null_to_empty().alias("text"), "toxic", "spans")
    examples_df = examples_df.filter("toxic IS NOT NULL")
    class_dfs = (examples_df.filter(F.col("toxic") == label) for label in (False, True))
    samples = (
        _sample_examples(class_df, max_documents, max_chars) for class_df in class_dfs
    )
    tagger = _fit_tagger(pa.concat_tables(samples))
    return replace(
        tagger,
        score_weights=_fit_score_weights(examples_df, tagger, max_score_documents),
    )


def score_toxicity(
    documents_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``score``, ``predicted`` and toxic ``spans``.

    The score, from 0 to 1, depends only on the row's full text; ``predicted`` is 1 at or above the
    threshold. Span offsets are in code points, end exclusive. A null or empty text gets no spans
    and the baseline score. Requires no shuffle, and duplicate rows are allowed.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        scores, spans = broadcast_model.value.tag(texts.to_pylist())
        return [scores, (scores >= threshold).astype(np.int32), spans]

    schema = f"score double, predicted int, spans {SPANS_TYPE}"
    return derive_columns(documents_df, keep, [null_to_empty()], score_batch, schema)


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    nested_df = documents_df.select(F.struct("*").alias("row"), "text")
    scored_df = score_toxicity(nested_df, model, threshold, keep=["row"])
    return scored_df.filter("predicted = 0").select("row.*")
