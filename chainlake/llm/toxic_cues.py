"""Weak supervision: derive token labels from document-level toxicity labels.

The tagger trains on token labels, but usually only document labels are available. A cue is a word
or stem that is far more frequent in toxic documents than in clean ones, counted over all labelled
documents. Its occurrences in toxic documents become the positive token labels.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.joins import small_side
from chainlake.llm.tasks import derive_columns, map_arrow_batches, null_to_empty
from chainlake.llm.toxicity import (
    SPANS_TYPE,
    ToxicityModel,
    fit_toxicity,
    tags_to_spans,
)
from chainlake.llm.word_features import TokenizedTexts, mix_hash
from chainlake.storage.scratch import ScratchDir

# Hypothesised ratio of a cue's frequency in toxic text to its frequency in clean text.
LIFT = 200

# A cue must occur in at least MIN_DOCUMENTS toxic documents. Training uses the top MAX_CUES.
MIN_DOCUMENTS = 3
MAX_CUES = 1_000_000

# Number of hash buckets for the context words on each side of a cue.
_CONTEXTS = 256


def _count_terms(texts: pa.Array, verdicts: pa.Array) -> list:
    """Count clean occurrences, toxic occurrences and toxic documents for each word and stem."""
    tokens = TokenizedTexts(texts.to_pylist())
    token_indices, hashes = tokens.cues()
    codes, terms = pd.factorize(hashes)
    is_toxic = verdicts.to_numpy(zero_copy_only=False)[tokens.text[token_indices]]
    toxic_doc_codes = np.unique(
        (tokens.text[token_indices] * len(terms) + codes)[is_toxic]
    ) % len(terms)
    code_groups = (codes[~is_toxic], codes[is_toxic], toxic_doc_codes)
    return [terms, *(np.bincount(group, minlength=len(terms)) for group in code_groups)]


def _find_cue_occurrences(
    tokens: TokenizedTexts, cues: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and hash of every occurrence of ``cues``."""
    token_indices, hashes = tokens.cues()
    is_cue = cues.get_indexer(hashes) >= 0
    return token_indices[is_cue], hashes[is_cue]


def _broadcast_top_cues(cues_df: DataFrame) -> Broadcast[pd.Index]:
    top_cues = (
        cues_df.orderBy(F.desc("evidence"), "cue")
        .limit(MAX_CUES)
        .select("cue")
        .toArrow()
    )
    return cues_df.sparkSession.sparkContext.broadcast(
        pd.Index(top_cues["cue"].to_numpy())
    )


def _count_independent_contexts(
    toxic_df: DataFrame, broadcast_cues: Broadcast[pd.Index]
) -> DataFrame:
    """Count the independent ``contexts`` of each ``cue``.

    Only the most frequent (before, after) pair and pairs that differ from it on both sides are
    counted, since an edit in a near duplicate rarely changes both neighbours.
    """

    def extract_contexts(texts: pa.Array) -> list:
        tokens = TokenizedTexts(texts.to_pylist())
        token_indices, cues = _find_cue_occurrences(tokens, broadcast_cues.value)
        context_hashes = (
            mix_hash(hashes[token_indices], 0) >> 32
            for hashes in (tokens.before, tokens.after)
        )
        return [
            cues,
            *((hashes % _CONTEXTS).astype(np.int32) for hashes in context_hashes),
        ]

    top_context = F.max(F.struct("count", "before", "after")).over(
        Window.partitionBy("cue")
    )
    context_count = F.least(
        F.size(F.collect_set("before")), F.size(F.collect_set("after"))
    )
    return (
        map_arrow_batches(
            toxic_df.select("text"), extract_contexts, "cue long, before int, after int"
        )
        .groupBy("cue", "before", "after")
        .count()
        .withColumn("usual", top_context)
        .where("(before = usual.before) = (after = usual.after)")
        .groupBy("cue")
        .agg(context_count.alias("contexts"))
    )


def find_cues(labelled_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find each ``cue`` hash and its ``evidence`` in materialized rows of ``text`` and ``toxic``.

    Evidence is the log-likelihood ratio of ``LIFT`` against equal frequency, and must exceed a
    threshold corrected for the number of terms tested. It is scaled by the share of independent
    contexts, so harmless words in a heavily duplicated toxic document count about once.
    """
    count_cols = ("clean", "toxic", "documents")
    schema = "cue long, clean long, toxic long, documents long"
    partial_counts_df = map_arrow_batches(
        labelled_df.select("text", "toxic"), _count_terms, schema
    )
    counts_df = scratch.hold(
        partial_counts_df.groupBy("cue").agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    num_terms, clean_total, toxic_total = counts_df.agg(
        F.count("*"), F.sum("clean"), F.sum("toxic")
    ).first()
    log_normalizer = (
        math.log((clean_total + LIFT * toxic_total) / (clean_total + toxic_total))
        if num_terms
        else 0
    )
    evidence = (
        F.col("toxic") * (math.log(LIFT) - log_normalizer)
        - F.col("clean") * log_normalizer
    )
    is_significant = (F.col("evidence") > math.log(num_terms + 1)) & (
        F.col("documents") >= MIN_DOCUMENTS
    )
    candidates_df = counts_df.withColumn("evidence", evidence).where(is_significant)
    with_contexts_df = candidates_df.join(
        _count_independent_contexts(
            labelled_df.where("toxic"), _broadcast_top_cues(candidates_df)
        ),
        "cue",
    )
    return with_contexts_df.withColumn(
        "evidence", F.expr("evidence * contexts / toxic")
    ).where(is_significant)


def add_cue_spans(
    labelled_df: DataFrame, cues_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add ``spans`` to rows of ``text`` and ``toxic``, marking the cue words in toxic rows."""
    broadcast_cues = _broadcast_top_cues(cues_df)

    def find_spans(texts: pa.Array) -> list:
        tokens = TokenizedTexts(texts.to_pylist())
        is_cue = np.zeros(len(tokens.text), bool)
        is_cue[_find_cue_occurrences(tokens, broadcast_cues.value)[0]] = True
        return [tags_to_spans(tokens, is_cue)]

    toxic_df = labelled_df.where("toxic")
    tagged_df = derive_columns(
        toxic_df, ["text", "toxic"], [F.col("text")], find_spans, f"spans {SPANS_TYPE}"
    )
    return scratch.hold(tagged_df).unionByName(
        labelled_df.where("NOT toxic"), allowMissingColumns=True
    )


def fit_from_document_labels(
    documents_df: DataFrame, labels_df: DataFrame
) -> ToxicityModel:
    """Train a model from document labels with columns ``doc_id`` and ``toxic`` (0 or 1).

    Null labels and ids are ignored, as are unlabelled documents. A document with multiple labels
    is toxic if any of them is.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts_df = documents_df.select("doc_id", null_to_empty().alias("text"))
    with ScratchDir(documents_df.sparkSession) as scratch:
        doc_labels_df = small_side(scratch.hold(doc_labels_df.dropna()))
        labelled_df = scratch.hold(
            texts_df.join(doc_labels_df, "doc_id").select("text", "toxic")
        )
        return fit_toxicity(
            add_cue_spans(labelled_df, find_cues(labelled_df, scratch), scratch)
        )
