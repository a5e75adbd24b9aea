"""Detect licences by sentence matching.

Sentences with legal keywords are normalised and mapped to known sentence ids, and the sequence of
ids is matched against ordered rules, as in German, Manabe and Inoue, "A Sentence-Matching Method
for Automatic License Identification of Source Code Files" (2010). The scan is a single projection
of built-in functions, so it needs no shuffle and is unaffected by key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.license_rules import (
    CATEGORIES,
    LEGAL_WORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

_LEGAL_WORDS_PATTERN = f"(?i){'|'.join(LEGAL_WORDS)}"

# Licence texts are hard-wrapped, so a single line break ends a sentence only before a notice.
_SENTENCE_END = "|".join(
    (
        r"[.!?](?<!\b[vV]\.)\s",
        r":(?<=conditions:|met:)",
        r"\n[ \t\r#*/;-]*+(?=\n|Copyright|Licen[cs]ed|Licen[cs]e:|Released|SPDX|All [Rr]ights)",
    )
)


def normalised(sentence: Column) -> Column:
    """Lowercase a sentence and collapse whitespace, comment markers and punctuation to spaces."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return F.replace(F.trim(words), F.lit("licenc"), F.lit("licens"))


def sentence_ids(
    text: Column, patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS
) -> Column:
    """Return the id of each legal sentence in order, using ``unknown`` if no pattern matches."""

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(rf"\b(?:{regex})\b"), name)
            for name, regex in patterns
        )
        return F.coalesce(*matches, F.lit(UNKNOWN))

    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END),
        lambda sentence: sentence.rlike(_LEGAL_WORDS_PATTERN),
    )
    ids = F.transform(F.transform(legal_sentences, normalised), classify_sentence)
    return F.when(text.rlike(_LEGAL_WORDS_PATTERN), ids).otherwise(
        F.array().cast("array<string>")
    )


def _build_rule_pattern(rule: LicenseRule) -> str:
    parts = (
        f"(?:<{name.removesuffix('?')}>)?" if name.endswith("?") else f"<{name}>"
        for name in rule.sentences.split()
    )
    return "".join(parts)


def match_licenses(ids: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the distinct licences found in a sequence of sentence ids, in order of appearance."""
    deduped_ids = F.filter(
        ids, lambda name, index: ~name.eqNullSafe(F.get(ids, index - 1))
    )
    sequence = F.concat(F.lit("<"), F.array_join(deduped_ids, "><"), F.lit(">"))
    preamble = f"(?:<(?:{'|'.join(PREAMBLE)})>){{0,16}}"
    for rule in rules:
        sequence = F.regexp_replace(
            sequence, preamble + _build_rule_pattern(rule), f"[{rule.name}]"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]"), 1))


def scan_licenses(
    documents: DataFrame,
    patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return each row's ``doc_id`` with its ``licenses``, ``category`` and ``sentence_ids``.

    The category is the most restrictive among the matched licences. If none match, it is
    ``unknown`` when the text has legal keywords and merits review, and ``none`` otherwise,
    including for null and empty texts. Rows are classified independently, so ids may be null or
    duplicated. Other columns are dropped.
    """
    ranks = {rule.name: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    max_rank = F.array_max(F.transform("licenses", lambda name: rank_map[name]))
    fallback = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return (
        documents.select(
            "doc_id", sentence_ids(F.col("text"), patterns).alias("sentence_ids")
        )
        .withColumn("licenses", match_licenses(F.col("sentence_ids"), rules))
        .withColumn(
            "category", F.coalesce(F.get(F.lit(list(CATEGORIES)), max_rank), fallback)
        )
        .select("doc_id", "licenses", "category", "sentence_ids")
    )
