"""Incremental secret scanning across all document versions, deduplicated by content.

Each text is identified by its blob id, the SHA-256 of its content. A ledger records which rule
versions have scanned which blobs, along with their findings. A scan processes only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to all rows with that content,
regardless of path or revision. Only built-in Spark functions are used. Offsets are 0-based code
point positions, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.joins import update_from_lookup, small_side
from chainlake.llm.secret_rules import DEFAULT_RULES, SecretRule
from chainlake.llm.tasks import columns_except, null_to_empty
from chainlake.storage.batches import BatchTable
from chainlake.storage.scratch import ScratchDir, materialize

_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)
_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def compute_blob_id() -> Column:
    """Return the SHA-256 content hash of ``text``, treating null as the empty string."""
    return F.unhex(F.sha2(null_to_empty(), 256))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return a rule's matches in ``text``, each with its preceding ``gap``, or null if none."""

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        )

    def build_match_struct(match: Column, gap: Column) -> Column:
        group_text = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            (F.length(group_text) >= rule.min_chars).alias("passes"),
        )

    return _let(F.regexp_extract_all("text", F.lit(rule.pattern), 0), build_match_array)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run the rules flagged by ``is_due`` and return ``findings`` for each ``blob_id`` with any.

    Spark's regex functions return matched text but no offsets. A running sum of match and gap
    lengths recovers the offsets in linear time without shuffling any text.
    """
    matches_by_rule = (
        F.when(F.col("is_due")[i], _find_rule_matches(rule))
        for i, rule in enumerate(rules)
    )
    all_matches = F.flatten(F.array_compact(F.array(*matches_by_rule)))
    matches = blobs.select("blob_id", F.posexplode(all_matches)).select(
        "blob_id", "pos", "col.*"
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("pos")
    return (
        matches.distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .filter("passes")
        .withColumn("start", F.col("end") - F.col("length"))
        .groupBy("blob_id")
        .agg(F.collect_list(F.struct("rule_version", "start", "end")).alias("findings"))
    )


@dataclass(frozen=True)
class SecretLedger:
    """Persistent scan history stored in a directory. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    @classmethod
    def temporary(cls, spark: SparkSession) -> SecretLedger:
        """Create an empty ledger in the application's scratch space."""
        return cls(spark, ScratchDir(spark).path)

    @property
    def entries(self) -> BatchTable:
        """The ledger table: one batch per scan, one row per blob. Aborted scans leave no batch."""
        return BatchTable(self.spark, self.path, _LEDGER_SCHEMA)

    def scan(self, versions: DataFrame) -> DataFrame:
        """Add ``findings`` to every row of ``versions``, and record new scan results in the ledger.

        Each finding has a ``kind``, ``start`` and ``end``. Findings are sorted by start and then by
        rule order, and different kinds may overlap. Columns other than ``text``, such as a path or
        revision, are passed through and may contain nulls or duplicates. A null or empty text has
        no findings.
        """
        self._record_unseen(versions)
        findings = F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
        lookup_df = materialize(self._current_findings())
        return update_from_lookup(
            versions, compute_blob_id(), lookup_df, {"findings": findings}
        )

    def _record_unseen(self, versions: DataFrame) -> None:
        """Run each blob's pending rules on one representative row and record the results.

        Choosing that row by a hash of its other columns keeps a heavily duplicated blob from
        becoming a hot key, and lets a few unscanned blobs be selected from the full history without
        shuffling its text.
        """
        row_metadata = F.struct(*columns_except(versions, "text")).cast("string")
        blobs = versions.select(
            null_to_empty().alias("text"),
            F.xxhash64(row_metadata, null_to_empty()).alias("holder"),
        )
        scan_history_df = (
            self.entries.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        rule_versions = F.lit([rule.version for rule in self.rules])
        with ScratchDir(self.spark) as scratch:
            pending_df = scratch.hold(
                blobs.groupBy(compute_blob_id().alias("blob_id"))
                .agg(F.min("holder").alias("holder"))
                .join(scan_history_df, "blob_id", "left")
                .withColumn(
                    "due",
                    F.coalesce(F.array_except(rule_versions, "seen"), rule_versions),
                )
                .filter(F.size("due") > 0)
                .drop("seen")
            )
            if pending_df.isEmpty():
                return
            is_pending = F.transform(
                rule_versions, lambda version: F.array_contains("due", version)
            )
            representatives = small_side(
                pending_df.select("blob_id", "holder", is_pending.alias("is_due"))
            )
            texts = blobs.withColumn("blob_id", compute_blob_id()).join(
                representatives, ["blob_id", "holder"]
            )
            scanned_df = pending_df.join(
                _scan_blobs(texts, self.rules), "blob_id", "left"
            )
            batch_id = max(self.entries.batches(), default=-1) + 1
            self.entries.append(
                scanned_df.withColumnRenamed("due", "rule_versions"), batch_id
            )

    def _current_findings(self) -> DataFrame:
        """Return the sorted findings of the current rules, with the blob id as ``key``."""
        rank = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule_version")
        )
        kinds = F.lit([rule.kind for rule in self.rules])

        def resolve_kind(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["rank"])
            return F.struct(kind, finding["start"], finding["end"])

        sorted_findings = F.sort_array(F.collect_list(F.struct("start", "rank", "end")))
        return (
            self.entries.read()
            .select(F.col("blob_id").alias("key"), F.inline("findings"))
            .withColumn("rank", rank.cast("int"))
            .filter("rank > 0")
            .groupBy("key")
            .agg(
                F.transform(sorted_findings, resolve_kind)
                .cast(_FINDINGS_TYPE)
                .alias("findings")
            )
        )


def redact_findings(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of adjacent or overlapping findings in ``text`` with a single ``mask``.

    With starts and ends sorted independently, the unredacted text lies between each end and the
    next start, if that start is later. Segments are sliced from UTF-32 for constant-time offset
    lookup. Prepending a byte-order mark to each stops the decoder from stripping one in the text.
    """
    starts = F.concat(F.array(F.lit(0)), F.sort_array(findings["end"]))
    ends = F.concat(F.sort_array(findings["start"]), F.array(F.length(text)))
    segments = F.filter(
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("at"), (end - start).alias("size")),
        ),
        lambda segment, index: (segment["size"] > 0)
        | (index == 0)
        | (index == F.size(findings)),
    )

    def extract_segment(utf32: Column, segment: Column) -> Column:
        raw = F.substring(
            utf32,
            (segment["at"] * 4 + 1).cast("int"),
            (segment["size"] * 4).cast("int"),
        )
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), raw), "UTF-32")

    redacted = _let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.array_join(
            F.transform(segments, lambda segment: extract_segment(utf32, segment)), mask
        ),
    )
    return F.when(F.size(findings) > 0, redacted).otherwise(text)
