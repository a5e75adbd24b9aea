"""Archive raw logs unchanged, with a manifest to verify that each copy is complete."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.plans.lake import Lake
from chainlake.storage.daily import DailyTable, collect_distinct_dates
from chainlake.storage.scratch import ScratchDir


class VerificationError(RuntimeError):
    """Raised when a copy does not contain the same rows as its source."""


def build_manifest(lines: DataFrame) -> DataFrame:
    """Compute each date's line count, size including newlines, and order-independent CRC-32 sum."""
    return lines.groupBy("file_date").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("byte_count"),
        # Above roughly four billion lines per day, the sum exceeds 63 bits and wraps around.
        F.expr(f"bigint(sum(CAST(crc32(line) AS decimal(10, 0))) % {2**63})").alias(
            "checksum"
        ),
    )


def materialize_manifest(lines: DataFrame) -> DataFrame:
    """Evaluate :func:`build_manifest` eagerly. The result has one row per date."""
    return lines.sparkSession.createDataFrame(build_manifest(lines).toArrow())


def verify_copy(source: DataFrame, target: DataFrame, day_column: str) -> None:
    """Raise :class:`VerificationError` if two summaries with one row per date differ."""
    mismatched_rows = set(source.collect()) ^ set(
        target.select(source.columns).collect()
    )
    days = sorted({row[day_column] for row in mismatched_rows})
    if days:
        raise VerificationError(
            f"the copy differs from its source on {', '.join(map(str, days))}"
        )


def archive_days(
    lake: Lake,
    days: Sequence[date],
    source: DailyTable | None = None,
    expected: DataFrame | None = None,
) -> None:
    """Archive and verify the logs for ``days``. ``source`` defaults to the lake's raw logs.

    The manifest is computed from the archived copy and written only if it matches ``expected``,
    the manifest of the rows that produced the log. Dates missing from ``expected`` are verified
    against the source log itself. Dates with no source log keep their existing archive.
    """
    source = source or lake.raw_logs
    days = sorted(set(days) & set(source.days()))
    lake.archive.replace(source.read(days), days)
    expected_days = [] if expected is None else collect_distinct_dates(expected)
    source_manifest = build_manifest(
        source.read(sorted(set(days) - set(expected_days)))
    )
    if expected_days:
        source_manifest = source_manifest.unionByName(
            expected.filter(F.col("file_date").isin(days))
        )
    archive_manifest = materialize_manifest(lake.archive.read(days))
    verify_copy(source_manifest, archive_manifest, "file_date")
    lake.manifests.replace(archive_manifest, days)


def archive_lines(lake: Lake, lines: DataFrame) -> None:
    """Stage ``(file_date, line)`` rows as log files and move them into the archive.

    The staging directory is private to this job. It is deleted once the archive is verified, and
    kept for inspection on failure.
    """
    staging_dir = ScratchDir(lake.spark)
    staged_logs = Lake(lake.spark, staging_dir.path).raw_logs
    staged_logs.replace(lines)
    archive_days(lake, staged_logs.days(), staged_logs, materialize_manifest(lines))
    staging_dir.release()


def restore_days(lake: Lake, days: Sequence[date]) -> None:
    """Verify archived logs against their manifests, then restore them as the raw logs."""
    missing_days = sorted(set(days) - set(lake.manifests.days()))
    if missing_days:
        raise VerificationError(
            f"there is no manifest for {', '.join(map(str, missing_days))}"
        )
    lines = lake.archive.read(days)
    verify_copy(lake.manifests.read(days), build_manifest(lines), "file_date")
    lake.raw_logs.replace(lines, days)
