"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the corpus table directory. All but the last return the ``documents`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.line_dedup import remove_boilerplate
from chainlake.llm.minhash import drop_near_duplicates
from chainlake.llm.queries import build_packing_plan, train_toxicity_model
from chainlake.llm.secret_scan import SecretLedger, redact_findings
from chainlake.llm.tables import COLUMNS, read_corpus_table
from chainlake.llm.toxicity import drop_toxic
from chainlake.storage.scratch import RollingScratch


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS["documents"])


def _update_char_counts(df: DataFrame, is_changed: Column) -> DataFrame:
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return _select_document_columns(df.withColumn("n_chars", n_chars))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    Null text is treated as empty.
    """
    return drop_toxic(
        _select_document_columns(docs), train_toxicity_model(spark, sf_dir)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many sources, and drop documents left blank as a result.

    Documents whose text was already null or empty pass through.
    """
    cleaned = remove_boilerplate(_select_document_columns(docs))
    is_changed = F.col("n_removed") > 0
    return _update_char_counts(
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S")), is_changed
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest ID per cluster.

    Documents with no words or a null ID are not clustered and pass through.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No documents are dropped; clean ones are unchanged."""
    scanned = SecretLedger.temporary(spark).scan(_select_document_columns(docs))
    masked = scanned.withColumn(
        "text", redact_findings(F.col("text"), F.col("findings"))
    )
    return _update_char_counts(masked, F.size("findings") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_per_group),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = RollingScratch()
    for _, stage in STAGES:
        docs = scratch.hold(stage(spark, docs, sf_dir))
    return docs
