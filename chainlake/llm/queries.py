"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over a full table."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.embedding_dedup import similar_vector_groups
from chainlake.llm.html_extraction import extract_main_text
from chainlake.llm.license_scan import scan_licenses
from chainlake.llm.line_dedup import remove_boilerplate
from chainlake.llm.minhash import near_duplicate_groups
from chainlake.llm.neighbours import nearest_neighbours
from chainlake.llm.packing import BestFit, tokenize_and_chunk, pack_pieces
from chainlake.llm.piece_codec import encode_texts
from chainlake.llm.secret_rules import BASE_RULES
from chainlake.llm.secret_scan import SecretLedger
from chainlake.llm.shingles import MinHash
from chainlake.llm.tables import read_corpus_table
from chainlake.llm.toxic_cues import fit_from_document_labels
from chainlake.llm.toxicity import ToxicityModel, score_toxicity
from chainlake.llm.vocabularies import get_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL used to validate a query's result."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Return whether a document is in the 25% split whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_from_document_labels(_read_documents(spark, data_dir), labels)


def build_packing_plan(documents: DataFrame, packer: BestFit = BestFit()) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum in place of its ids."""
    pieces = tokenize_and_chunk(
        documents, get_tokenizer_path(WORD_TOKENIZER), packer.longest_piece
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packer
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that appear in ten or more sources."""
    cleaned_df = remove_boilerplate(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_removed")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    texts = _read_documents(spark, data_dir).select("doc_id", "text")
    scanned_df = SecretLedger.temporary(spark).scan(texts)
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and bytes spanned."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    return encode_texts(
        _read_documents(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("ends", -1) - F.element_at("starts", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(_read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans, and whether it was held out."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2,048 tokens."""
    return build_packing_plan(_read_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams, and pick one to keep per group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by cosine similarity >= 0.9, and pick one to keep per group."""
    return similar_vector_groups(read_corpus_table(spark, data_dir, "embeddings"))
