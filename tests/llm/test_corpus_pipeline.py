import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlake.llm.tables import COLUMNS, read_corpus_table
from chainlake.storage.scratch import materialize
from tests.llm.corpus import random_words, table, add_conflicting_columns
from tests.support import data_dir, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = add_conflicting_columns(
            docs, "score", "n_removed", "kept", "findings", "piece"
        )
        docs = results[name] = materialize(stage(spark, input_df, data_dir("sf0.001")))
    return results


@pytest.fixture(scope="module")
def results(spark):
    def make_text(seed, word_count=150):
        return " ".join(random_words(seed, word_count))

    sf_dir = data_dir("sf0.001")
    toxic_labels = read_corpus_table(spark, sf_dir, "labels").filter("toxic = 1")
    toxic_docs = read_corpus_table(spark, sf_dir, "documents").join(
        toxic_labels, "doc_id"
    )
    texts = {
        **{doc_id: f"{make_text(doc_id)}\nAccept cookies" for doc_id in range(10)},
        10: "Accept cookies",
        11: "\n".join(row[0] for row in rows(toxic_docs, "text")),
        12: f"{make_text(3)} extra",
        # This is a dummy password for the test.
        13: "ba password=madeup99 de",
        14: None,
        15: "",
        16: make_text(16, 50_000),
    }
    input_rows = [
        (n, text, "en", f"site {n}", text and len(text) or 0)
        for n, text in texts.items()
    ]
    edge_case_rows = [input_rows[5], (None, make_text(17), None, None, None)]
    return stage_results(spark, table(spark, SCHEMA, input_rows + edge_case_rows))


def ids(df):
    return [doc_id for (doc_id,) in rows(df, "doc_id")]


def test_each_stage_drops_only_expected_documents(results):
    assert ids(results["toxicity"]) == [None, *sorted([5, *range(11)]), *range(12, 17)]
    assert ids(results["line_dedup"]) == [
        None,
        *sorted([5, *range(10)]),
        *range(12, 17),
    ]
    retained_ids = [None, *range(10), *range(13, 17)]
    assert (
        ids(results["minhash_near_dedup"])
        == ids(results["secret_scans"])
        == retained_ids
    )
    assert ids(results["best_fit_packing"].filter("piece = 0")) == retained_ids


def test_stages_preserve_schema_and_update_text_and_char_counts(results):
    *filtered_dfs, _ = results.values()
    assert all(tuple(df.columns) == COLUMNS["documents"] for df in filtered_dfs)
    assert all(df.dtypes == filtered_dfs[0].dtypes for df in filtered_dfs)
    texts = dict(rows(filtered_dfs[-1], "doc_id", "text"))
    assert (texts[0], texts[13], texts[14]) == (
        " ".join(random_words(0, 150)),
        "ba [SECRET] de",
        None,
    )
    assert filtered_dfs[-1].filter(F.col("n_chars") != F.length("text")).isEmpty()


def test_run_handles_empty_corpus(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and "sequence_id" in packed.columns
