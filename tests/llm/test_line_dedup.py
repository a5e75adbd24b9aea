import duckdb
import pytest

from chainlake.llm import queries
from chainlake.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import assert_tables_equal, data_dir, rows

SCHEMA = "doc_id long, source string, text string"


def test_removes_lines_by_distinct_site_count_and_preserves_edge_case_rows(spark):
    long_text = "\n".join(f"own {n}\nShare this" for n in range(20_000))
    input_rows = [
        (1, "a", "Share this\nfirst\n\nHouse style"),
        (2, "b", "second\n  Share this\t\r\n\nTwo sites"),
        (3, "c", "Share this"),
        (4, "a", "House style\nHouse style\n\nTwo sites"),
        (4, "a", "House style\nHouse style\n\nTwo sites"),
        (5, None, "Two sites\n\nShare this"),
        (6, "c", None),
        (7, "c", ""),
        (8, "c", long_text),
        (None, "c", "share this\n\nShare this\n"),
    ]
    df = add_conflicting_columns(
        table(spark, SCHEMA, input_rows), "removed", "site", "N_LINES", "n_removed"
    )
    cleaned_df = remove_boilerplate(df, min_sites=3)
    assert rows(cleaned_df, "doc_id", "text", "n_lines", "n_removed", "removed") == [
        (*row, "extra")
        for row in [
            (None, "share this\n\n", 4, 1),
            (1, "first\n\nHouse style", 4, 1),
            (2, "second\n\nTwo sites", 4, 1),
            (3, "", 1, 1),
            (4, input_rows[3][2], 4, 0),
            (4, input_rows[3][2], 4, 0),
            (5, "Two sites\n", 3, 1),
            (6, None, 0, 0),
            (7, "", 1, 0),
            (8, long_text.replace("\nShare this", ""), 40_000, 20_000),
        ]
    ]


def test_exact_counts_replace_sketch_estimates_near_threshold(spark):
    site_counts = [1, 20, 97, 98, 99, 100, 101, 102, 130, 900]
    input_rows = [
        (n, f"site {n_sites} {n}", f"line {n_sites}")
        for n_sites in site_counts
        for n in range(n_sites)
    ]
    boilerplate_df = find_boilerplate_lines(
        extract_line_occurrences(table(spark, SCHEMA, input_rows)),
        min_sites=100,
        bits=6,
    )
    *exact_counts, (estimate, is_exact) = rows(boilerplate_df, "n_sites", "is_exact")
    assert exact_counts == [(100, True), (101, True), (102, True), (130, True)]
    assert estimate == pytest.approx(900, rel=0.4) and not is_exact


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_boilerplate(table(spark, SCHEMA, []))) == []


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        queries.reference_sql("boilerplate_free_documents")
    ).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_tables_equal(
        queries.boilerplate_free_documents(spark, input_dir).toArrow(), expected
    )
