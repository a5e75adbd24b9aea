import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainlake.llm import queries
from chainlake.llm.embedding_dedup import PivotIndex, similar_vector_groups
from chainlake.llm.neighbours import (
    RELAXATION,
    build_index,
    nearest_neighbours,
    recall,
    search_index,
)
from chainlake.llm.vantage_tree import TreeSearch, VantageTree
from chainlake.llm.vectors import (
    as_matrix,
    dequantize_vectors,
    quantize_vectors,
    normalize_rows,
)
from chainlake.storage.scratch import materialize
from tests.llm.corpus import (
    get_physical_plan,
    find_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, rows

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0, -0.0],
    [1, None],
    [1, math.nan],
    [math.inf, 1],
    [1, -math.inf],
]


def create_embeddings_df(spark, matrix):
    return table(spark, SCHEMA, enumerate(matrix.tolist()))


def round_to_float32(matrix):
    return matrix.astype(np.float32).astype(np.float64)


def find_exact_neighbours(matrix, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def test_relaxation_one_is_exact_across_shards_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = round_to_float32(rng.normal(size=(900, 5)) * rng.lognormal(0, 1, (900, 1)))
    matrix[::3] = 8 * matrix[0]
    df = add_conflicting_columns(
        create_embeddings_df(spark, matrix), "width", "shard", "score", "rank"
    )
    index = materialize(build_index(df, shard_vectors=300, leaf_vectors=8))
    neighbours_df = search_index(
        index, df.filter("vec_id % 10 = 0"), 7, relaxation=1, block_vectors=50
    )
    assert index.count() == 3
    assert rows(neighbours_df) == find_exact_neighbours(matrix, range(0, 900, 10), 7)
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "NestedLoop" not in get_physical_plan(neighbours_df)


def test_shard_count_grows_sublinearly_and_large_blocks_stay_exact(spark):
    matrix = round_to_float32(np.random.default_rng(7).normal(size=(2_560, 3)))
    df = create_embeddings_df(spark, matrix)
    indexes = [materialize(build_index(df, shard_vectors=size)) for size in (40, 10)]
    assert [index.count() for index in indexes] == [16, 32]
    neighbours_df = search_index(indexes[0], df, k=2, relaxation=1)
    assert rows(neighbours_df) == find_exact_neighbours(matrix, range(len(matrix)), 2)


def test_tree_serializes_as_float32_only_when_lossless():
    float64_matrix = np.random.default_rng(8).normal(size=(500, 64))
    sizes = []
    for matrix in (
        round_to_float32(float64_matrix),
        float64_matrix,
        1e60 * float64_matrix,
    ):
        serialized = VantageTree.build(np.arange(500), matrix, 64).to_bytes()
        restored = VantageTree.from_bytes(serialized).vectors
        assert restored.dtype == np.float64 and (restored == matrix).all()
        sizes.append(len(serialized))
    assert sizes[0] < 0.6 * sizes[1]


def test_higher_relaxation_reduces_comparisons():
    matrix = normalize_rows(np.random.default_rng(2).normal(size=(4_000, 4)))
    ids = np.arange(4_000)
    tree = VantageTree.build(ids, matrix, 16)
    exact, moderate, aggressive = (
        TreeSearch(tree, ids[:200], matrix[:200], 10, r) for r in (1, 1.5, 8)
    )
    assert (
        aggressive.comparisons
        < moderate.comparisons
        < exact.comparisons
        < 200 * 4_000 / 10
    )
    assert list(exact.ids.ravel()) == [
        row[2] for row in find_exact_neighbours(matrix, range(200), 10)
    ]
    assert (
        np.mean([np.isin(a, b).mean() for a, b in zip(exact.ids, moderate.ids)]) >= 0.9
    )


@pytest.mark.parametrize("width", [3, 64])
def test_approximate_search_maintains_recall_with_large_norm_outlier(width):
    matrix = np.random.default_rng(5).normal(size=(2_000, width))
    ids = np.arange(2_000)
    matrix[7] *= 1_000
    search = TreeSearch(
        VantageTree.build(ids, matrix, 64), ids[:50], matrix[:50], 10, RELAXATION
    )
    exact = find_exact_neighbours(matrix, range(50), 10)
    assert (
        np.mean([vec_id in search.ids[query_id] for query_id, _, vec_id, _ in exact])
        >= 0.97
    )


def test_search_handles_edge_case_rows(spark):
    valid_vectors = [
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [2, 1]),
        (3, [-3, 0]),
        (4, [1, 1, 1]),
        (None, [9, 9]),
    ]
    df = table(spark, SCHEMA, [*valid_vectors, *enumerate(INVALID_VECTORS, 10)])
    assert rows(nearest_neighbours(df, df)) == [
        (1, 1, 2, 2),
        (1, 2, 3, -3),
        (2, 1, 1, 2),
        (2, 2, 3, -6),
        (3, 1, 1, -3),
        (3, 2, 2, -6),
    ]
    assert rows(nearest_neighbours(table(spark, SCHEMA, []), df)) == []


def test_query_recall_against_brute_force(spark):
    input_dir = data_dir("sf0.1")
    matrix = as_matrix(
        pq.read_table(f"{input_dir}/embeddings.parquet").sort_by("vec_id")["embedding"]
    )
    exact = find_exact_neighbours(matrix, range(0, len(matrix), 20), 20)
    exact = table(spark, "query_id long, rank int, vec_id long", exact)
    assert recall(queries.embedding_neighbours(spark, input_dir), exact) >= 0.99


def make_vectors_at_cosine(centres, cosine, rng):
    noise = rng.normal(size=centres.shape)
    orthogonal = normalize_rows(
        noise - (noise * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosine * centres + math.sqrt(1 - cosine**2) * orthogonal


def find_exact_groups(matrix):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    roots = find_connected_components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_groups_match_brute_force_for_clusters_chains_and_duplicates(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(300, 32)))
    chain = [base_vectors[1:2]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 200, axis=0), 0.95, rng
    )
    below_threshold = make_vectors_at_cosine(base_vectors[9:60], 0.899, rng)
    parts = [
        base_vectors,
        *chain,
        cluster,
        cluster[:20],
        5 * base_vectors[2:9],
        below_threshold,
    ]
    matrix = round_to_float32(rng.permutation(np.concatenate(parts)))
    df = add_conflicting_columns(
        create_embeddings_df(spark, matrix), "n_links", "pivots", "root", "kept"
    )
    assert rows(
        similar_vector_groups(df, PivotIndex(block_vectors=64))
    ) == find_exact_groups(matrix)


def test_high_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(1_500, 64)))
    matrix = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors, 0.901, rng)]
    )
    link_counts = rows(
        similar_vector_groups(create_embeddings_df(spark, matrix)), "n_links"
    )
    assert max(link_counts) == (1,) and np.mean(link_counts) >= 0.99


def get_screened_ids(unit_vectors):
    """Return the IDs that pass the quantized prefilter in a tile where all pairs are candidates."""
    codes, errors = quantize_vectors(unit_vectors)
    constant_values = {
        "pivots": [0, 1],
        "pivot": 0,
        "block": 0,
        "row_block": 0,
        "column_block": 0,
    }
    columns = {
        name: [value] * len(unit_vectors) for name, value in constant_values.items()
    }
    columns |= {
        "vec_id": range(len(unit_vectors)),
        "code": codes,
        "code_error": errors.astype(np.float32),
    }
    return PivotIndex().screen(pa.table(columns))["vec_id"].to_pylist()


@pytest.mark.parametrize("width", [2, 7, 64, 769])
def test_quantized_prefilter_has_no_false_negatives_at_threshold(width):
    rng = np.random.default_rng(width)
    base_vectors = normalize_rows(rng.standard_t(1.5, size=(200, width)))
    codes, errors = quantize_vectors(base_vectors)
    assert len(codes[0]) == math.ceil(width / 2)
    assert np.linalg.norm(
        dequantize_vectors(codes)[:, :width] - base_vectors, axis=1
    ) == pytest.approx(errors)
    for pair in zip(base_vectors, make_vectors_at_cosine(base_vectors, 0.9, rng)):
        assert get_screened_ids(np.array(pair)) == [0, 1]


def test_quantized_prefilter_keeps_only_vectors_with_a_close_match():
    rng = np.random.default_rng(6)
    base_vectors = normalize_rows(rng.normal(size=(500, 64)))
    unit_vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors[:2], 0.9, rng)]
    )
    assert get_screened_ids(unit_vectors) == [0, 1, 500, 501]


@pytest.mark.parametrize("is_empty", [False, True])
def test_grouping_handles_edge_case_rows(spark, is_empty):
    valid_vectors = [
        (None, [1, 0]),
        (1, [1, 0]),
        *[(2, [3e38, 1])] * 2,
        (3, [1, 0, 0]),
        (4, [0, 1]),
    ]
    input_rows = (
        [] if is_empty else [*valid_vectors, *enumerate(INVALID_VECTORS * 2, 10)]
    )
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in input_rows[4:]]
    assert (
        rows(similar_vector_groups(table(spark, SCHEMA, input_rows)))
        == expected[: len(input_rows)]
    )
