import random
from itertools import combinations

import pyarrow.parquet as pq

from chainlake.llm import queries
from chainlake.llm.components import find_component_roots
from chainlake.llm.joins import TILE_KEYS, assign_to_tiles
from chainlake.llm.minhash import drop_near_duplicates, near_duplicate_groups
from chainlake.llm.shingles import MinHash
from chainlake.storage.scratch import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    find_connected_components,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, rows


def brute_force_near_dedup(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_shared
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(words, n_edits, rng):
    replacements = {
        rng.randrange(len(words)): f"new{rng.random()}" for _ in range(n_edits)
    }
    return [replacements.get(index, word) for index, word in enumerate(words)]


def test_groups_match_brute_force_across_many_tiles(spark):
    """Variants of one template fill the LSH buckets, but each only matches its own edited copy."""
    rng = random.Random(1)
    template = random_words(1, 200)
    unique_words = [f"w{n}" for n in range(11)]
    variants = [apply_random_edits(template, 8, rng) for _ in range(60)]
    chain = [random_words(2, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    long_doc = random_words(3, 60_000)
    word_lists = [
        *variants,
        *(apply_random_edits(words, rng.randrange(8, 14), rng) for words in variants),
        *chain,
        *(apply_random_edits(random_words(4, 80), 1, rng) for _ in range(40)),
        *(long_doc, apply_random_edits(long_doc, 50, rng)),
        *(unique_words, unique_words[:9], unique_words[3:]),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "X",
        "É",
        "é",
        "a\tB",
        "A  b",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    df = add_conflicting_columns(
        documents(spark, texts), "signature", "component_id", "kept", "root"
    )
    groups_df = near_duplicate_groups(df, MinHash(shingle_words=2), block_documents=8)
    assert rows(groups_df) == brute_force_near_dedup(texts, 2)


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.001")
    texts = (
        pq.read_table(f"{input_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert rows(
        queries.near_duplicate_documents(spark, input_dir)
    ) == brute_force_near_dedup(texts, 2)


def test_keeps_one_document_per_duplicate_group(spark):
    text = " ".join(random_words(1, 100))
    input_rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, f"{text} too"),
        (4, None),
        (5, None),
        (6, "b"),
    ]
    df = add_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows), "kept", "rows"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (2,), (4,), (5,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        *((rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)),
        (2000, 2000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(
        table(spark, "a long, b long", [*edges, *edges[:9], (None, 5)])
    )
    assert rows(roots_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiles_cover_each_pair_with_an_open_member_exactly_once(spark):
    members = [(7, member_id, member_id < 12, 0.25) for member_id in range(30)]
    df = table(spark, "group int, id int, open boolean, load double", members)
    tiles = {}
    for *tile_key, block, member_id in rows(
        assign_to_tiles(df, "id", ScratchDir(spark)), *TILE_KEYS, "block", "id"
    ):
        tiles.setdefault(tuple(tile_key), []).append((member_id, block))
    candidate_pairs = [
        (a, b)
        for (_, row_block, column_block), tile_members in tiles.items()
        for (a, a_block), (b, b_block) in combinations(sorted(tile_members), 2)
        if row_block == column_block or a_block != b_block
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(30), 2) if a < 12
    ]
    assert max(map(len, tiles.values())) < 15
