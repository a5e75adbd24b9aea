import math
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainlake.llm import queries
from chainlake.llm.packing import (
    BestFit,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from chainlake.llm.vocabularies import text_encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    add_conflicting_columns,
)
from tests.support import rows


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_by_words_equals_the_library(name):
    library = Tokenizer.from_file(get_tokenizer_path(name))
    encode = text_encoder(Path(get_tokenizer_path(name)).read_bytes())
    assert encode.__name__ == (
        "by_words" if name == queries.WORD_TOKENIZER else "whole"
    )
    parts = st.sampled_from([*EDGE_CASE_TEXTS[1:], " ", ".", ",!", "'s"]) | st.text(
        max_size=3
    )
    letters = st.text(st.characters(max_codepoint=0x460, categories=["L"]), max_size=5)

    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.lists(parts | letters).map("".join), min_size=1, max_size=4))
    def agrees(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        found = encode(pa.array(["sliced off", *texts])[1:]).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected

    agrees()


def reference_best_fit(lengths, fit):
    bins, places = [], []
    for length in lengths:
        need = np.array([length, 1, length**2])

        def cost(number):
            room = bins[number] / fit.capacity
            share = need / fit.capacity
            terms = (room - share) ** 2 if fit.score == "norm" else -room * share
            return np.dot(fit.weights, terms)

        fitting = [number for number, room in enumerate(bins) if (room >= need).all()]
        if not fitting:
            fitting.append(len(bins))
            bins.append(fit.capacity)
        places.append(min(fitting, key=cost))
        bins[places[-1]] -= need
    return places


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_placement_equals_the_plain_rule_under_all_three_limits(score):
    fit = BestFit(128, documents=4, attention=8192, weights=(1, 0.5, 2), score=score)
    lengths = np.random.default_rng(1).integers(1, fit.longest_piece + 1, 300)
    sequences, _ = fit.place(lengths)
    assert sequences.tolist() == reference_best_fit(lengths, fit)
    loads = [np.bincount(sequences, lengths**power).max() for power in (1, 0, 2)]
    assert (0.98 * fit.capacity <= loads).all() and (loads <= fit.capacity).all()


def test_a_piece_that_fits_nowhere_is_refused():
    with pytest.raises(ValueError, match="no sequence holds"):
        BestFit(100, attention=2500).place(np.array([51]))


def test_plan_covers_odd_documents_without_gaps(spark):
    library = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        " ".join(random_words(1, 30_000)),
    ]
    given_rows = [(None, "no id"), *enumerate(texts), (4, "x")]
    expected = []
    for doc_id, text in given_rows:
        ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part)))
    frame = add_conflicting_columns(
        table(spark, "doc_id long, text string", given_rows), "piece", "offset"
    )
    plan = rows(queries.build_packing_plan(frame))
    assert sorted((row[:5] for row in plan), key=repr) == sorted(expected, key=repr)
    filled = defaultdict(int)
    for *_, length, _, sequence, offset in sorted(plan, key=lambda row: row[-1]):
        assert offset == filled[sequence]
        filled[sequence] += length
    assert max(filled.values()) == 2048
    assert len(filled) == math.ceil(sum(filled.values()) / 2048)
    assert rows(queries.build_packing_plan(documents(spark, []))) == []


def test_shards_cost_about_a_sequence_each(spark):
    lengths = (
        np.random.default_rng(2)
        .lognormal(6, 0.8, 4_000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    pieces = table(spark, "doc_id long, length long", enumerate(lengths))
    pieces = pieces.selectExpr("*", "0 AS piece")
    packed = pack_pieces(
        add_conflicting_columns(pieces, "shard", "offset"), shard_pieces=1_000
    )
    sizes = [size for _, size in rows(packed.groupBy("sequence_id").sum("length"))]
    assert sum(sizes) == sum(lengths) and max(sizes) <= 2048
    assert len(sizes) <= math.ceil(sum(lengths) / 2048) + 6


def test_sequences_hold_each_documents_ids_at_its_offset(spark):
    texts = documents(spark, ["a b c d e", "f", "g h"])
    pieces = tokenize_and_chunk(
        texts, get_tokenizer_path(queries.WORD_TOKENIZER), piece_tokens=4
    )
    a, b, c, d, e, f, g, h = range(320, 328)
    sequences = rows(assemble_sequences(pack_pieces(pieces, BestFit(4))))
    assert [
        (np.frombuffer(ids, "<u4").tolist(), *rest) for _, ids, *rest in sequences
    ] == [
        ([a, b, c, d], [0], [0]),
        ([g, h, 0], [2], [0]),
        ([e, 0, f, 0], [0, 1], [0, 2]),
    ]
