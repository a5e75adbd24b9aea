import hashlib
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from chainlake.llm import queries
from chainlake.llm.piece_codec import PieceModel, WordCache, decode_ids, encode_texts
from chainlake.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir, rows

UNICODE_TEXT_STRATEGY = st.text(
    "ab Z.\t\n▁ﬁ①Ａ㍿ｶﾞe\u0301\u0323\u3000\u200b\xa0\xa8\x00\x01😀한"
)


@cache
def model(rules: str) -> PieceModel:
    """Load the model, adding normalization and whitespace collapsing unless ``rules`` is "given"."""
    model_bytes = Path(get_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    if rules == "given":
        return PieceModel(model_bytes)
    spec = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return PieceModel(model_bytes + b"\x1a" + length_varint + spec)


@pytest.mark.parametrize("rules", ["given", "nmt_nfkc", "nfkc_cf"])
@settings(max_examples=400, deadline=None)
@given(text=UNICODE_TEXT_STRATEGY | st.text())
@example(text=" ".join(EDGE_CASE_TEXTS[1:]))
def test_ids_and_offsets_match_sentencepiece(rules, text):
    ids, byte_offsets = model(rules).encode(text.encode())
    expected = model(rules).library.encode_as_offset_mapping(text)
    assert ids.tolist() == expected["ids"]
    char_offsets = [len(text.encode()[:offset].decode()) for offset in byte_offsets]
    assert list(zip(char_offsets, char_offsets[1:])) == expected["offsets"]


def test_normalized_piece_offsets_map_to_original_bytes():
    text = "  ﬁne   Ｗork ".encode()
    ids, byte_offsets = model("nmt_nfkc").encode(text)
    assert [
        model("given").library.id_to_piece(token_id) for token_id in ids.tolist()
    ] == ["▁fine", "▁Work"]
    assert [
        text[start:end].decode() for start, end in zip(byte_offsets, byte_offsets[1:])
    ] == ["ﬁne", "   Ｗork"]


def test_word_cache_eviction_keeps_oldest_entries(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 4)
    word_cache = WordCache(bytes.upper)
    assert word_cache.encode(b"a b c d e a".split()) == b"ABCDEA"
    assert list(word_cache) == [b"a", b"b", b"e"]


def test_encodes_and_decodes_edge_case_rows(spark):
    model_path = get_tokenizer_path(queries.PIECE_MODEL)
    tokenizer = model("given").library
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 200_000)), "z" * 50_000]
    input_rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    df = add_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows), "ids", "decoded"
    )
    encoded_df = encode_texts(df, model_path, keep=["*"])
    actual = (
        decode_ids(encoded_df, model_path, keep=["text", "ids", "starts", "ends"])
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(input_rows)
    for row in actual:
        text = (row["text"] or "").encode()
        assert row["ids"] == tokenizer.encode(text, add_eos=True)
        assert row["decoded"] == tokenizer.decode(row["ids"])
        assert (
            b"".join(text[start:end] for start, end in zip(row["starts"], row["ends"]))
            == text
        )
    assert rows(encode_texts(documents(spark, []), model_path)) == []


def test_invalid_ids_decode_to_null(spark):
    input_ids = [None, [None], [10**6], [], [264]]
    ids_df = table(spark, "doc_id long, ids array<int>", enumerate(input_ids))
    decoded = rows(decode_ids(ids_df, get_tokenizer_path(queries.PIECE_MODEL)))
    assert [text for _, text in decoded] == [None, None, None, "", "a"]


def test_query_digests_match_sentencepiece_round_trip(spark):
    input_dir = data_dir("sf0.001")
    tokenizer = model("given").library
    expected = []
    for row in pq.read_table(f"{input_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), tokenizer.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert rows(queries.piece_round_trips(spark, input_dir)) == sorted(expected)
