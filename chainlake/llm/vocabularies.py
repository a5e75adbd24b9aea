"""Tokenizer file lookup and batch text encoding with word-level deduplication."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 * 1024 * 1024

# Non-combining Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x391, 0x460)])))
_PLAIN_LETTERS = _LETTERS.replace("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "")

# Added tokens of this form, such as <|end|> or [SEP], never occur in a plain word or span two.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[]\S*\w\S*")

_PROBE_TEXT = " ".join(
    (
        _PLAIN_LETTERS,
        *_PLAIN_LETTERS,
        *(f"word{mark}" for mark in string.punctuation),
        "\tIt's  ΟΔΟΣ, so.\r\n\nYes?!\x0b42\x0c(end) ",
    )
)

Encoder = Callable[[pa.Array], pa.Array]


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so that executors do not need access to its directory."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _encode_with_dedup(values: pa.Array, encode: Encoder) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> Encoder:
    """Build an encoder that maps texts to packed uint32 token ids, given a ``tokenizers`` file.

    The library spends most of its time on normalization and pre-tokenization. The fast path
    encodes each distinct word once, and normalizes words of plain letters with a translation table
    before passing them directly to the model. It is used only if it reproduces the library's ids
    on a probe text; a tokenizer that encodes whitespace falls back to encoding full texts.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model

    def pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
        return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.binary())

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return pack_ids(
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not (
        normalizer
        and pre_tokenizer
        and all(map(_SPECIAL_TOKEN_PATTERN.fullmatch, added_tokens))
    ):
        return encode_full_texts

    def normalize_letter(letter: str) -> str:
        return "".join(
            p
            for p, _ in pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
        )

    translation_table = {
        ord(letter): normalize_letter(letter) for letter in _PLAIN_LETTERS
    }

    def encode_plain_words(words: pa.Array) -> pa.Array:
        tokenized = (
            model.tokenize(word.translate(translation_table))
            for word in words.to_pylist()
        )
        return pack_ids([token.id for token in tokens] for tokens in tokenized)

    def encode_words(words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, string.punctuation), "")
        plain_words = pc.if_else(
            is_plain, pc.ascii_rtrim(words, string.punctuation), ""
        )
        if normalize_letter("A") == normalize_letter("a"):
            plain_words = pc.ascii_lower(plain_words)
        remainder_ids = _encode_with_dedup(
            pc.if_else(is_plain, suffixes, words), encode_full_texts
        )
        return pc.binary_join_element_wise(
            _encode_with_dedup(plain_words, encode_plain_words), remainder_ids, b""
        )

    def encode_texts_by_word(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_with_dedup(words.flatten(), encode_words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    probe = pa.array([_PROBE_TEXT])
    return (
        encode_texts_by_word
        if encode_texts_by_word(probe).equals(encode_full_texts(probe))
        else encode_full_texts
    )
