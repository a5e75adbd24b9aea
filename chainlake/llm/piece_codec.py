"""SentencePiece encoding with byte offsets into the original text, and decoding.

The text is normalised here, using the model's own character map, while tracking the source offset
of every byte. The sentencepiece library then only has to segment it. The pieces cover the
normalised text without gaps or overlaps, so their boundaries map to byte spans of the original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chainlake.llm.normalizer import SPACE_SYMBOL, CharacterMap, Normalizer
from chainlake.llm.tasks import derive_columns, to_list_array, null_to_empty
from chainlake.llm.vocabularies import broadcast_file

# Field numbers and enum values from the model file's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_SELF_TEST = 4
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_IS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5

# Appending this to a model file clears its character map and disables adding or removing spaces.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_WORD = re.compile(rb" *+[^ ]++| ++")


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the number, value and raw bytes of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        start = pos
        tag, pos = _read_varint(message, pos)
        wire_type = tag & 7
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value, message[start:pos]


def _parse_protobuf_values(message: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _iter_protobuf_fields(message)}


class WordCache(dict[bytes, bytes]):
    """A cache of packed token ids by word, limited to roughly 100 MB.

    When full, it evicts the newer half, since the words seen first are the frequent ones.
    """

    MAX_WORDS = 650_000
    MAX_WORD_BYTES = 32

    def __init__(self, encode_word: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._encode_word = encode_word

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode_word(word)
        if len(word) <= self.MAX_WORD_BYTES:
            if len(self) >= self.MAX_WORDS:
                for _ in range(self.MAX_WORDS // 2):
                    self.popitem()
            self[word] = ids
        return ids

    def encode(self, words: Iterable[bytes]) -> bytes:
        """Return the concatenated packed token ids of ``words``."""
        return b"".join(map(self.__getitem__, words))


class PieceModel:
    """A SentencePiece model file, loaded for encoding with offsets."""

    def __init__(self, content: bytes) -> None:
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            _parse_protobuf_values(value)
            for number, value, _ in fields
            if number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            _parse_protobuf_values(
                b"".join(value for number, value, _ in fields if number == spec_field)
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self.library = SentencePieceProcessor(model_proto=content)
        self.normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            [
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, False)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
            space=SPACE_SYMBOL if normalizer_spec.get(_ESCAPES_SPACES, True) else b" ",
        )
        without_self_test = b"".join(
            raw for number, _, raw in fields if number != _SELF_TEST
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=without_self_test + _NO_NORMALIZATION
        )
        texts = [piece[_PIECE_TEXT] for piece in pieces]
        self._widths = np.array(
            [
                1 if self.library.is_byte(i) else len(text)
                for i, text in enumerate(texts)
            ],
            np.int32,
        )
        # If no piece crosses a word boundary, BPE merges cannot either.
        self._splits_at_words = trainer_spec.get(_MODEL_TYPE) == _BPE and not any(
            b" " in text.replace(self.normalizer.space, b" ").lstrip(b" ")
            for text in texts
        )
        self._words = WordCache(self._segment)

    def _segment(self, text: bytes) -> bytes:
        return self._segmenter.encode_as_numpy(text).tobytes()

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of UTF-8 text and their ``len(ids) + 1`` boundary byte offsets."""
        normalized, offsets = self.normalizer.normalize(text)
        unescaped = normalized.replace(self.normalizer.space, b" ")
        words = _WORD.findall(unescaped) if self._splits_at_words else [unescaped]
        ids = np.frombuffer(self._words.encode(words), np.int32)
        widths = self._widths[ids]
        if self.library.unk_id() in ids:
            widths = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(unescaped)
            ]
        return ids, offsets[np.concatenate(([0], np.cumsum(widths)))]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary."""
        if not ((ids >= 0) & (ids < len(self._widths))).all():
            return None
        return self.library.decode(ids.astype(np.int32, copy=False))


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    """Load a serialized model. Each Python worker reuses it and its word cache across tasks."""
    return PieceModel(content)


def encode_texts(
    documents: DataFrame,
    model_path: str,
    add_eos: bool = True,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with its token ``ids``, and their ``starts`` and ``ends``.

    Spans are byte offsets into the original UTF-8 text, end exclusive. A piece with no source text
    has an empty span: an added space, the EOS id, or any but the last byte of a byte-fallback
    character. Null text is treated as empty and yields no ids other than EOS. ``round_trip`` adds
    the ``decoded`` text in the same pass. No shuffle is needed, and duplicate rows are allowed.
    """
    model_broadcast = broadcast_file(documents.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> list:
        model = load_model(model_broadcast.value)
        eos_id = np.array([model.library.eos_id()], np.int32)
        ids, starts, ends = [], [], []
        for text in texts.to_pylist():
            token_ids, boundaries = model.encode(text)
            if add_eos:
                token_ids = np.concatenate((token_ids, eos_id))
                boundaries = np.concatenate((boundaries, boundaries[-1:]))
            ids.append(token_ids)
            starts.append(boundaries[:-1])
            ends.append(boundaries[1:])
        columns = [to_list_array(ids), to_list_array(starts), to_list_array(ends)]
        return [*columns, list(map(model.decode, ids))] if round_trip else columns

    schema = "ids array<int>, starts array<int>, ends array<int>"
    schema += ", decoded string" if round_trip else ""
    return derive_columns(
        documents, keep, [null_to_empty().cast("binary")], encode_batch, schema
    )


def decode_ids(
    encoded_df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns with the ``decoded`` text of its ``ids``.

    ``decoded`` is null if ``ids`` is null, or contains a null or an out-of-vocabulary id.
    """
    model_broadcast = broadcast_file(encoded_df.sparkSession, model_path)

    def decode_batch(id_lists: pa.Array) -> list:
        model = load_model(model_broadcast.value)
        rows = (
            row.values.fill_null(-1).to_numpy() if row.is_valid else None
            for row in id_lists
        )
        return [[None if ids is None else model.decode(ids) for ids in rows]]

    return derive_columns(
        encoded_df, keep, [F.col("ids")], decode_batch, "decoded string"
    )
