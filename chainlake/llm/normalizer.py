"""SentencePiece normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()

_SPACE = ord(" ")

# Maps the start byte offset of a rule match to its (end offset, replacement).
RewriteRules = dict[int, tuple[int, bytes]]


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie, then null-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._replacements = compiled[4 + trie_size :]
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF

    def longest_rules(self, text: bytes) -> RewriteRules:
        """Return the longest matching rule, if any, at each character of ``text``.

        The trie traversal is vectorized over all start positions, advancing one byte per step.
        """
        matches: RewriteRules = {}
        if not len(self._label):
            return matches
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(_is_utf8_char_start(data))
        ends = starts
        nodes = np.full(len(starts), self._offset[0])
        while len(starts):
            byte = data[ends]
            children = nodes ^ byte
            has_child = self._label[children] == byte
            starts = starts[has_child]
            ends = ends[has_child] + 1
            children = children[has_child]
            nodes = children ^ self._offset[children]
            is_match = self._ends_rule[children]
            positions = self._value[nodes[is_match]].tolist()
            for start, end, pos in zip(
                starts[is_match].tolist(), ends[is_match].tolist(), positions
            ):
                matches[start] = (
                    end,
                    self._replacements[pos : self._replacements.index(0, pos)],
                )
            in_bounds = ends < len(data)
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's text normalisation settings. ``reserved`` symbols are never rewritten."""

    characters: CharacterMap
    reserved: Sequence[bytes]
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    space: bytes

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's source offset, followed by the end offset.

        All bytes produced by one character or rule match map to its start offset.
        """
        rules = self._rules_by_start(text)
        data, offsets = _apply_rewrite_rules(text, rules)
        end = len(text)
        if self.squeezes_spaces:
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.r_[True, is_space[:-1]])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if not len(data) and (self.squeezes_spaces or not text):
            return b"", np.array([end], np.int32)
        if self.adds_space and not self.space_is_suffix:
            start = _skip_leading_spaces(text, rules) if self.squeezes_spaces else 0
            data = np.concatenate((np.full(1, _SPACE, np.uint8), data))
            offsets = np.concatenate((np.full(1, start, np.int32), offsets))
        offsets = np.repeat(offsets, 1 + (len(self.space) - 1) * (data == _SPACE))
        normalized = data.tobytes().replace(b" ", self.space)
        size = len(normalized)
        while self.squeezes_spaces and normalized.endswith(self.space, 0, size):
            size -= len(self.space)
            end = offsets[size]
        suffix = self.space if self.adds_space and self.space_is_suffix else b""
        trailing_offsets = np.full(len(suffix) + 1, end, np.int32)
        return normalized[:size] + suffix, np.concatenate(
            (offsets[:size], trailing_offsets)
        )

    def _rules_by_start(self, text: bytes) -> RewriteRules:
        rules = self.characters.longest_rules(text)
        for symbol in sorted(self.reserved, key=len) if rules else ():
            for match in re.finditer(b"(?=%s)" % re.escape(symbol), text):
                rules[match.start()] = match.start() + len(symbol), symbol
        return rules


def _apply_rewrite_rules(
    text: bytes, rules: RewriteRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply rules from left to right and return the resulting bytes with their source offsets."""
    data = np.frombuffer(text, np.uint8)
    offsets = np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * _is_utf8_char_start(data)
    )
    if not rules:
        return data, offsets
    parts = []
    widths = np.ones(len(data), np.int32)
    pos = 0
    for start, (end, replacement) in sorted(rules.items()):
        if start >= pos:
            parts += text[pos:start], replacement
            widths[start:end] = 0
            widths[start] = len(replacement)
            pos = end
    return np.frombuffer(b"".join([*parts, text[pos:]]), np.uint8), np.repeat(
        offsets, widths
    )


def _skip_leading_spaces(text: bytes, rules: RewriteRules) -> int:
    pos = 0
    while True:
        end, replacement = rules.get(pos, (pos + 1, text[pos : pos + 1]))
        if replacement != b" ":
            return pos
        pos = end
