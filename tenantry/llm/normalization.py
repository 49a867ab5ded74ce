"""SentencePiece normalisation that tracks the source offset of every normalised byte."""

from collections.abc import Iterator

import numpy as np

from tenantry.llm.words import SPACE

SPACE_MARK = "▁".encode()

# Maps the start offset of a rule match in the source to its end offset and replacement.
Matches = dict[int, tuple[int, bytes]]

# Protobuf field numbers for the model, its trainer spec and its normaliser spec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Field numbers for a piece, and the piece type that normalisation must leave unchanged.
_TEXT, _TYPE, _USER_DEFINED = 1, 3, 4

# Normaliser spec with an empty character map and all options disabled. Append it to a model to override its spec.
NO_NORMALIZATION = b"\x1a\x08" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00" + b"\x28\x00"


class CharacterMap:
    """Compiled rewrite rules, stored as a double-array trie that maps source bytes to replacement offsets."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self.children = np.arange(len(self.units)) ^ (
            self.units >> 10 << ((self.units & 0x200) >> 6)
        )
        self.replacements = compiled[4 + trie_bytes :]

    def longest_matches(self, source: np.ndarray) -> Matches:
        """Find the longest matching rule at each offset, using a trie traversal vectorised over all offsets."""
        if not len(self.units):
            return {}
        matches = {}
        starts = np.arange(len(source))
        nodes = np.zeros(len(source), np.int64)
        depth = 0
        while len(starts):
            label = source[starts + depth]
            nodes = self.children[nodes] ^ label
            depth = depth + 1
            has_transition = self.units[nodes] & 0x800000FF == label
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self.units[nodes] & 0x100 > 0
            values = self.units[self.children[nodes[is_terminal]]] & 0x7FFFFFFF
            for start, value in zip(
                starts[is_terminal].tolist(), values.tolist(), strict=True
            ):
                matches[start] = (
                    start + depth,
                    self.replacements[value : self.replacements.index(0, value)],
                )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


class Normalizer:
    """Text normaliser configured from a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        trainer_spec = {}
        normalizer_spec = {}
        self.protected = []
        for field_number, message in _fields(model):
            if field_number == _TRAINER:
                trainer_spec.update(_fields(message))
            elif field_number == _NORMALIZER:
                normalizer_spec.update(_fields(message))
            elif (
                field_number == _PIECES
                and (piece := dict(_fields(message))).get(_TYPE) == _USER_DEFINED
            ):
                self.protected.append(piece[_TEXT])
        self.rules = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""))
        self.adds_space = bool(normalizer_spec.get(_DUMMY_SPACE, True))
        self.squeezes = bool(normalizer_spec.get(_SQUEEZE_SPACES, True))
        self.space = SPACE_MARK if normalizer_spec.get(_ESCAPE_SPACES, True) else b" "
        self.space_as_suffix = bool(trainer_spec.get(_SPACE_AS_SUFFIX_FIELD, False))

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and the source offset of each byte, plus a final end offset."""
        matches = self._matches(source)
        start = 0
        end = len(source)
        while (
            self.squeezes
            and (
                next_match := matches.get(start, (start + 1, source[start : start + 1]))
            )[1]
            == b" "
        ):
            start = next_match[0]
        if start == end:
            return b"", np.array([end])
        text, source_offsets = _rewrite(source, matches)
        if self.squeezes:
            data = np.frombuffer(text, np.uint8)
            keep_mask = (data != SPACE) | (
                np.concatenate([[SPACE], data[:-1]]) != SPACE
            )
            text = data[keep_mask].tobytes()
            source_offsets = source_offsets[keep_mask]
        source_offsets = np.repeat(
            source_offsets,
            np.where(np.frombuffer(text, np.uint8) == SPACE, len(self.space), 1),
        )
        text = text.replace(b" ", self.space)
        if self.adds_space and not self.space_as_suffix:
            text = self.space + text
            source_offsets = np.concatenate([[start] * len(self.space), source_offsets])
        length = len(text)
        while self.squeezes and text.endswith(self.space, 0, length):
            length -= len(self.space)
            end = source_offsets[length]
        suffix = self.space if self.adds_space and self.space_as_suffix else b""
        return text[:length] + suffix, np.concatenate(
            [source_offsets[:length], [end] * (len(suffix) + 1)]
        )

    def _matches(self, source: bytes) -> Matches:
        matches = self.rules.longest_matches(np.frombuffer(source, np.uint8))
        for symbol in sorted(self.protected, key=len):
            start = -1
            while (start := source.find(symbol, start + 1)) >= 0:
                matches[start] = start + len(symbol), symbol
        return matches


def _rewrite(source: bytes, matches: Matches) -> tuple[bytes, np.ndarray]:
    """Apply replacements from left to right, skipping overlapping matches and copying other characters unchanged."""
    character_starts = np.arange(len(source))
    if not source.isascii():
        is_continuation = np.frombuffer(source, np.uint8) & 0xC0 == 0x80
        character_starts = np.maximum.accumulate(
            np.where(is_continuation, 0, character_starts)
        )
    parts, source_offsets, cursor = [], [], 0
    for start, (end, replacement) in sorted(matches.items()):
        if start >= cursor:
            parts += [source[cursor:start], replacement]
            source_offsets += [
                character_starts[cursor:start],
                np.full(len(replacement), start),
            ]
            cursor = end
    return b"".join([*parts, source[cursor:]]), np.concatenate(
        [*source_offsets, character_starts[cursor:]]
    )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value
