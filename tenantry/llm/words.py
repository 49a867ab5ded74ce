"""Vectorized 64-bit hashing of words, word windows and shingle sets over batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenantry.llm.batches import (
    counts_to_offsets,
    flatten_to_bytes,
    run_positions,
    run_starts,
    run_sums,
)

SPACE = 0x20
_WHITE_SPACE = b" \t\n\v\f\r"

# Byte translation tables that normalize a text before it is split on spaces.
VERBATIM = bytes(SPACE if byte in _WHITE_SPACE else byte for byte in range(256))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in LOWER_CASE
)
ALPHABETIC = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in LOWER_CASE
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash."""
    return mix64(first * _GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def fold_case(texts: pa.Array) -> pa.Array:
    """Case-fold texts in any script, so that a text and its uppercase form compare equal."""
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )


class Words:
    """The words of a batch of texts, stored in a flat buffer. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes = VERBATIM
    ):
        raw, offsets = flatten_to_bytes(texts)
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        self.data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        in_word = self.data != SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all its bytes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * (run_positions(tail_counts) + 1)
        tail_chunks = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += run_sums(
            pair_hashes(mix64(tail_chunks), byte_offsets),
            counts_to_offsets(tail_counts),
        )
        return pair_hashes(hashes, lengths)

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if given."""
        indices = np.arange(len(self)) if mask is None else np.flatnonzero(mask)
        word_bytes = self.data[self.data != SPACE]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        words = (
            pa.Array.from_buffers(pa.large_string(), len(self), buffers)
            .take(indices)
            .cast(pa.string())
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(np.searchsorted(indices, self.bounds), words),
            " ",
        )


def window_hashes(hashes: np.ndarray, width: int, length: int = 1) -> np.ndarray:
    """Extend the window hash at each position from ``length`` words to ``width`` words.

    Each step combines two windows. They overlap in the last step unless doubling reaches ``width`` exactly.
    Windows that run past the end of their text also get a hash, so callers must filter them out.
    """
    while length < width:
        step = min(length, width - length)
        length += step
        hashes = pair_hashes(hashes + np.uint64(length), np.roll(hashes, -step))
    return hashes


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets delimiting the texts.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    is_valid = words.remaining() >= width
    for length in range(1, width):
        text_starts = words.bounds[:-1][words.counts == length]
        shingles[text_starts] = window_hashes(
            hashes[(text_starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
        is_valid[text_starts] = True
    shingles = shingles[is_valid]
    bounds = counts_to_offsets(run_sums(is_valid, words.bounds))
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles)
    distinct_mask[bounds[:-1][words.counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(run_sums(distinct_mask, bounds))
