"""Cross-document passage deduplication using prefix doubling.

A window of words can only be repeated if both its halves are. Short windows are therefore counted
first, and only those found in at least two documents are doubled in length and counted again, until no
candidates remain or the target length is reached (Karp, Miller and Rosenberg, 1972). Longer
duplicates need no extra level because they consist of consecutive repeated windows.

Documents are shuffled once, into blocks of a few megabytes. Each level shuffles only the distinct
hashes of a block's candidates and one response bit per hash (see ``tallies``).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tenantry.llm.batches import (
    to_list_array,
    run_positions,
    run_starts,
    run_sums,
    to_struct_array,
)
from tenantry.llm.tallies import (
    EMPTY_REQUESTS,
    REQUEST_SCHEMA,
    Hop,
    read_response_bits,
    build_loopback_request,
    read_loopback_flags,
)
from tenantry.llm.words import Words, window_hashes

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, end: long>>"
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int = 4 << 20,
    fan_out_bits: int = 14,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using a 64-bit hash per
    window. Matching runs on the original text, and repeats confined to one document are kept.
    ``first_length`` is the initial window length, ``block_bytes`` the amount of text a task holds at once,
    and ``2 ** fan_out_bits`` the maximum number of rows it sends. None of these affects the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (joined by single
    spaces) and ``removed`` (zero-based word ranges, end exclusive). Null or blank texts have no words. Rows
    with the same ``doc_id`` are not deduplicated against each other, and a null ``doc_id`` sorts last.
    """
    if min(window, first_length, block_bytes, fan_out_bits) < 1:
        raise ValueError("lengths and sizes must be positive")
    texts = docs.select(col("doc_id").cast("long"), "text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(
        total_bytes // block_bytes + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_block() -> GroupedData:
        # Every call builds an identical plan, so Spark reuses one shuffle of the texts across all levels.
        return texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        ).groupBy("block")

    def run_from_level(level: _Level, requests: DataFrame) -> DataFrame:
        cogrouped = group_by_block().cogroup(
            level.hop.answers(requests).groupBy("sender")
        )
        if level.is_last:
            return cogrouped.applyInArrow(
                lambda rows, responses: level.remove(rows, responses), _RESULT_SCHEMA
            )
        next_requests = cogrouped.applyInArrow(
            lambda rows, responses: level.extend(rows, responses), REQUEST_SCHEMA
        )
        return run_from_level(level.doubled(), next_requests)

    first_level = _Level(
        min(first_length, window), window, n_blocks.bit_length(), fan_out_bits
    )
    return run_from_level(
        first_level,
        group_by_block().applyInArrow(
            lambda rows: first_level.ask_about_all(rows), REQUEST_SCHEMA
        ),
    )


class _CandidateWindows:
    """The windows of a block that start where ``flags`` is set, grouped by hash."""

    def __init__(self, flags: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray):
        positions = np.flatnonzero(flags)
        self.flags = flags
        self.positions = positions[np.argsort(hashes[positions])]
        self.doc_ids = doc_ids[self.positions]
        hashes = hashes[self.positions]
        starts = np.flatnonzero(run_starts(hashes))
        self.distinct = hashes[starts]
        self.counts = np.diff(starts, append=len(hashes))
        self.first_docs = np.minimum.reduceat(self.doc_ids, starts)
        self.last_docs = np.maximum.reduceat(self.doc_ids, starts)

    def narrowed(self, mask: np.ndarray) -> np.ndarray:
        """Return flags set only at the ``positions`` selected by ``mask``."""
        flags = np.zeros_like(self.flags)
        flags[self.positions[mask]] = True
        return flags


class _Block:
    """A block's words, ordered deterministically so that word positions are stable across task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words(self.rows["text"])
        self.doc_ids = np.repeat(
            self.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), self.words.counts
        )


@dataclass(frozen=True)
class _Level:
    """Processing steps for one window length. False positives before the last level only affect run time."""

    first_length: int
    window: int
    address_bits: int
    fan_out_bits: int
    doublings: int = 0

    @property
    def length(self) -> int:
        return min(self.first_length << self.doublings, self.window)

    @property
    def is_last(self) -> bool:
        return self.length == self.window

    @property
    def hop(self) -> Hop:
        return Hop(self.address_bits, self.fan_out_bits, exact=self.is_last)

    def doubled(self) -> "_Level":
        return replace(self, doublings=self.doublings + 1)

    def ask_about_all(self, rows: pa.Table) -> pa.Table:
        """Build lookup requests for every window in a block."""
        block = _Block(rows)
        return self._ask(
            block, block.words.remaining() >= self.length, self._hashes(block)
        )

    def extend(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Build the next level's requests for windows whose halves are both repeated."""
        if not responses.num_rows:
            return EMPTY_REQUESTS
        block, next_level = _Block(rows), self.doubled()
        hashes = self._hashes(block)
        candidates = _CandidateWindows(
            read_loopback_flags(responses), hashes, block.doc_ids
        )
        in_other_block = read_response_bits(responses)
        repeated = candidates.narrowed(
            np.repeat(
                in_other_block | (candidates.first_docs < candidates.last_docs),
                candidates.counts,
            )
        )
        in_bounds = block.words.remaining() >= next_level.length
        flags = (
            in_bounds & repeated & np.roll(repeated, self.length - next_level.length)
        )
        return next_level._ask(
            block, flags, window_hashes(hashes, next_level.length, self.length)
        )

    def remove(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the block's words covered by windows that occur in an earlier document."""
        block = _Block(rows)
        covered = np.zeros(len(block.words), bool)
        if responses.num_rows:
            candidates = _CandidateWindows(
                read_loopback_flags(responses), self._hashes(block), block.doc_ids
            )
            earlier_in_other_block = np.repeat(
                read_response_bits(responses), candidates.counts
            )
            earlier_in_block = (
                np.repeat(candidates.first_docs, candidates.counts) < candidates.doc_ids
            )
            starts = np.flatnonzero(
                candidates.narrowed(earlier_in_other_block | earlier_in_block)
            )
            for offset in range(self.window):
                covered[starts + offset] = True
        return _remove_covered_words(block, covered)

    def _hashes(self, block: _Block) -> np.ndarray:
        return window_hashes(
            window_hashes(block.words.hashes(), self.first_length),
            self.length,
            self.first_length,
        )

    def _ask(self, block: _Block, flags: np.ndarray, hashes: np.ndarray) -> pa.Table:
        if not flags.any():
            return EMPTY_REQUESTS
        block_id = block.rows["block"][0].as_py()
        candidates = _CandidateWindows(flags, hashes, block.doc_ids)
        return pa.concat_tables(
            [
                build_loopback_request(block_id, flags),
                self.hop.ask(block_id, candidates.distinct, candidates.first_docs),
            ]
        )


def _remove_covered_words(block: _Block, covered: np.ndarray) -> pa.Table:
    words = block.words
    positions = run_positions(words.counts)
    starts = np.flatnonzero(covered & ((positions == 0) | ~np.roll(covered, 1)))
    inclusive_ends = np.flatnonzero(
        covered & ((words.remaining() == 1) | ~np.roll(covered, -1))
    )
    ranges = to_struct_array(start=positions[starts], end=positions[inclusive_ends] + 1)
    return pa.table(
        {
            "doc_id": block.rows["doc_id"].combine_chunks(),
            "n_words": words.counts,
            "n_removed": run_sums(covered, words.bounds),
            "kept_text": words.joined(~covered),
            "removed": to_list_array(ranges, np.searchsorted(starts, words.bounds)),
        }
    )
