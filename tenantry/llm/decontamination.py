"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so signatures cannot be compared
directly. Instead, an item's MinHash values (its smallest shingle hashes) are looked up among all of a
document's shingles. Each is present with a probability equal to the containment
(Broder, 1997; Koslicki and Zabeti, 2019).

Items are partitioned by size. A partition's maximum size bounds how many shingles a contained item
can be missing. That bound sets the sketch length and the minimum hits for a candidate, so there are no
false negatives. Candidates are then verified against all their shingles. The corpus is never shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, inline, lit, log2, size

from tenantry.llm.batches import (
    counts_to_offsets,
    to_list_array,
    run_ids,
    run_positions,
    run_starts,
    run_sums,
    to_struct_array,
    text_udf,
)
from tenantry.llm.ordering import with_running_totals
from tenantry.llm.staging import checkpoint_to_parquet
from tenantry.llm.words import (
    ALPHANUMERIC,
    Words,
    fold_case,
    shingle_sets,
    window_hashes,
)

_MATCHES_SCHEMA = "array<struct<item_id: long, n_shingles: long, n_shared: long>>"
_PREFILTER_BITS = 24
# Invisible format characters (soft hyphens, joiners, etc.) and non-ASCII word separators.
_FORMAT_CHAR_PATTERN = r"\p{Cf}"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_percent: int = 75,
    shingle_width: int = 5,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``min_percent`` of the item's shingles.

    ``benchmark_df`` must have ``item_id`` and ``text``. Shingles are n-grams of ``shingle_width`` words,
    ignoring case, Unicode form, invisible characters and punctuation; a shorter item must match in full.
    The benchmark is broadcast in blocks of ``block_shingles`` shingles plus at most one item, and the
    corpus is scanned once per block.

    Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and ``containment``. Texts that
    are null or have no words never match on either side, null ids are passed through, and duplicate rows
    produce duplicate matches.
    """
    matches_df = None
    for matches_col in _iter_match_columns(
        benchmark_df, min_percent, shingle_width, block_shingles
    ):
        block_matches_df = docs_df.select("doc_id", inline(matches_col))
        matches_df = (
            block_matches_df
            if matches_df is None
            else matches_df.union(block_matches_df)
        )
    return matches_df.withColumn("containment", col("n_shared") / col("n_shingles"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_percent: int = 75,
    shingle_width: int = 5,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_items` would match, checking each row's text independently."""
    for block_index, matches_col in enumerate(
        _iter_match_columns(benchmark_df, min_percent, shingle_width, block_shingles)
    ):
        # Checkpoint between blocks so that a worker holds only one block in memory at a time.
        docs_df = (checkpoint_to_parquet(docs_df) if block_index else docs_df).filter(
            size(matches_col) == 0
        )
    return docs_df


def _words(texts: pa.Array) -> Words:
    """Normalize and tokenize texts, removing formatting that can change when an item is pasted into a page."""
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), _FORMAT_CHAR_PATTERN, ""
    )
    return Words(
        fold_case(
            pc.replace_substring_regex(normalized, _NON_ASCII_SEPARATOR_PATTERN, " ")
        ),
        ALPHANUMERIC,
    )


def _sketch_items(
    benchmark_df: DataFrame, min_percent: int, shingle_width: int
) -> DataFrame:
    """Compute each item's shingles, MinHash ``sketch`` and minimum sketch hits for a candidate (``needs``)."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        shingles, offsets = shingle_sets(words, shingle_width)
        return to_struct_array(
            width=np.minimum(words.counts, shingle_width),
            shingles=to_list_array(shingles.view(np.int64), offsets),
        )

    item_col = text_udf(lambda: compute_shingles, "width long, shingles array<long>")(
        "text"
    ).alias("item")
    items_df = benchmark_df.select(col("item_id").cast("long"), item_col).select(
        "item_id", "item.*"
    )
    items_df = items_df.withColumn("size", size("shingles").cast("long")).filter(
        "size > 0"
    )
    size_upper_bound = F.pow(2, ceil(log2("size")))
    max_missing = floor(size_upper_bound * (100 - min_percent) / 100).cast("int")
    sketch = F.slice("shingles", 1, 2 * max_missing + 1)
    return items_df.withColumns(
        {"sketch": sketch, "needs": greatest(size(sketch) - max_missing, lit(1))}
    )


def _iter_match_columns(
    benchmark_df: DataFrame, min_percent: int, shingle_width: int, block_shingles: int
) -> Iterator[Column]:
    """Yield an array column of the items found in ``text`` for each benchmark block. Always yields at least once."""
    if not 0 < min_percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    items_df, totals = with_running_totals(
        _sketch_items(benchmark_df, min_percent, shingle_width),
        ["item_id"],
        before=col("size"),
    )
    for block_start in range(0, max(totals["before"], 1), block_shingles):
        block = items_df.filter(
            col("before").between(block_start, block_start + block_shingles - 1)
        ).toArrow()
        broadcast_block = benchmark_df.sparkSession.sparkContext.broadcast(block)
        search_udf = text_udf(
            lambda broadcast_block=broadcast_block: _SketchIndex(
                broadcast_block.value, min_percent
            ).search,
            _MATCHES_SCHEMA,
        )
        # Mark the UDF nondeterministic so that Spark does not duplicate it in an inferred filter.
        yield search_udf.asNondeterministic()("text")


class _SketchIndex:
    """Inverted index from sketch values to the items in one benchmark block."""

    def __init__(self, items: pa.Table, min_percent: int):
        sketches = items["sketch"].combine_chunks()
        shingles = items["shingles"].combine_chunks()
        self.percent = min_percent
        self.item_ids = items["item_id"].combine_chunks()
        self.widths, self.sizes, self.needs = (
            items[name].to_numpy() for name in ("width", "size", "needs")
        )
        self.shingles, self.bounds = shingles.flatten().to_numpy().view(
            np.uint64
        ), counts_to_offsets(self.sizes)
        values = sketches.flatten().to_numpy().view(np.uint64)
        order = np.argsort(values)
        self.values = values[order]
        self.holders = run_ids(sketches.value_lengths().to_numpy())[order]
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[values % len(self.screen)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items contained in each text."""
        words = _words(texts)
        hashes = words.hashes()
        remaining = words.remaining()
        overlaps = [np.zeros((3, 0), np.int64)]
        for width in np.unique(self.widths).tolist():
            shingles = window_hashes(hashes, width)[remaining >= width]
            offsets = counts_to_offsets(np.maximum(words.counts - width + 1, 0))
            doc_indices, item_indices = self._candidates(shingles, offsets)
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(doc_indices)), len(doc_indices)]
            ):
                n_shared = self._shared(
                    shingles[
                        offsets[doc_indices[start]] : offsets[doc_indices[start] + 1]
                    ],
                    item_indices[start:end],
                )
                overlaps.append(
                    np.stack(
                        [doc_indices[start:end], item_indices[start:end], n_shared]
                    )
                )
        overlaps = np.hstack(overlaps)
        overlaps = overlaps[
            :, 100 * overlaps[2] >= self.percent * self.sizes[overlaps[1]]
        ]
        doc_indices, item_indices, n_shared = overlaps[
            :, np.argsort(overlaps[0], kind="stable")
        ]
        matches = to_struct_array(
            item_id=self.item_ids.take(item_indices),
            n_shingles=self.sizes[item_indices],
            n_shared=n_shared,
        )
        return to_list_array(
            matches, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and item indices of pairs with enough sketch hits, sorted by document."""
        positions = np.flatnonzero(
            self.screen[(shingles & len(self.screen) - 1).view(np.int64)]
        )
        starts = np.searchsorted(self.values, shingles[positions])
        counts = np.searchsorted(self.values, shingles[positions], "right") - starts
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        doc_indices, starts, counts = np.unique(
            np.stack([doc_indices, starts, counts])[:, counts > 0], axis=1
        )
        hits = np.stack(
            [
                np.repeat(doc_indices, counts),
                self.holders[np.repeat(starts, counts) + run_positions(counts)],
            ]
        )
        (doc_indices, item_indices), n_hits = np.unique(
            hits, axis=1, return_counts=True
        )
        is_candidate = n_hits >= self.needs[item_indices]
        return doc_indices[is_candidate], item_indices[is_candidate]

    def _shared(self, doc_shingles: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
        """Count the shingles that each item shares with a single document."""
        sizes = self.sizes[item_indices]
        item_shingles = self.shingles[
            np.repeat(self.bounds[item_indices], sizes) + run_positions(sizes)
        ]
        return run_sums(np.isin(item_shingles, doc_shingles), counts_to_offsets(sizes))
