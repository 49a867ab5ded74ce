"""One-permutation MinHash signatures and LSH banding."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tenantry.llm.batches import (
    to_list_array,
    run_ids,
    run_starts,
    run_sums,
    to_struct_array,
    text_udf,
)
from tenantry.llm.words import LOWER_CASE, Words, mix64, pair_hashes, shingle_sets


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a signature of length ``bins`` for each set of hashes (sorted ascending). Empty sets get zeros.

    The hash range is split into bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012).
    Empty bins are filled by optimal densification (Shrivastava, 2017): each probes the other bins and
    copies the first non-empty one. The probe order is random per bin but identical across sets.
    """
    sizes = np.diff(offsets)
    flat_indices = run_ids(sizes) * bins + (
        (shingles >> 32) * np.uint64(bins) >> 32
    ).astype(np.int64)
    bin_starts = run_starts(flat_indices)
    signatures = np.zeros((len(sizes), bins), np.uint64)
    is_filled = np.zeros((len(sizes), bins), bool)
    (
        signatures.flat[flat_indices[bin_starts]],
        is_filled.flat[flat_indices[bin_starts]],
    ) = (shingles[bin_starts], True)

    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probe_bins in np.argsort(
        mix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins)
    ).T:
        if not len(rows):
            break
        is_hit = is_filled[rows, probe_bins[empty_bins]]
        signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
            rows[is_hit], probe_bins[empty_bins[is_hit]]
        ]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute one LSH bucket key per band of each signature. Keys are seeded by band so bands do not share buckets."""
    keys = mix64(np.arange(bands, dtype=np.uint64))
    for band_row in np.hsplit(signatures, signatures.shape[1] // bands):
        keys = pair_hashes(keys, band_row)
    return keys


def sketch_udf(
    shingle_size: int, bands: int, rows_per_band: int
) -> Callable[..., Column]:
    """Build a UDF that returns a text's shingle set size, a 128-bit fingerprint of that set and its LSH buckets."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(Words(texts, LOWER_CASE), shingle_size)
        keys = compute_band_keys(
            compute_signatures(shingles, offsets, bands * rows_per_band), bands
        )
        hash_sums = np.column_stack(
            [run_sums(shingles, offsets), run_sums(mix64(shingles), offsets)]
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=pa.array([pair.tobytes() for pair in hash_sums], pa.binary()),
            buckets=to_list_array(
                keys.ravel().view(np.int64), np.arange(len(texts) + 1) * bands
            ),
        )

    return text_udf(
        lambda: compute_sketches,
        "n_shingles long, fingerprint binary, buckets array<long>",
    )


def shingle_set_udf(shingle_size: int) -> Callable[..., Column]:
    """Build a UDF that returns the hashes of a text's distinct shingles."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(Words(texts, LOWER_CASE), shingle_size)
        return to_list_array(shingles.view(np.int64), offsets)

    return text_udf(lambda: hash_shingles, "array<long>")
