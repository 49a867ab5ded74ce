"""Handing texts to NumPy inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are some tens of times larger than the text that they describe.
SLICE_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], pa.Array]


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, each of at most ``size`` bytes plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    run = (np.cumsum(lengths) - lengths) // size
    for start, end in pairwise([*np.flatnonzero(np.diff(run, prepend=-1)), len(texts)]):
        yield texts.slice(start, end - start)


def text_udf(
    prepare: Callable[[], TextFunction], returns: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``prepare`` once per task, and its result on every slice of texts."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            yield from map(compute, iter_slices(batch, size))

    return arrow_udf(over_slices, returns)


def flatten_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """The texts' bytes end to end, and the offsets between them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list between each two ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """The offsets between consecutive runs of the given lengths: 2, 3 gives 0, 2, 5."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """The run that each element belongs to: 2, 3 gives 0, 0, 1, 1, 1."""
    return np.repeat(np.arange(len(counts)), counts)


def run_positions(counts: np.ndarray) -> np.ndarray:
    """Each element's position in its run: 2, 3 gives 0, 1, 0, 1, 2."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two ``bounds``; 0 for an empty run."""
    totals = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, totals.dtype), totals])[bounds])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
