"""Distributed lookup of which hashes in each block also occur in another block.

A block routes its distinct hashes to receivers by their leading bits, packed into one request row per
receiver, and gets one response bit per hash. With many blocks these rows would be nearly empty, so each
sender's fan-out is capped. Receivers merge their requests and forward them by the next hash bits,
as in a butterfly network. Each node holds about one block's worth of data, and even a hash that
occurs in every document is received only once per sender.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantry.llm.batches import (
    counts_to_offsets,
    flatten_to_bytes,
    run_positions,
    run_starts,
)

REQUEST_SCHEMA = "sender long, receiver long, payload binary, first_docs binary"
_RESPONSE_SCHEMA = "sender long, receiver long, payload binary"

EMPTY_REQUESTS = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "payload": pa.binary(),
        "first_docs": pa.binary(),
    }
).empty_table()


@dataclass(frozen=True)
class Hop:
    """One routing step from senders to receivers, all with IDs below ``2 ** address_bits``.

    If ``exact``, full hashes are sent and the response says whether each occurs in a document with a
    smaller ID. Otherwise hashes are truncated and the response says whether each occurs in another
    block, with rare false positives.
    """

    address_bits: int
    fan_out_bits: int
    exact: bool
    used_bits: int = 0

    def ask(
        self, sender: int, hashes: np.ndarray, first_docs: np.ndarray | None
    ) -> pa.Table:
        """Build requests for ``hashes`` (sorted ascending), given the sender's smallest document ID for each."""
        buckets = (hashes >> 64 - self._bits).astype(np.int64)
        starts = np.flatnonzero(run_starts(buckets))
        counts = np.diff(starts, append=len(hashes))
        group, prefix = divmod(sender, 1 << self.used_bits)
        columns = [
            np.full(len(starts), sender),
            ((group >> self._bits << self.used_bits | prefix) << self._bits)
            + buckets[starts],
            _pack_values(hashes << self._bits, counts, self._hash_bytes),
            (
                _pack_values(first_docs, counts, 8)
                if self.exact
                else pa.nulls(len(starts), pa.binary())
            ),
        ]
        return pa.table(columns, schema=EMPTY_REQUESTS.schema)

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response row to the ``sender`` of each request, including loopback requests."""
        by_receiver = requests.groupBy("receiver")
        if not self._bits_left:
            return by_receiver.applyInArrow(
                lambda batch: self._answer(batch, None), _RESPONSE_SCHEMA
            )
        next_hop_responses = self._next.answers(
            by_receiver.applyInArrow(lambda batch: self._pass_on(batch), REQUEST_SCHEMA)
        )
        return by_receiver.cogroup(next_hop_responses.groupBy("sender")).applyInArrow(
            lambda batch, responses: self._answer(batch, responses), _RESPONSE_SCHEMA
        )

    @property
    def _bits(self) -> int:
        return min(self.fan_out_bits, self.address_bits - self.used_bits)

    @property
    def _bits_left(self) -> int:
        return self.address_bits - self.used_bits - self._bits

    @property
    def _hash_bytes(self) -> int:
        return 8 if self.exact else min(8, 4 + -(-self._bits_left // 8))

    @property
    def _next(self) -> "Hop":
        return replace(self, used_bits=self.used_bits + self._bits)

    def _pass_on(self, requests: pa.Table) -> pa.Table:
        if (node := requests["receiver"][0].as_py()) < 0:
            return EMPTY_REQUESTS
        received = _ReceivedHashes(requests, self._hash_bytes, self.exact)
        return self._next.ask(node, received.distinct, received.first_docs)

    def _answer(
        self, requests: pa.Table, next_hop_responses: pa.Table | None
    ) -> pa.Table:
        if requests["receiver"][0].as_py() < 0:
            return requests.drop_columns("first_docs")
        received = _ReceivedHashes(requests, self._hash_bytes, self.exact)
        bits = (
            received.bits
            if next_hop_responses is None
            else received.bits | read_response_bits(next_hop_responses)[received.group]
        )
        return requests.select(["sender", "receiver"]).append_column(
            "payload", _pack_bits(bits, received.counts)
        )


def build_loopback_request(sender: int, flags: np.ndarray) -> pa.Table:
    """Build a request that echoes ``flags`` back with the sender's responses, via a dedicated negative receiver ID."""
    columns = [
        [sender],
        [-1 - sender],
        _pack_bits(flags, np.array([len(flags)])),
        [None],
    ]
    return pa.table(columns, schema=EMPTY_REQUESTS.schema)


def read_loopback_flags(responses: pa.Table) -> np.ndarray:
    """Extract the loopback flags from one sender's responses."""
    return _unpack_bits(
        responses["payload"].filter(responses["receiver"].to_numpy() < 0)
    )


def read_response_bits(responses: pa.Table) -> np.ndarray:
    """Return one sender's response bits, in the order of the requested hashes."""
    return _unpack_bits(
        responses.filter(responses["receiver"].to_numpy() >= 0).sort_by("receiver")[
            "payload"
        ]
    )


class _ReceivedHashes:
    """The hashes sent to one receiver, and the response bits that can be determined locally."""

    def __init__(self, requests: pa.Table, hash_bytes: int, exact: bool):
        hashes, self.counts = _unpack_values(requests["payload"], hash_bytes)
        self.distinct, self.group, sender_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self.first_docs, self.bits = None, sender_counts[self.group] > 1
        if exact:
            doc_ids = _unpack_values(requests["first_docs"], 8)[0].view(np.int64)
            self.first_docs = np.full(len(self.distinct), np.iinfo(np.int64).max)
            np.minimum.at(self.first_docs, self.group, doc_ids)
            self.bits = self.first_docs[self.group] < doc_ids


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _byte_shuffle_indices(counts: np.ndarray, width: int) -> np.ndarray:
    """Return each byte's output index. Rows store all first bytes, then all second bytes, for better compression."""
    first_byte_indices = np.repeat(
        counts_to_offsets(counts)[:-1] * width, counts
    ) + run_positions(counts)
    return first_byte_indices[:, None] + np.repeat(counts, counts)[:, None] * np.arange(
        width
    )


def _pack_values(values: np.ndarray, counts: np.ndarray, width: int) -> pa.Array:
    """Pack 64-bit values into rows of ``counts`` values each, keeping their ``width`` most significant bytes."""
    data = np.empty(len(values) * width, np.uint8)
    data[_byte_shuffle_indices(counts, width)] = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, -width:]
    )
    return _to_binary_array(data, counts * width)


def _unpack_values(
    payloads: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(payloads)
    counts = np.diff(offsets) // width
    values = np.zeros((counts.sum(), 8), np.uint8)
    values[:, -width:] = np.frombuffer(data, np.uint8)[
        _byte_shuffle_indices(counts, width)
    ]
    return values.view("<u8").ravel(), counts


def _pack_bits(bits: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack bits into rows of ``counts`` bits each, with a header byte giving the number of trailing padding bits."""
    offsets = counts_to_offsets(1 + -(-counts // 8))
    padded_bits = np.zeros(8 * offsets[-1], bool)
    padded_bits[np.repeat(8 * offsets[:-1] + 8, counts) + run_positions(counts)] = bits
    data = np.packbits(padded_bits)
    data[offsets[:-1]] = -counts % 8
    return _to_binary_array(data, np.diff(offsets))


def _unpack_bits(payloads: pa.ChunkedArray) -> np.ndarray:
    data, offsets = flatten_to_bytes(payloads)
    data = np.frombuffer(data, np.uint8)
    counts = 8 * np.diff(offsets) - 8 - data[offsets[:-1]]
    return np.unpackbits(data).view(bool)[
        np.repeat(8 * offsets[:-1] + 8, counts) + run_positions(counts)
    ]
