"""SentencePiece encoding and decoding, with each piece mapped to its span in the original text.

Text is normalised here to track its alignment with the source. The ``sentencepiece`` library only
segments the normalised text, and the piece lengths are then mapped back to source byte offsets.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from sentencepiece import SentencePieceProcessor

from tenantry.llm.batches import (
    counts_to_offsets,
    flatten_to_bytes,
    to_list_array,
    to_struct_array,
    text_udf,
)
from tenantry.llm.normalization import NO_NORMALIZATION, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Maximum size of a model file that can be broadcast to executors.
LARGEST_MODEL_BYTES = 64 << 20


class PieceTokenizer:
    """Distributed SentencePiece tokenizer. Defaults to :data:`DEFAULT_MODEL` in the ``$TOKENIZER_DIR`` directory.

    The model file is read on the driver and broadcast. Neither encoding nor decoding requires a shuffle.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
        if path.stat().st_size > LARGEST_MODEL_BYTES:
            raise ValueError(f"{path} is larger than {LARGEST_MODEL_BYTES} bytes")
        self._model: Broadcast = spark.sparkContext.broadcast(path.read_bytes())

    def encode(
        self,
        docs: DataFrame,
        begin: bool = False,
        end: bool = True,
        round_trip: bool = False,
    ) -> DataFrame:
        """Tokenize ``docs``, returning ``doc_id``, ``ids`` and the piece ``starts`` and ``ends`` for each row.

        Spans are UTF-8 byte offsets into ``text``, end exclusive. The BOS and EOS tokens added by ``begin``
        and ``end`` have empty spans, as do all but the last of the pieces that share a source character.
        ``round_trip`` adds a ``decoded`` column with the text decoded from the IDs. Null text is treated as
        empty, text is never truncated, and ``doc_id`` is passed through unchanged.
        """
        model = self._model
        return_schema = "ids array<int>, starts array<int>, ends array<int>" + (
            ", decoded string" if round_trip else ""
        )
        encode_udf = text_udf(
            lambda: _Encoder(model.value, begin, end, round_trip).encode_all,
            return_schema,
        )
        return docs.select("doc_id", encode_udf("text").alias("encoded")).select(
            "doc_id", "encoded.*"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. Return null if the array is null or contains a null or out-of-vocabulary ID."""
        model = self._model

        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            for batch in batches:
                yield pa.array(
                    [_decode(processor, row.values) for row in batch], pa.string()
                )

        return arrow_udf(decoded, "string")(ids)


def token_digests() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of a round trip's space-separated decimal IDs and decoded text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _decode(processor: SentencePieceProcessor, ids: pa.Array | None) -> str | None:
    if ids is None or ids.null_count:
        return None
    ids = ids.to_numpy()
    return (
        processor.decode(ids) if ((ids >= 0) & (ids < len(processor))).all() else None
    )


class _Encoder:
    """SentencePiece encoder initialised within a Spark task."""

    def __init__(self, model: bytes, begin: bool, end: bool, round_trip: bool):
        self.normalizer = Normalizer(model)
        self.cutter = processor = SentencePieceProcessor(
            model_proto=model + NO_NORMALIZATION
        )
        self.decoder = SentencePieceProcessor(model_proto=model) if round_trip else None
        self.before = np.array([processor.bos_id()] * begin, np.int32)
        self.after = np.array([processor.eos_id()] * end, np.int32)
        vocab_ids = list(range(len(processor)))
        self.widths = np.array(
            [len(piece.encode()) for piece in processor.id_to_piece(vocab_ids)]
        )
        self.widths[processor.is_byte(vocab_ids)] = 1

    def encode_all(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        ids, token_boundaries = zip(
            *(
                self._encode(data[start:end])
                for start, end in pairwise(offsets.tolist())
            ),
            strict=True,
        )
        list_offsets = counts_to_offsets([len(row) for row in ids])
        fields = {
            "ids": to_list_array(np.concatenate(ids), list_offsets),
            "starts": to_list_array(
                np.concatenate([row[:-1] for row in token_boundaries], dtype=np.int32),
                list_offsets,
            ),
            "ends": to_list_array(
                np.concatenate([row[1:] for row in token_boundaries], dtype=np.int32),
                list_offsets,
            ),
        }
        if self.decoder is not None:
            fields["decoded"] = pa.array(
                [self.decoder.decode(row) for row in ids], pa.string()
            )
        return to_struct_array(**fields)

    def _encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of one text and the source offsets of all token boundaries, including both ends."""
        text, source_offsets = self.normalizer.normalize(source)
        ids = self.cutter.encode(text, return_type="numpy")
        widths = self.widths[ids]
        if (ids == self.cutter.unk_id()).any():
            # Without byte fallback, a single unknown token can cover any number of characters.
            widths = [
                len(piece.encode())
                for piece in self.cutter.encode(text, return_type=str)
            ]
        padded_widths = np.concatenate(
            [np.zeros_like(self.before), widths, np.zeros_like(self.after)]
        )
        return (
            np.concatenate([self.before, ids, self.after]),
            source_offsets[counts_to_offsets(padded_widths)],
        )
