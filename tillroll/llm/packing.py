"""Order-preserving packing of documents into training sequences that end at natural boundaries."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokenizing import EncodedBatch, TextEncoder
from tillroll.llm.words import concat_ranges, slice_text_batches

_PIECES_SCHEMA = (
    "sequence_id long, offset long, doc_id long, row_id long, start long, length long, "
    "doc_tokens long, ids binary"
)
_TOKEN_ID_BYTES = 4
# Token interval between candidate cuts in a long sentence, which bounds the padding it can cause.
_FORCED_CUT_STEP = 64


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id and penalties for splitting a document.

    Penalties are measured in padding tokens: ``sentence_penalty`` for a cut between sentences,
    ``truncation_penalty`` for a cut inside a sentence. Cuts between documents have no penalty.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    truncation_penalty: int = 128

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("window must be at least 1")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    A piece holds ``length`` tokens of ``doc_id`` from token index ``start``, placed at ``offset``
    in ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers. ``doc_tokens`` is
    the full document length, including the end-of-document token. No tokens are dropped.

    There is no shuffle: each partition is packed in row order, a few megabytes at a time, and
    only its last sequence may be short. Sequence ids increase in that order but have gaps
    between partitions. ``tokenizer_file`` only needs to exist on the driver.

    Rows are not deduplicated, so a document repeated in a data mix is packed each time with its
    own ``row_id``. A null or empty text yields only the end-of-document token. Rows with a null
    ``doc_id`` are skipped, extra columns are not read, and empty input produces no pieces.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        buffer = _TokenBuffer(
            packing, first_sequence=TaskContext.get().partitionId() << 33
        )
        for rows in slice_text_batches(batches):
            buffer.extend(
                rows, tokenizer_broadcast.value["encoder"].encode(rows["text"])
            )
            yield buffer.take(buffer.cuts()[:-1])
        yield buffer.take(buffer.cuts())

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    indexed_texts = texts.withColumn("row_id", F.monotonically_increasing_id())
    return indexed_texts.filter("doc_id IS NOT NULL").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``length``, piece ``offsets`` and token ``ids``.

    A sequence is padded to ``window`` with ``pad_id`` unless its length is a power of two.
    Materialize ``pieces`` first: repacking shuffled input could produce different cuts.
    """
    length = F.col("length")
    is_power_of_two = length.bitwiseAND(length - 1) == 0
    size_bytes = (
        F.when(is_power_of_two, length).otherwise(window) * _TOKEN_ID_BYTES
    ).cast("int")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(token_ids, size_bytes, padding).alias("ids"),
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Select the cut ``positions`` that minimize padding plus penalties, always including the last.

    Padding is the sequence count times ``window`` minus the fixed token count, so a cut costs
    ``window`` plus its penalty plus the minimum cost of any reachable earlier cut. A monotonic
    queue provides that minimum in constant time. Ties are broken in favor of the later cut.
    Adjacent positions must be at most ``window`` apart.
    """
    reachable = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties, strict=True):
        while reachable[0][1] < position - window:
            reachable.popleft()
        cost, predecessors[position] = reachable[0]
        cost += window + penalty
        while reachable[-1][0] >= cost:
            reachable.pop()
        reachable.append((cost, position))
    cuts = [reachable[-1][1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[-2::-1]


class _TokenBuffer:
    """Buffers a partition's tokens until they are packed. Positions are relative to its start."""

    def __init__(self, packing: PackingSettings, first_sequence: int):
        self._packing = packing
        self._next_sequence = first_sequence
        self._ids = np.zeros(0, "<u4")
        self._sentence_ends = np.zeros(0, np.int64)
        self._docs = {
            name: np.zeros(0, np.int64)
            for name in ("doc_id", "row_id", "tokens", "end")
        }

    def extend(self, rows: pa.RecordBatch, encoded: EncodedBatch) -> None:
        token_ids, text_ends, sentence_ends = encoded
        token_counts = np.diff(text_ends, prepend=0) + 1
        docs = {
            "doc_id": rows["doc_id"].to_numpy(),
            "row_id": rows["row_id"].to_numpy(),
            "tokens": token_counts,
            "end": len(self._ids) + np.cumsum(token_counts),
        }
        interior_ends = sentence_ends[~np.isin(sentence_ends, [0, *text_ends])]
        interior_ends += len(self._ids) + np.searchsorted(text_ends, interior_ends)
        self._sentence_ends = np.append(self._sentence_ends, interior_ends)
        self._docs = {
            name: np.append(self._docs[name], values) for name, values in docs.items()
        }
        self._ids = np.append(
            self._ids, np.insert(token_ids, text_ends, self._packing.end_id)
        )

    def cuts(self) -> list[int]:
        packing = self._packing
        doc_ends = self._docs["end"]
        boundaries = np.sort(np.concatenate([[0], self._sentence_ends, doc_ends]))
        step = min(_FORCED_CUT_STEP, packing.window)
        forced_counts = np.maximum(np.diff(boundaries) - 1, 0) // step
        forced_cuts = np.repeat(boundaries[:-1], forced_counts) + step * concat_ranges(
            1, forced_counts
        )
        penalties = np.repeat(
            [0, packing.sentence_penalty, packing.truncation_penalty],
            [len(doc_ends), len(self._sentence_ends), len(forced_cuts)],
        )
        positions = np.concatenate([doc_ends, self._sentence_ends, forced_cuts])
        positions, first_indices = np.unique(positions, return_index=True)
        return find_optimal_cuts(
            positions.tolist(), penalties[first_indices].tolist(), packing.window
        )

    def take(self, cuts: list[int]) -> pa.RecordBatch:
        """Remove the sequences that end at ``cuts`` and return their pieces."""
        docs = self._docs
        sequence_starts = np.array([0, *cuts])
        n_consumed = sequence_starts[-1]
        is_complete = docs["end"] <= n_consumed
        bounds = np.union1d(sequence_starts, docs["end"][is_complete])
        starts = bounds[:-1]
        doc_indices = np.searchsorted(docs["end"], starts, side="right")
        sequence_indices = np.searchsorted(sequence_starts, starts, side="right") - 1
        buffers = map(
            pa.py_buffer,
            [(bounds * _TOKEN_ID_BYTES).astype(np.int32), self._ids[:n_consumed]],
        )
        pieces = {
            "sequence_id": self._next_sequence + sequence_indices,
            "offset": starts - sequence_starts[sequence_indices],
            "doc_id": docs["doc_id"][doc_indices],
            "row_id": docs["row_id"][doc_indices],
            "start": starts - (docs["end"] - docs["tokens"])[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": docs["tokens"][doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers]),
        }
        self._next_sequence += len(cuts)
        self._ids = self._ids[n_consumed:].copy()
        self._sentence_ends = (
            self._sentence_ends[self._sentence_ends > n_consumed] - n_consumed
        )
        self._docs = {name: values[~is_complete] for name, values in docs.items()}
        self._docs["end"] -= n_consumed
        return pa.record_batch(pieces)
