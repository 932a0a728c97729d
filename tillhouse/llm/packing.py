"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A packer keeps a bounded number of sequences open. Each piece goes into the open sequence with the
tightest fit, found through a bitset indexed by free space. When none has room and the limit is
reached, the fullest is closed (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is Better
than First", 2001).

Pieces are hash-partitioned into lanes, each with its own packer. A lane is processed in batches
(waves) sorted by descending length, so that short pieces fill the gaps left by long ones.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import batch_by_size
from tillhouse.llm.documents import doc_id, unique_column_name, utf8_bytes
from tillhouse.llm.execution import WorkerLocal, prepare_session, checkpoint_to_scratch
from tillhouse.llm.tokens import ID_BYTES, TextEncoder, pack_ids

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
WAVES_PER_LANE = 8
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_IDS_PER_BATCH = 1 << 20


def tokenize_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in
    the document), ``length`` and ``token_ids``. Null or empty text yields only ``end_id``. Every row
    produces its own pieces, including duplicate rows and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    prepare_session(documents_df.sparkSession)
    encoder = WorkerLocal(
        partial(TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return documents_df.select(doc_id(), utf8_bytes("text")).mapInArrow(
        partial(_tokenize_batches, encoder, end_id, capacity), PIECE_SCHEMA
    )


def _tokenize_batches(
    encoder: WorkerLocal[TextEncoder],
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_pieces() -> Iterator[tuple]:
        for document_ids, texts in (batch.columns for batch in batches):
            for document_id, encoded_text in zip(
                document_ids.to_pylist(), encoder.get().encode(texts)
            ):
                token_ids = encoded_text + pack_ids([end_id])
                for piece_index, start in enumerate(
                    range(0, len(token_ids) // ID_BYTES, capacity)
                ):
                    piece = token_ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                    yield document_id, piece_index, start, len(piece) // ID_BYTES, piece

    for rows in batch_by_size(iter_pieces(), lambda piece: piece[3], _IDS_PER_BATCH):
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), _PIECE_TYPES)
        ]
        yield pa.record_batch(
            columns, ["doc_id", "piece", "start", "length", "token_ids"]
        )


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``open_bins`` sequences open at a time."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._spaces = (
            0  # Bit n is set while an open sequence has exactly n tokens free.
        )
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and the piece's offset within it."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        if candidate_bits := self._spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            sequence_id = self._take(free_space)
        else:
            if self._open == self._open_bins and length < self._capacity:
                self._take(_lowest_set_bit(self._spaces))
            free_space = self._capacity
            sequence_id = self._opened
            self._opened += 1
        if free_space > length:
            self._by_space[free_space - length].append(sequence_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return sequence_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return sequence_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 4096, open_bins: int = 4096
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Pieces are contiguous from offset 0.

    ``pieces_df`` requires ``doc_id``, ``piece`` and a ``length`` of at most ``capacity``; a null length counts
    as zero. The assignment depends only on those columns, not on how the input is partitioned. Duplicate
    rows are packed separately. Sequence ids are unique, but not consecutive.
    """
    if open_bins < 1:
        raise ValueError("At least one sequence must be open.")
    prepare_session(pieces_df.sparkSession)
    checkpointed_df = checkpoint_to_scratch(pieces_df.drop("sequence_id", "offset"))
    # Only pieces over half the capacity force a new sequence, so a wave can hold more than open_bins pieces.
    num_waves = max(1, -(-checkpointed_df.count() // (2 * open_bins)))
    num_lanes = -(-num_waves // WAVES_PER_LANE)
    wave_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_waves))
    lane_col = unique_column_name(checkpointed_df, "lane")
    return (
        checkpointed_df.withColumn(lane_col, wave_id % num_lanes)
        .repartition(lane_col)
        .sortWithinPartitions(lane_col, wave_id, desc("length"), "doc_id", "piece")
        .mapInArrow(
            partial(_pack_batches, capacity, open_bins, num_lanes),
            StructType(list(checkpointed_df.schema))
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
    )


def _pack_batches(
    capacity: int, open_bins: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer, current_lane = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for lane, length in zip(
            batch.columns[-1].to_pylist(), batch["length"].to_pylist()
        ):
            if lane != current_lane:
                packer = BestFitPacker(capacity, open_bins)
                current_lane = lane
            local_sequence_id, offset = packer.place(length or 0)
            sequence_ids.append(local_sequence_id * lanes + lane)
            offsets.append(offset)
        columns = [
            *batch.columns[:-1],
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        yield pa.record_batch(
            columns, [*batch.schema.names[:-1], "sequence_id", "offset"]
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``token_ids`` and start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x)
        ).alias("token_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
