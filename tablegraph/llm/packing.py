"""Pack examples into training sequences subject to token, segment and loss-token limits.

Sequences are filled using the dot-product heuristic for vector bin packing (Panigrahy, Talwar,
Uyeda and Wieder, "Heuristics for vector bin packing", 2011): among the pieces that fit, pick the
one whose demand best matches the remaining capacity, with each resource normalized by its limit.
If splitting is enabled and no piece fits, the gap is filled with a prefix of the best-matching
piece.

Each task packs its own partition, choosing from a buffer that it refills as it goes. There is no
shuffle, memory use is bounded, and only a task's last few sequences have a limited set of
candidates.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablegraph.errors import PlanError
from tablegraph.llm.arrays import run_offsets
from tablegraph.llm.columns import ColumnOrName, column
from tablegraph.llm.tokenizing import Encoder, load_encoder
from tablegraph.llm.workers import Chunk, Columns, map_chunks
from tablegraph.storage import StoragePath

_CHUNK_BYTES = 4 << 20
_POOL_PIECES = 2048
_OUTPUT_PIECES = 1024

# A sequence ID stores the partition ID in its high bits and a counter in this many low bits.
_PARTITION_SHIFT = 32

_PIECE_SCHEMA = (
    "start bigint, length bigint, doc_tokens bigint, loss_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence. By default, every token may contribute to the loss.

    If ``padding`` is set, an example is split to avoid leaving more than that many padding tokens.
    """

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int | None = None
    padding: int | None = None

    def as_vector(self) -> tuple[int, int, int]:
        loss_tokens = self.tokens if self.loss_tokens is None else self.loss_tokens
        return self.tokens, self.segments, loss_tokens


class _Piece(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[_Piece, _Piece]:
        """Split into the longest prefix within the given limits and the remainder."""
        prompt_tokens = len(self.ids) - self.loss_tokens
        length = int(min(len(self.ids), max_tokens, prompt_tokens + max_loss_tokens))
        head_loss = max(0, length - prompt_tokens)
        tail = self._replace(
            start=self.start + length, loss_tokens=self.loss_tokens - head_loss
        )
        head = self._replace(loss_tokens=head_loss, ids=self.ids[:length])
        return head, tail._replace(ids=self.ids[length:])


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named tokenizer file under ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise PlanError("give the tokenizer's path, or set TOKENIZER_DIR")
    return f"{tokenizer_dir.rstrip('/')}/{name}"


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    prompt: ColumnOrName | None = None,
) -> DataFrame:
    """Tokenize and pack all examples, returning one row per piece.

    An example consists of its ``prompt`` tokens (excluded from the loss), its ``text`` tokens and
    ``end_id``. It is split only if it exceeds a limit by itself or is used to fill a gap larger
    than the allowed ``padding``. Each piece has the example's ``doc_id`` and ``doc_tokens``, its
    ``start`` and ``length`` within the example, its number of trailing ``loss_tokens``, its
    ``sequence_id`` and ``offset``, and its token ``ids`` as little-endian 32-bit integers.

    Null or empty text contributes only ``end_id``. Rows with null IDs and duplicate rows are packed
    normally, once per row. Ties go to the earliest piece. Empty input produces no pieces.
    ``tokenizer`` is the path to a ``tokenizers`` JSON file.
    """
    if min(limits.as_vector()) < 1 or (limits.padding or 0) < 0:
        raise PlanError("every packing limit must be positive")
    spark = examples.sparkSession
    definition = spark.sparkContext.broadcast(StoragePath(spark, tokenizer).read_text())
    text_cols = [
        column(part).cast("string") for part in (prompt, text) if part is not None
    ]
    input_df = examples.select(column(doc_id), *text_cols)
    input_df = input_df.toDF(
        "doc_id", *(f"part{index}" for index in range(len(text_cols)))
    )
    schema = [
        StructField("doc_id", input_df.schema[0].dataType),
        *StructType.fromDDL(_PIECE_SCHEMA),
    ]
    pack_fn = partial(_pack_partition, definition, end_id, limits)
    return map_chunks(input_df, pack_fn, StructType(schema), _CHUNK_BYTES)


def assemble_sequences(pieces: DataFrame, tokens: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``tokens`` and ordered ``segments``."""
    piece_struct = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(concatenated_ids, 4 * tokens, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


def fill_bins(
    demands: np.ndarray,
    capacity: Sequence[int],
    max_unplaced: int = 0,
    split_fn: Callable[[int, np.ndarray], Sequence[int]] | None = None,
) -> Iterator[list[int]]:
    """Yield the item indices of each bin until at most ``max_unplaced`` items remain.

    ``demands`` has one row per resource and one column per item, and every item must fit in an
    empty bin. When nothing else fits, ``split_fn`` is called with the best-matching item's index
    and the remaining capacity, and returns that item's remaining demand.
    """
    limits = np.asarray(capacity)
    normalized = demands / limits[:, None]
    unplaced = np.ones(demands.shape[1], bool)
    while np.count_nonzero(unplaced) > max_unplaced:
        remaining = limits.copy()
        candidates = np.flatnonzero(unplaced)
        bin_items = []
        while len(candidates):
            best = candidates[
                np.argmax((remaining / limits) @ normalized.take(candidates, axis=1))
            ]
            bin_items.append(best)
            unplaced[best] = False
            remaining -= demands[:, best]
            fits = (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            candidates = candidates[fits & unplaced[candidates]]
        if split_fn and len(pending := np.flatnonzero(unplaced)):
            best = pending[
                np.argmax((remaining / limits) @ normalized.take(pending, axis=1))
            ]
            demands[:, best] = split_fn(best, remaining)
            normalized[:, best] = demands[:, best] / limits
        yield bin_items


def _tokenize_into_pieces(
    encoder: Encoder,
    end_id: int,
    capacity: Sequence[int],
    doc_ids: pa.Array,
    *parts: pa.Array,
) -> Iterator[_Piece]:
    max_tokens, _, max_loss_tokens = capacity
    encoded = [encoder.encode(part) for part in parts]
    ids_by_part = [np.split(ids, run_offsets(counts)[1:]) for ids, counts in encoded]
    end_token = np.array([end_id], np.uint32)
    for doc_id, *doc_parts in zip(doc_ids.to_pylist(), *ids_by_part):
        ids = np.concatenate([*doc_parts, end_token], dtype="<u4")
        tail = _Piece(doc_id, 0, len(ids), len(doc_parts[-1]) + 1, ids)
        while len(tail.ids) > max_tokens or tail.loss_tokens > max_loss_tokens:
            head, tail = tail.cut(max_tokens, max_loss_tokens)
            yield head
        yield tail


def _pack_sequences(
    pieces: Iterator[_Piece], limits: PackingLimits
) -> Iterator[list[_Piece]]:
    pool: list[_Piece] = []
    gap_fillers: list[_Piece] = []

    def split_piece(index: int, remaining: np.ndarray) -> Sequence[int]:
        tokens, segments, loss_tokens = remaining
        if tokens > limits.padding and segments and loss_tokens:
            head, pool[index] = pool[index].cut(tokens, loss_tokens)
            gap_fillers.append(head)
        return pool[index].demand

    def drain_pool(max_unplaced: int) -> Iterator[list[_Piece]]:
        demands = np.array([piece.demand for piece in pool]).reshape(-1, 3).T.copy()
        placed: set[int] = set()
        split_fn = None if limits.padding is None else split_piece
        for bin_items in fill_bins(demands, limits.as_vector(), max_unplaced, split_fn):
            placed.update(bin_items)
            yield [pool[item] for item in bin_items] + gap_fillers
            gap_fillers.clear()
        pool[:] = [piece for index, piece in enumerate(pool) if index not in placed]

    for piece in pieces:
        pool.append(piece)
        if len(pool) >= _POOL_PIECES:
            yield from drain_pool(_POOL_PIECES // 2)
    yield from drain_pool(0)


def _pack_partition(
    definition: Broadcast, end_id: int, limits: PackingLimits, chunks: Iterator[Chunk]
) -> Iterator[Columns]:
    encoder = load_encoder(definition.value)
    capacity = limits.as_vector()
    pieces = (
        piece
        for chunk in chunks
        for piece in _tokenize_into_pieces(encoder, end_id, capacity, *chunk)
    )
    column_names = (
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "loss_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    first_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
    rows: list[tuple] = []
    for sequence_id, sequence in enumerate(_pack_sequences(pieces, limits), first_id):
        offset = 0
        for doc_id, start, doc_tokens, loss_tokens, ids in sequence:
            sequence_fields = (sequence_id, offset, ids.tobytes())
            rows.append(
                (doc_id, start, len(ids), doc_tokens, loss_tokens, *sequence_fields)
            )
            offset += len(ids)
        if len(rows) >= _OUTPUT_PIECES:
            yield dict(zip(column_names, zip(*rows)))
            rows = []
    if rows:
        yield dict(zip(column_names, zip(*rows)))
