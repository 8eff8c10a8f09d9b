"""Hierarchical packing of documents into training sequences of several context sizes.

Each document is assigned to the shortest tier that fits it; longer documents are first split into full
sequences of the longest tier. Tiers are packed longest first using best-fit decreasing, and remaining
capacity is filled from the shorter tiers, splitting a document when none fits whole. Finally, each
tier's sequences are grouped into training steps of similar attention cost, so that no device sits idle.

Each task packs its own partition, one bounded token pool at a time. There is no shuffle, each text is
tokenized once, and at most one sequence per pool needs padding.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.texts import chunk_batches
from millrace.llm.tokenizing import (
    TOKEN_ID,
    Encoder,
    broadcast_vocabulary,
    get_worker_encoder,
)

_NUMBER_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)
_IDS_PER_TASK = 2**32


class Piece(NamedTuple):
    """A contiguous token span of one document; pieces sort by length."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


@dataclass
class PackedSequence:
    """A training sequence that is being filled."""

    tier: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length

    @property
    def gap(self) -> int:
        return self.tier - self.used

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    tiers: Sequence[int] = (256, 512, 1024),
    eos_id: int = 0,
    step_tokens: int = 8192,
    pool_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` to each document and pack the tokens, returning one row per piece.

    Columns: ``doc_id``; the piece's ``start`` in its document and ``length``; ``doc_tokens``; its
    ``sequence_id`` and ``offset`` in that sequence; the sequence's context size ``tier``; ``step_id``,
    shared by sequences of one tier totalling up to ``step_tokens``; and ``token_ids``, as little-endian
    unsigned 32-bit integers. Sequence and step ids are unique but not consecutive.

    A null or empty text yields only the EOS token, and texts are never truncated. Every row is treated
    as a document, including duplicates and rows with a null id. Other columns are ignored.
    Ties are broken by ``doc_id`` and text, so the output is deterministic for a given partitioning.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("Packing needs at least one tier, and tiers must be positive")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        for doc_ids, tokens, lengths in _iter_token_pools(
            batches, get_worker_encoder(vocabulary), eos_id, pool_tokens
        ):
            sequences = pack_lengths(lengths.tolist(), tiers)
            yield _build_piece_batch(
                balance_steps(sequences, step_tokens), next_id, doc_ids, tokens, lengths
            )
            next_id += len(sequences)
        pa.default_memory_pool().release_unused()

    numeric_schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", *_NUMBER_COLUMNS)
    )
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, f"{numeric_schema}, token_ids binary"
    )


def pack_lengths(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack documents of the given lengths into sequences, leaving at most one partially filled."""
    sizes = sorted(set(tiers), reverse=True)
    sequences, pending = [], []
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, sizes[0]):
            pending.append(Piece(min(sizes[0], length - start), doc_index, start))
    pending.sort()
    for tier, shorter_tier in zip(sizes, [*sizes[1:], 0]):
        split_index = bisect_left(pending, (shorter_tier + 1,))
        tier_pieces = pending[split_index:]
        pending = pending[:split_index]
        sequences += _fill_gaps(
            _pack_best_fit(tier_pieces, tier), pending, shorter_tier
        )
    return sequences


def balance_steps(
    sequences: Iterable[PackedSequence], step_tokens: int
) -> list[tuple[PackedSequence, ...]]:
    """Group sequences of the same tier and similar attention cost into training steps."""
    ordered = sorted(
        sequences,
        key=lambda sequence: (sequence.tier, sequence.attention_cost),
        reverse=True,
    )
    by_tier = groupby(ordered, lambda sequence: sequence.tier)
    return [
        step
        for tier, group in by_tier
        for step in batched(group, max(1, step_tokens // tier))
    ]


def _pack_best_fit(pieces: list[Piece], tier: int) -> list[PackedSequence]:
    sequences: list[PackedSequence] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(pieces):
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index < len(gaps):
            index = gaps.pop(gap_index)[1]
        else:
            index = len(sequences)
            sequences.append(PackedSequence(tier))
        sequences[index].add(piece)
        insort(gaps, (sequences[index].gap, index))
    return sequences


def _fill_gaps(
    sequences: list[PackedSequence], pending: list[Piece], shorter_tier: int
) -> list[PackedSequence]:
    """Fill sequences from the sorted ``pending`` pieces, unpacking the emptiest sequence when those run out.

    Modifies ``pending`` in place; any remaining pieces fit the shorter tier.
    """
    unfilled = sorted(sequences, key=lambda sequence: sequence.used)
    filled = []
    while unfilled:
        sequence = unfilled.pop()
        while sequence.gap and (pending or unfilled):
            if not pending:
                pending += sorted(unfilled.pop(0).pieces)
            piece = pending.pop(max(bisect_left(pending, (sequence.gap + 1,)) - 1, 0))
            if piece.length > sequence.gap:
                piece, remainder = piece.cut(sequence.gap)
                insort(pending, remainder)
            sequence.add(piece)
        filled.append(sequence)
        if not unfilled and pending and pending[-1].length > shorter_tier:
            unfilled.append(PackedSequence(sequence.tier))
    return filled


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, concatenated tokens, document lengths) for pools of about ``pool_tokens`` tokens."""
    chunks = chunk_batches(batches, size=2**20)
    while True:
        doc_ids, tokens, lengths = [], [], []
        for chunk in chunks:
            token_ids, offsets = encoder.encode(chunk["text"])
            doc_ids += chunk["doc_id"].to_pylist()
            tokens.append(np.insert(token_ids, offsets[1:], eos_id))
            lengths.append(np.diff(offsets) + 1)
            if sum(map(len, tokens)) >= pool_tokens:
                break
        if not doc_ids:
            return
        yield pa.array(doc_ids, pa.int64()), np.concatenate(tokens), np.concatenate(
            lengths
        )


def _build_piece_batch(
    steps: list[tuple[PackedSequence, ...]],
    first_id: int,
    doc_ids: pa.Array,
    tokens: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    rows = []
    doc_indices = []
    token_ids = []
    sequence_id = first_id
    doc_offsets = lengths_to_offsets(lengths)
    for step in steps:
        step_id = sequence_id
        for sequence in step:
            offset = 0
            for length, doc_index, start in sequence.pieces:
                rows.append(
                    (
                        start,
                        length,
                        lengths[doc_index],
                        sequence_id,
                        offset,
                        sequence.tier,
                        step_id,
                    )
                )
                doc_indices.append(doc_index)
                token_ids.append(
                    tokens[doc_offsets[doc_index] + start :][:length]
                    .astype(TOKEN_ID, copy=False)
                    .tobytes()
                )
                offset += length
            sequence_id += 1
    numeric_columns = dict(zip(_NUMBER_COLUMNS, np.array(rows, np.int64).T))
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **numeric_columns, "token_ids": token_ids}
    )
