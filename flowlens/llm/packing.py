"""Packing tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads. A document that is longer than a sequence fills whole
sequences first. What remains is placed online by the sum-of-squares rule: of all fill levels that
still have room, take the one that leaves the smallest sum of squared counts of partly filled
sequences per level, which keeps every level about equally common so that later pieces find a fit.
When a task ends, or too many sequences are open, open ones are merged by cutting their pieces, and
the last remainder is laid out as sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import slices
from flowlens.llm.wordpieces import WordPieces
from flowlens.session import ship_package
from flowlens.sources.tables import read_table

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class SumOfSquares:
    """Open sequences by fill level; a closed sequence is handed to ``emit`` as its list of pieces.

    A piece is (doc_id, start in the document, ids, tokens of the document).
    """

    def __init__(self, capacity: int, max_open: int, emit):
        self.capacity, self.max_open, self.emit = capacity, max_open, emit
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def level_for(self, size: int) -> int:
        """The fill level to place ``size`` tokens at; 0 opens a new sequence."""
        room = self.capacity - size
        now, after = self.counts[:room + 1], self.counts[size:].copy()
        after[-1] = -1  # a full sequence is closed and no longer counts
        change = np.where(now > 0, 2 * (after - now) + 2, np.iinfo(np.int64).max)
        change[-1] += 1 if now[-1] > 0 else 0
        change[0] = 2 * after[0] + 1
        return int(room - np.argmin(change[::-1]))  # of equal choices, the fullest

    def add(self, doc_id, ids: np.ndarray) -> None:
        total = len(ids)
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            self.emit([(doc_id, start, ids[start:start + self.capacity], total)])
        if whole < total:
            self.place([(doc_id, whole, ids[whole:], total)], total - whole)
        if self.counts.sum() > self.max_open:
            self.merge()

    def place(self, pieces: list, size: int) -> None:
        level = self.level_for(size)
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.counts[level] -= 1
        sequence = sequence + pieces
        if level + size == self.capacity:
            self.emit(sequence)
        else:
            self.open[level + size].append(sequence)
            self.counts[level + size] += 1

    def merge(self) -> None:
        """Join all open sequences into full ones; what is left stays open as one sequence."""
        flow: list = []
        room = self.capacity
        for level in sorted(self.open, reverse=True):
            for sequence in self.open[level]:
                for doc_id, start, ids, total in sequence:
                    while len(ids) >= room:
                        self.emit(flow + [(doc_id, start, ids[:room], total)])
                        start, ids, flow, room = start + room, ids[room:], [], self.capacity
                    if len(ids):
                        flow.append((doc_id, start, ids, total))
                        room -= len(ids)
        self.open.clear()
        self.counts[:] = 0
        if flow:
            self.open[self.capacity - room].append(flow)
            self.counts[self.capacity - room] = 1

    def finish(self) -> None:
        """Close everything: the last remainder becomes sequences of falling powers of two."""
        self.merge()
        for level, (sequence,) in list(self.open.items()):
            self.open.clear()
            self.counts[:] = 0
            sizes = [1 << b for b in reversed(range(level.bit_length())) if level >> b & 1]
            for size in sizes:
                part, room = [], size
                while room:
                    doc_id, start, ids, total = sequence.pop(0)
                    part.append((doc_id, start, ids[:room], total))
                    if len(ids) > room:
                        sequence.insert(0, (doc_id, start + room, ids[room:], total))
                    room -= min(room, len(ids))
                self.emit(part)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
                   max_open: int = 1024) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is a tokenizer file, read once where this is called. Each text is encoded whole
    and closed by ``end_id``; a null or empty text is that id alone. Returns one row per piece:
    where it lies in its document and in its sequence, and its ids as little-endian unsigned 32-bit
    integers. Repeated rows are packed once each, and a null doc_id is kept. Nothing is shuffled;
    ids of sequences start with the partition number, so a repeated task gives the same rows when
    its input comes in the same order, as from files.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = WordPieces.of(model.value)
        done: list[list] = []
        packer = SumOfSquares(capacity, max_open, done.append)
        base = TaskContext.get().partitionId() << 40
        written = 0

        def rows():
            nonlocal written
            out = [(d, s, len(i), i.tobytes(), t, base + written + k, o)
                   for k, sequence in enumerate(done)
                   for (d, s, i, t), o in zip(sequence, np.cumsum([0] + [len(p[2]) for p in sequence]).tolist())]
            written += len(done)
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                                                            pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(doc_id, np.append(encoder.encode(text or ""), np.uint32(end_id)))
                if done:
                    yield rows()
        packer.finish()
        if done:
            yield rows()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of 2,048 tokens and describe every piece by a checksum."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, root, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
