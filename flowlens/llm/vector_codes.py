"""Compressing vectors to one byte per part: product codes with exact nearest codebook entries.

Vectors become integers and are cut into equal parts. Every part position has a codebook of at most
64 entries, and a vector is stored as the index of the nearest entry for each of its parts. The
nearest entry is found by slicing and intersecting: each dimension keeps the entries' coordinates in
order, with a 64-bit mask of the entries before each place. A radius known to reach some entry
selects one slice per dimension; the slices' masks, ANDed, leave the few entries that can be nearest,
and only these are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import cut_lineage, ship_package
from flowlens.sources.tables import read_table

PARTS = 16
ENTRIES = 64        # one bit each in a mask, so 64 is also the most a codebook can hold
SCALE = 256         # integer steps per unit
LIMIT = 1 << 24     # larger components are held at this size, so that squared distances stay exact
BLOCK_VALUES = 1 << 20   # components measured at once
LABEL_SALTS = 16    # tasks over which the rows of one label may spread


class Codebooks(NamedTuple):
    """``entries`` (parts × entries × places) for vectors of ``width`` components, ``scale`` steps per unit."""

    entries: np.ndarray
    width: int
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class SliceIndex:
    """The codebook of one part position, arranged for finding nearest entries."""

    def __init__(self, entries: np.ndarray):
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries = entries
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        self.order = order.T.copy()
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.zeros((entries.shape[1], len(entries) + 1), np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=self.before[:, 1:])

    def _distance(self, x: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((x - self.entries[entry]) ** 2).sum(axis=1)

    def _reach(self, x: np.ndarray) -> np.ndarray:
        """A radius around each row that holds an entry: the nearest of those next to it in some dimension."""
        best = None
        for d, coordinates in enumerate(self.sorted):
            place = np.minimum(np.searchsorted(coordinates, x[:, d]), len(coordinates) - 1)
            distance = self._distance(x, self.order[d][place])
            best = distance if best is None else np.minimum(best, distance)
        return np.ceil(np.sqrt(best)).astype(np.int64)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row (the lowest index of equals) and its squared distance."""
        radius = self._reach(x)
        masks = np.full(len(x), ~np.uint64(0))
        for d, coordinates in enumerate(self.sorted):
            low = np.searchsorted(coordinates, x[:, d] - radius, "left")
            high = np.searchsorted(coordinates, x[:, d] + radius, "right")
            masks &= self.before[d][high] ^ self.before[d][low]
        entry, error = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
        rows = np.arange(len(x))
        while len(rows):
            lowest = masks & (~masks + np.uint64(1))
            candidate = np.log2(lowest.astype(float)).astype(np.int64)
            distance = self._distance(x[rows], candidate)
            better = distance < error[rows]
            entry[rows[better]], error[rows[better]] = candidate[better], distance[better]
            masks ^= lowest
            rows, masks = rows[masks != 0], masks[masks != 0]
        return entry, error


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    return vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf")))


def _integers(values: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Integer vectors as rows × parts × places; the last part is filled up with zeros."""
    x = np.clip(np.floor(values.astype(float) * scale), -LIMIT, LIMIT).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def _blocks(batch: pa.RecordBatch, column: int, parts: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded runs of a batch's rows with their integer vectors."""
    if not batch.num_rows:
        return
    width = len(batch.column(column)[0])
    step = max(1, BLOCK_VALUES // width)
    for start in range(0, batch.num_rows, step):
        block = batch.slice(start, step)
        values = block.column(column).flatten().to_numpy(zero_copy_only=False)
        yield block, _integers(values.reshape(block.num_rows, width), parts, scale)


def _first_entries(usable: DataFrame, key: str, vector: str, entries: int) -> list[list[float]]:
    return [r[0] for r in usable.orderBy(key, vector).select(vector).limit(entries).collect()]


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = 2, scale: int = SCALE) -> Codebooks:
    """Codebooks fitted on every usable vector.

    They start from the vectors with the smallest keys, nulls first (repeated keys: the smaller vector first).
    Each round replaces every entry by the rounded-down mean of the parts nearest to it; an entry
    that is nearest to none stays. Vectors must have the length of the first one; ``encode_vectors``
    drops others. With fewer vectors than entries, every vector is an entry; without any, the
    codebooks are empty.
    """
    usable = usable_vectors(vectors, vector)
    first = _first_entries(usable, key, vector, entries)
    if not first:
        return Codebooks(np.zeros((parts, 0, 1), np.int64), 0, scale)
    width = len(first[0])
    usable = usable.where(F.size(vector) == width)
    if any(len(v) != width for v in first):
        first = _first_entries(usable, key, vector, entries)
    codebooks = Codebooks(_integers(np.array(first), parts, scale).transpose(1, 0, 2), width, scale)
    ship_package(vectors.sparkSession)
    for _ in range(rounds):
        codebooks = _moved(usable.select(vector), codebooks)
    return codebooks


def _moved(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Codebooks after one round. Every task adds up its own parts, so a row per entry and task is shuffled."""
    parts, entries, places = codebooks.entries.shape

    def add_up(batches):
        indexes = [SliceIndex(e) for e in codebooks.entries]
        sums, counts = np.zeros((parts, entries, places), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, x in _blocks(batch, 0, parts, codebooks.scale):
                for p, index in enumerate(indexes):
                    entry, _ = index.nearest(x[:, p])
                    counts[p] += np.bincount(entry, minlength=entries)
                    np.add.at(sums[p], entry, x[:, p])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    totals = (vectors.mapInArrow(add_up, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
              .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(places)]).alias("sums")))
    moved = codebooks.entries.copy()
    for row in totals.collect():    # one row per codebook entry
        moved[row.part, row.entry] = np.array(row.sums) // row.n
    return codebooks._replace(entries=moved)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding",
                   keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep``, code (binary, one entry index per part) and error (squared distance, in steps).

    Vectors that are null, empty, not finite or of another length than the codebooks' are dropped.
    Repeated rows are encoded one by one.
    """
    parts = len(codebooks.entries)
    usable = usable_vectors(vectors, vector).where(F.size(vector) == codebooks.width).select(*keep, vector)
    schema = usable.select(*keep, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    ship_package(vectors.sparkSession)

    def encode(batches):
        indexes = [SliceIndex(e) for e in codebooks.entries]
        for batch in batches:
            for block, x in _blocks(batch, len(keep), parts, codebooks.scale):
                codes, error = np.zeros((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
                for p, index in enumerate(indexes):
                    codes[:, p], distance = index.nearest(x[:, p])
                    error += distance
                code = pa.array([row.tobytes() for row in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], code, pa.array(error)], schema.names)

    return usable.mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``codes`` with a column decoded: the vector that each code stands for (the middle of its steps)."""
    ship_package(codes.sparkSession)
    schema = codes.select("*", F.array(F.lit(0.0)).alias("decoded")).schema
    at = codes.columns.index("code")

    def decode(batches):
        for batch in batches:
            code = np.array([np.frombuffer(c, np.uint8) for c in batch.column(at).to_pylist()], np.int64)
            if len(code):
                values = codebooks.entries[np.arange(code.shape[1]), code].reshape(len(code), -1)[:, :codebooks.width]
                decoded = pa.array(list((values + 0.5) / codebooks.scale))
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], schema.names)

    return codes.mapInArrow(decode, schema)


def error_by_label(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error summed over rows of an equal label (nulls are one label).

    Sums are taken per task first. Each is then copied to LABEL_SALTS keys over which the label's
    rows are spread, so one frequent label doesn't fall to one task.
    """
    sums = (codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1)))))
    salted = codes.withColumn("_own", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_SALTS)).cast("int"))
    return (salted.join(sums, F.col("label").eqNullSafe(F.col("_label")) & (F.col("_own") == F.col("_salt")))
            .drop("_label", "_own", "_salt"))


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """vec_id, code (hex), error, label_error and codebooks_sha256 of every usable row of ``embeddings``."""
    vectors = read_table(spark, sf_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    codes = cut_lineage(encode_vectors(vectors, codebooks, keep=("vec_id", "label")))
    return error_by_label(codes).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                        F.lit(codebooks.digest()).alias("codebooks_sha256"))
