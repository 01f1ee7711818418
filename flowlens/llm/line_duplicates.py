"""Removing lines that repeat an earlier line, up to one changed, added or missing word.

Two lines within one word edit become equal when one word is deleted from either or both, so every
line emits its deletion variants as hashed keys and equal keys are joined. Two such lines also share
their first or their last half, so only lines that share a half with another line emit variants.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts, text_buffer
from flowlens.llm.words import Words, mix, powers, seeds
from flowlens.session import job_dir
from flowlens.sources.tables import read_table

# Lines to be removed have so many words; shorter ones ("Yes.", "Chapter 2") repeat by nature.
MIN_REMOVED_WORDS = 5
# From so many words on, a line that differs by one word counts as the same line.
MIN_EDIT_WORDS = 10
_FIRST_HALF, _LAST_HALF, _SAME_PLACE, _SHORTER = seeds(4, 90)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Lines:
    """The lines of a text buffer with the hash of any run of words inside a line."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.bounds = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
        n = len(self.bounds) - 1
        self.rows = np.searchsorted(offsets, self.bounds[:-1], "right") - 1
        self.numbers = np.arange(n) - np.searchsorted(self.rows, self.rows)
        words = Words(data, self.bounds)
        self.sizes = np.bincount(words.rows, minlength=n)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.up, self.down = powers(1 << int(len(words) + 1).bit_length())
        self.total = np.append(np.uint64(0), np.cumsum(words.hashes() * self.up[:len(words)], dtype=np.uint64))

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.down[start]

    def hashes(self) -> np.ndarray:
        return mix(self.run(self.starts, self.ends))

    def halves(self) -> list[np.ndarray]:
        """Keys of the first and last half; the second pair fits a line that is one word shorter."""
        keys = []
        for half in (self.sizes // 2, np.maximum(self.sizes - 1, 0) // 2):
            size = half.astype(np.uint64)
            keys.append(mix(self.run(self.starts, self.starts + half) * _FIRST_HALF + size))
            keys.append(mix(self.run(self.ends - half, self.ends) * _LAST_HALF + size))
        return keys

    def variants(self, line: int, sides: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of a line and their kinds: 0 a word is masked at its place, 1 the line, 2 a word is gone.

        ``sides`` tells which half another line shares: 1 the first, 2 the last; edits lie in the other.
        """
        start, end = self.starts[line], self.ends[line]
        half = (end - start - 1) // 2
        at = np.arange(start + (half if sides == 1 else 0), end - (half if sides == 2 else 0))
        rest = self.run(np.full(len(at), start), at) + self.run(at + 1, np.full(len(at), end)) * self.up[at - start]
        masked = mix(rest * _SAME_PLACE + (at - start).astype(np.uint64))
        whole = self.run(np.array([start]), np.array([end]))
        keys = np.concatenate([masked, mix(whole * _SHORTER), mix(rest * _SHORTER)])
        return keys, np.repeat([0, 1, 2], [len(at), 1, len(at)])


def within_one_edit(one: str, other: str) -> bool:
    """Whether two lines have the same words, up to one changed, added or missing word."""
    a, b = (_WORD.findall(x.encode().lower()) for x in (one, other))
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _read_lines(part: pa.RecordBatch) -> dict:
    lines = Lines(*text_buffer(part.column("text")))
    long = np.flatnonzero(lines.sizes)
    halves = np.stack([h[long] for h in lines.halves()], axis=1).astype(np.uint64).view(np.int64)
    near = lines.sizes[long] >= MIN_EDIT_WORDS
    offsets = np.append(0, np.cumsum(near * 4)).astype(np.int32)
    return {"doc_id": part.column("doc_id").take(pa.array(lines.rows[long])), "line": pa.array(lines.numbers[long]),
            "n_words": pa.array(lines.sizes[long]), "hash": _longs(lines.hashes()[long]),
            "halves": pa.ListArray.from_arrays(pa.array(offsets), pa.array(halves[near].ravel()))}


def _emit_variants(part: pa.RecordBatch) -> dict:
    data, offsets = text_buffer(part.column("text"))
    lines = Lines(data, offsets)
    hashes = lines.hashes().view(np.int64)
    first = np.searchsorted(lines.rows, np.arange(part.num_rows + 1))
    out = {k: [] for k in ("doc_id", "line", "content", "keys", "kinds")}
    for row, (doc_id, wanted) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("wanted").to_pylist())):
        for w in wanted:
            line = first[row] + w["line"]
            if line < first[row + 1] and hashes[line] == w["hash"]:
                keys, kinds = lines.variants(line, w["sides"])
                content = data[lines.bounds[line]:lines.bounds[line + 1]].tobytes().decode()
                for k, v in zip(out, (doc_id, w["line"], content, keys.view(np.int64), kinds)):
                    out[k].append(v)
    types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return {k: pa.array(v, t) for (k, v), t in zip(out.items(), types)}


def _verify(part: pa.RecordBatch) -> dict:
    pairs = zip(part.column("content").to_pylist(), part.column("other").to_pylist())
    near = pa.array([within_one_edit(a, b) for a, b in pairs], pa.bool_())
    return {"doc_id": part.column("doc_id").filter(near), "line": part.column("line").filter(near)}


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that repeat an earlier line: columns doc_id, line, hash and n_words.

    Lines are numbered from 0 and ordered by doc_id, then number; words are compared without case
    and punctuation. A line goes if any earlier line has the same words or, from ten words on, the
    same up to one changed, added or missing word, whether that earlier line itself stays or not.
    Lines without words never go. Rows without doc_id or text have no part in it, and rows that
    repeat a doc_id and text count as one document. Of different texts with one doc_id, a line that
    stands at the same number in both isn't a repeat; ``hash`` tells which text's line is meant.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "line_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).dropna()
    (map_texts(texts, _read_lines, "doc_id bigint, line bigint, n_words bigint, hash bigint, halves array<bigint>")
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")
    place = F.struct("doc_id", "line")
    (lines.groupBy("hash", "n_words").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")

    halves = distinct.select("first", "hash", F.posexplode("halves").alias("side", "half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select("half")
    wanted = (halves.join(shared, "half").groupBy("first", "hash")
              .agg(F.bit_or(F.when(F.col("side") % 2 == 0, 1).otherwise(2)).alias("sides"))
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "hash", "sides")).alias("wanted")))
    (map_texts(texts.join(wanted, "doc_id"), _emit_variants,
               "doc_id bigint, line bigint, content string, keys array<bigint>, kinds array<bigint>")
     .dropDuplicates(["doc_id", "line"]).write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    variants = (near.select(place.alias("own"), F.explode(F.arrays_zip("keys", "kinds")).alias("v"))
                .select("own", "v.keys", "v.kinds"))
    earliest = [F.min(F.when(F.col("kinds") == kind, F.col("own"))).alias(f"first_{kind}") for kind in (0, 1, 2)]
    met = variants.groupBy("keys").agg(*earliest, F.min("own").alias("low"), F.max("own").alias("high")).where("low != high")
    partner = F.when(F.col("kinds") == 0, F.col("first_0")).when(F.col("kinds") == 1, F.col("first_2")).otherwise(F.col("first_1"))
    pairs = variants.join(met, "keys").select("own", partner.alias("earlier")).where("earlier < own").distinct()
    contents = near.select(place.alias("own"), "content")
    compared = (pairs.join(contents, "own")
                .join(contents.select(F.col("own").alias("earlier"), F.col("content").alias("other")), "earlier")
                .select("own.doc_id", "own.line", "content", "other"))
    edited = map_texts(compared, _verify, "doc_id bigint, line bigint", text="content").distinct()

    gone = edited.select(place.alias("first"), F.lit(True).alias("edited"))
    repeated = (distinct.join(gone, "first", "left").where("edited or first != last")
                .select("hash", "n_words", "first", F.coalesce("edited", F.lit(False)).alias("edited")))
    return (lines.join(repeated, ["hash", "n_words"]).where(F.col("edited") | (place != F.col("first")))
            .select("doc_id", "line", "hash", "n_words").distinct())


def _without_lines(part: pa.RecordBatch) -> dict:
    texts, own = part.column("text").to_pylist(), Lines(*text_buffer(part.column("text")))
    hashes, first = own.hashes().view(np.int64), np.searchsorted(own.rows, np.arange(part.num_rows))
    for row, gone in enumerate(part.column("gone").to_pylist()):
        if gone:
            lines, gone = texts[row].split("\n"), {(g["line"], g["hash"]) for g in gone}
            texts[row] = "\n".join(x for i, x in enumerate(lines)
                                   if first[row] + i >= len(hashes) or (i, hashes[first[row] + i]) not in gone)
    return {"fields": part.column("fields"), "text": pa.array(texts, pa.string()), "gone": part.column("gone")}


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_REMOVED_WORDS) -> DataFrame:
    """``docs`` without its repeated lines of ``min_words`` or more; a document that loses words and keeps none goes.

    The columns stay as they are.
    """
    gone = (repeated_lines(docs).where(F.col("n_words") >= min_words).groupBy(F.col("doc_id").alias("_id"))
            .agg(F.collect_list(F.struct("line", "hash")).alias("gone")))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("fields")
    joined = docs.select(others, F.col("text").cast("string")).join(gone, F.col("fields.doc_id") == F.col("_id"), "left")
    schema = joined.select("fields", "text", "gone").schema
    kept = map_texts(joined, _without_lines, schema).where(F.col("gone").isNull() | F.col("text").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"))
    return kept.select(*[F.col("text") if c == "text" else F.col(f"fields.`{c}`") for c in docs.columns])


def repeated_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the documents table: its lines, and which of them repeat an earlier line."""
    docs = read_table(spark, root, "documents")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("repeated"))
    counts = docs.select("doc_id", F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"))
    return counts.join(gone, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("bigint").alias("n_repeated"), "repeated")
