"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of ten words. Their hashes, a small sorted set, go to every
task, which slides the same windows over whole documents, checks each hit word by word and marks
the words it covers. A benchmark too large to send at once is taken in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from flowlens.llm.batches import map_texts, text_buffer
from flowlens.llm.words import LOWER, Words, windows
from flowlens.session import cut_lineage
from flowlens.sources.tables import read_table

WINDOW = 10
# Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 16_000_000


def _words_of(words: Words, at: int, size: int) -> list[bytes]:
    lower = LOWER[words.data[words.starts[at]:words.ends[at + size - 1]]].tobytes()
    base = words.starts[at]
    return [lower[a - base:b - base] for a, b in zip(words.starts[at:at + size], words.ends[at:at + size])]


class WindowIndex:
    """The windows of a block of items: per window length, sorted hashes with their items and words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
        words = Words(data, offsets)
        hashes, counts = words.hashes(), np.bincount(words.rows, minlength=len(items))
        entries: dict[tuple, set[str]] = {}
        for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
            found, at = windows(hashes, words.rows, length)
            own = (counts[words.rows[at]] == length) | (length == size)
            for h, i in zip(found[own].tolist(), at[own].tolist()):
                entries.setdefault((length, h, *_words_of(words, i, length)), set()).update({items[words.rows[i]][0]} - {None})
        self.by_hash: dict[tuple[int, int], list] = {}
        for (length, h, *text), names in entries.items():
            self.by_hash.setdefault((length, h), []).append((text, names))
        self.sets = {n: np.array(sorted(h for k, h in self.by_hash if k == n), np.uint64)
                     for n in {k for k, _ in self.by_hash}}

    def hits(self, words: Words, hashes: np.ndarray):
        """(first word, length, item names) of every window of ``words`` that is an item's window."""
        for length, known in self.sets.items():
            found, at = windows(hashes, words.rows, length)
            near = np.searchsorted(known, found)
            equal = np.flatnonzero(known[np.minimum(near, len(known) - 1)] == found)
            for h, i in zip(found[equal].tolist(), at[equal].tolist()):
                for text, names in self.by_hash[length, h]:
                    if _words_of(words, i, length) == text:
                        yield i, length, names


def _scan(docs: DataFrame, items: list[tuple[str | None, str]], size: int, last: bool) -> DataFrame:
    """Add what one block of items hits; after the last block, settle what the hits cover."""
    index = docs.sparkSession.sparkContext.broadcast(WindowIndex(items, size))
    fields = docs.schema["fields"].dataType

    def kernel(part: pa.RecordBatch) -> dict:
        data, offsets = text_buffer(part.column("text"))
        words = Words(data, offsets)
        counts = np.bincount(words.rows, minlength=part.num_rows)
        first = np.cumsum(counts) - counts
        names, spans = [set(x) for x in part.column("items").to_pylist()], part.column("spans").to_pylist()
        for at, length, found in index.value.hits(words, words.hashes()):
            row = words.rows[at]
            names[row] |= found
            spans[row] += [int(at - first[row]), int(at - first[row] + length)]
        items = pa.array([sorted(x) for x in names], pa.list_(pa.string()))
        kept = {"fields": part.column("fields"), "items": items}
        if not last:
            return kept | {"text": part.column("text"), "spans": pa.array(spans, pa.list_(pa.int64()))}
        texts, hits = _cut(part.column("text").to_pylist(), spans)
        return kept | {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                       "n_hit": pa.array(hits, pa.int64())}

    schema = StructType().add("fields", fields).add("items", ArrayType(StringType())).add("text", "string")
    schema = schema.add("n_words", "long").add("n_hit", "long") if last else schema.add("spans", ArrayType(LongType()))
    return map_texts(docs, kernel, schema)


def _cut(texts: list, spans: list[list[int]]) -> tuple[list, list[int]]:
    """Texts without the words in their spans (first word, end, ...), and how many words those are."""
    hits = [0] * len(texts)
    for row in (r for r, s in enumerate(spans) if s):
        data = np.frombuffer(texts[row].encode(), np.uint8)
        words = Words(data, np.array([0, len(data)]))
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, spans[row][::2], 1)
        np.add.at(change, spans[row][1::2], -1)
        inside = np.cumsum(change[:-1]) > 0
        hits[row] = int(inside.sum())
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        kept, at = [], 0
        for begin, end in zip(edges[::2], edges[1::2]):
            kept.append(data[at:words.starts[begin]].tobytes())
            at = words.ends[end - 1]
        texts[row] = (b"".join(kept) + data[at:].tobytes()).decode()
    return texts, hits


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Match documents (doc_id, text) with benchmark items (item_id, text).

    Words are runs of letters A-Z without regard to case, digits and non-ASCII characters. An item's
    windows are all its runs of ``size`` words; a shorter item is one window and one without words
    has none. Returns per row of ``docs``: fields (the row's other columns and doc_id, as a struct),
    text (without the hit words), n_words, n_hit (words inside any window) and items (sorted ids of
    the items with hits, as strings). An item without item_id counts for text and n_hit but is not
    listed in items. A null text has no words and stays null. Repeated rows give equal results.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    state = docs.select(F.struct(*others).alias("fields"), F.col("text").cast("string"),
                        F.array().cast("array<string>").alias("items"), F.array().cast("array<bigint>").alias("spans"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        state = _scan(state if block == 0 else cut_lineage(state), [tuple(r) for r in part.collect()], size,
                      last=block == blocks - 1)
    return state.select("fields", "text", "n_words", "n_hit", "items")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark table, how many words of them, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("fields.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words of benchmark passages cut out; a document that held nothing else goes.

    The columns stay as they are. Documents without hits keep their text to the letter.
    """
    found = find_contamination(docs, benchmark).where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    return found.select(*[F.col("text") if c == "text" else F.col(f"fields.`{c}`") for c in docs.columns])
