"""Attributing the tokens of a document to its sections.

A document is encoded once, whole, because cutting it first would change the tokens at the cuts.
Every token keeps its span in the text, and spans are matched with section spans by binary search.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts, text_buffer
from flowlens.sources.tables import read_table

# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Rules for a token that lies in more than one section.
RULES = ("first", "largest")


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), lengths


def attribute(bounds: np.ndarray, sections: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross a boundary.

    ``bounds`` are the byte offsets between tokens and ``sections`` those between sections. A token
    goes whole to one section: by ``first`` to the one that holds its first byte, by ``largest`` to
    the one that holds most of its bytes, the earlier one of equals.
    """
    start, end = bounds[:-1], bounds[1:]
    first = np.searchsorted(sections, start, "right") - 1
    last = np.searchsorted(sections, end, "left") - 1
    owner, crossing = first.copy(), last > first
    if rule == "largest":
        for i in np.flatnonzero(crossing):
            edges = np.clip(sections[first[i]:last[i] + 2], start[i], end[i])
            owner[i] += int(np.argmax(np.diff(edges)))
    n = len(sections) - 1
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_tokens(docs: DataFrame, ranks: str, rule: str = "first") -> DataFrame:
    """Token counts of every line of every document.

    ``docs`` has doc_id and text; ``ranks`` is a byte-pair rank file. A section is a line with its
    newline, numbered from 0. Returns doc_id, section, start and length in characters, n_tokens and
    n_crossing (those of its tokens that reach into another section). The counts of a document add
    up to the tokens of its whole text. A null or empty text has no sections and gives no rows;
    repeated rows are counted once each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def kernel(part: pa.RecordBatch) -> dict:
        encoding, lengths = _encoding(model.value)
        data, offsets = text_buffer(part.column(1))
        rows, sections, starts, sizes, tokens, crossing = ([] for _ in range(6))
        for row, text in enumerate(part.column(1).to_pylist()):
            if not text:
                continue
            own = data[offsets[row]:offsets[row + 1]]
            edges = np.append(0, np.flatnonzero(own == 10) + 1)
            edges = edges if edges[-1] == len(own) else np.append(edges, len(own))
            bounds = np.append(0, np.cumsum(lengths[encoding.encode_to_numpy(text, disallowed_special=())]))
            counts, crossed = attribute(bounds, edges, rule)
            chars = np.append(0, np.cumsum((own & 0xC0) != 0x80))[edges]
            rows.append(np.full(len(counts), row))
            sections.append(np.arange(len(counts)))
            starts.append(chars[:-1])
            sizes.append(np.diff(chars))
            tokens.append(counts)
            crossing.append(crossed)
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return {"doc_id": part.column(0).take(pa.array(join(rows), pa.int64())),
                "section": pa.array(join(sections), pa.int64()), "start": pa.array(join(starts), pa.int64()),
                "length": pa.array(join(sizes), pa.int64()), "n_tokens": pa.array(join(tokens), pa.int64()),
                "n_crossing": pa.array(join(crossing), pa.int64())}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), kernel,
                     "doc_id bigint, section bigint, start bigint, length bigint, n_tokens bigint, n_crossing bigint")


def section_token_counts(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every line of the documents table, a crossing token counted where it begins."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, root, "documents"), ranks)
