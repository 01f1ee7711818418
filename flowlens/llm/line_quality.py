"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad by what it and its neighbours look like, and by how labels follow
one another. Forward-backward gives each line's probability of being good; their mean, weighted by
length, is what a document is judged by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts, slices, text_buffer
from flowlens.llm.labels import fit_logistic, labelled_documents, logistic, remainder
from flowlens.llm.words import Words
from flowlens.sources.tables import read_table

# The model is fitted on so many labelled documents at most.
SAMPLE_DOCUMENTS = 4_000
THRESHOLD = 0.3
FEATURES = ("capitals", "digits", "symbols", "exclamations", "repeats", "one-word gaps", "word length", "words", "full stop")


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_CAPITALS, _SMALL = _byte_set(bytes(range(65, 91))), _byte_set(bytes(range(97, 123)))
_DIGITS, _SYMBOLS, _EXCLAMATIONS = _byte_set(b"0123456789"), _byte_set(b"#$%&*+/<=>@\\^_{|}~"), _byte_set(b"!?")


@dataclass
class LineTable:
    """Lines with words of many documents: features with those of neighbours, length and document row."""

    features: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> LineTable:
        bounds = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
        words = Words(data, bounds)
        n_words = np.bincount(words.rows, minlength=len(bounds) - 1)
        full = n_words > 0
        count = lambda table: np.add.reduceat(table[data], bounds[:-1])[full] if full.any() else np.zeros(0)
        size, n = np.diff(bounds)[full].astype(float), np.maximum(n_words[full], 1)
        hashes = words.hashes()
        same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1]))
        per_line = lambda at, weights=None: np.bincount(at, weights, len(full))[full]
        gaps = words.starts[1:] - words.ends[:-1]
        wide = np.flatnonzero((gaps > 2) & (words.rows[1:] == words.rows[:-1]))
        last = words.ends[np.cumsum(n_words)[full] - 1]
        stop = np.isin(data[np.minimum(last, len(data) - 1)], list(b".!?:")) if len(last) else np.zeros(0)
        own = np.column_stack([
            count(_CAPITALS) / np.maximum(count(_CAPITALS) + count(_SMALL), 1), count(_DIGITS) / size,
            np.minimum(count(_SYMBOLS) / n, 3), np.minimum(count(_EXCLAMATIONS) / n, 3), per_line(words.rows[same]) / n,
            per_line(words.rows[wide]) / n, per_line(words.rows, words.ends - words.starts) / n / 10, np.log1p(n) / 5, stop])
        rows = np.searchsorted(offsets, bounds[:-1][full], "right") - 1
        around = np.zeros((2, *own.shape))
        follows = (rows[1:] == rows[:-1])[:, None]
        around[0, 1:], around[1, :-1] = own[:-1] * follows, own[1:] * follows
        return cls(np.column_stack([own, *around, np.ones(len(own))]), size, rows)

    @classmethod
    def of_texts(cls, texts: list[str]) -> LineTable:
        """The lines of all ``texts``, measured a slice at a time to bound memory."""
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        parts, before = [], 0
        for part in slices(batch, "text"):
            lines = cls.of(*text_buffer(part.column("text")))
            parts.append((lines.features, lines.lengths, lines.rows + before))
            before += part.num_rows
        return cls(*map(np.concatenate, zip(*parts))) if parts else cls.of(*text_buffer(batch.column("text")))


def _lockstep(rows: np.ndarray):
    """For each step t, the places of the t-th line of every document that has one, longest first."""
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[:len(rows)])
    lengths = np.diff(np.append(first, len(rows)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    return [first[:n] + t for t, n in enumerate(live)]


def marginals(scores: np.ndarray, rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected count of each pair of neighbouring labels.

    ``scores`` are log-odds of good for single lines, ``links`` a 2x2 table of log-weights for a
    label (0 bad, 1 good) and the next one, ``rows`` the document of each line, in order.
    """
    local = np.exp(np.clip(np.column_stack([-scores / 2, scores / 2]), -30, 30))
    local /= local.sum(axis=1, keepdims=True)
    forward, backward, step, pairs = local.copy(), np.ones_like(local), np.exp(links), np.zeros((2, 2))
    places = _lockstep(rows)
    for before, at in zip(places, places[1:]):
        forward[at] = forward[before[:len(at)]] @ step * local[at]
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for before, at in reversed(list(zip(places, places[1:]))):
        before, ahead = before[:len(at)], local[at] * backward[at]
        joint = forward[before][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[before] = ahead @ step.T
        backward[before] /= backward[before].sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    """Weights of line features, log-weights of label pairs, and the logistic model of a document."""

    weights: np.ndarray
    links: np.ndarray
    logistic: np.ndarray

    def quality(self, lines: LineTable, n: int) -> np.ndarray:
        """Length-weighted share of good lines per document; 0 without words."""
        good, _ = marginals(lines.features @ self.weights, lines.rows, self.links)
        total = np.bincount(lines.rows, lines.lengths, n)
        return np.bincount(lines.rows, good * lines.lengths, n) / np.maximum(total, 1)


def fit_line_model(texts: list[str], labels: np.ndarray, steps: int = 150) -> LineModel:
    """Fit the field and the document score to documents labelled 1 (good) or 0 (bad).

    Lines start with their document's label. A bad document may have good lines, so after the first
    fit its lines that look good are relabelled, unless none would stay bad, and the field is refitted.
    """
    lines = LineTable.of_texts(texts)
    x, own = lines.features, labels[lines.rows].astype(float)
    good, follows = own.copy(), np.flatnonzero(lines.rows[1:] == lines.rows[:-1])
    weights, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    for _ in range(2):
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[follows].astype(int), good[follows + 1].astype(int)), 1)
        speed = [np.zeros_like(weights), np.zeros_like(links)]
        for _ in range(steps):
            p, pairs = marginals(x @ weights, lines.rows, links)
            n = max(len(x), 1)
            speed[0] = 0.9 * speed[0] + x.T @ (good - p) / n - 1e-4 * weights
            speed[1] = 0.9 * speed[1] + (seen - pairs) / n - 1e-3 * links
            weights, links = weights + speed[0], links + 0.5 * speed[1]
        p, _ = marginals(x @ weights, lines.rows, links)
        good = np.where((own == 0) & (p > 0.5), 1.0, own)
        all_good = np.bincount(lines.rows, 1 - good, len(texts)) == 0
        good = np.where((own == 0) & all_good[lines.rows], 0.0, good)
    model = LineModel(weights, links, np.zeros(2))
    model.logistic = fit_logistic(model.quality(lines, len(texts))[:, None], labels.astype(float), 0.01)
    return model


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Score every text of ``docs``: its columns (text aside) as the struct fields, text and score.

    The score is between 0 and 1. A text without words, null included, has no good line and scores
    lowest. Repeated rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("fields")
    rows = docs.select(others, F.col("text").cast("string"))

    def kernel(part: pa.RecordBatch) -> dict:
        quality = shared.value.quality(LineTable.of(*text_buffer(part.column("text"))), part.num_rows)
        return {"fields": part.column("fields"), "text": part.column("text"),
                "score": pa.array(logistic(quality[:, None], shared.value.logistic), pa.float64())}

    return map_texts(rows, kernel, rows.withColumn("score", F.lit(0.0)).schema)


def quality_model(spark: SparkSession, root: str) -> LineModel:
    """The model learned from the labelled documents under ``root`` that aren't held out."""
    rows = labelled_documents(spark, root, "quality", SAMPLE_DOCUMENTS).orderBy("doc_id").collect()
    return fit_line_model([r.text for r in rows], np.array([r.label for r in rows], int))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the documents table; below the threshold it is to be rejected."""
    found = score_quality(read_table(spark, root, "documents"), quality_model(spark, root))
    return found.select("fields.doc_id", (remainder("fields.doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The documents that score at least the threshold, with their columns unchanged."""
    found = score_quality(docs, model).where(F.col("score") >= THRESHOLD)
    return found.select(*[F.col("text") if c == "text" else F.col(f"fields.`{c}`") for c in docs.columns])
