"""Language identification that labels spans of mixed-language texts.

Each word is scored under every language by its character runs. The script of a word rules out
languages that don't use it. A Viterbi pass over the words then picks the best sequence of
languages, where each switch costs a fixed penalty, so one odd word doesn't break a span.
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts
from flowlens.llm.labels import remainder
from flowlens.session import broadcast_if_small
from flowlens.sources.tables import read_table

WORD = regex.compile(r"\p{L}+")
# Character runs that describe a word, which is padded by one space on either side.
RUN_LENGTHS = (1, 2, 3, 4)
# The model is fitted on so many labelled documents of each language at most, and keeps so many runs in all.
LANGUAGE_DOCUMENTS, MAX_RUNS = 2_500, 160_000
# In units of a word's log-likelihood per character run; a lone foreign word can't pay for two switches.
SWITCH_PENALTY = 6.0
# Word scores remembered per Python worker; beyond it the memory starts afresh.
MAX_WORDS = 500_000
# A script belongs to a language if at least this share of its training words is written in it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"


@functools.lru_cache(maxsize=65536)
def script(char: str) -> str:
    """The script of a letter by its Unicode name: LATIN, CYRILLIC, CJK and so on."""
    return unicodedata.name(char, "UNKNOWN").split(" ")[0].split("-")[0]


@dataclass
class LanguageModel:
    """Log-probabilities of character runs per language, and the scripts each language uses.

    ``runs`` gives each run's row in ``table``, whose last row stands for unseen runs.
    """

    languages: list[str]
    runs: dict[str, int]
    table: np.ndarray
    scripts: dict[str, np.ndarray]

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def score(self, words: list[str]) -> np.ndarray:
        """How much worse each language explains each word than the best one does (0 at most)."""
        rows, counts, unseen = [], [], len(self.table) - 1
        for word in words:
            padded = f" {word} "
            own = [self.runs.get(padded[i:i + n], unseen) for n in RUN_LENGTHS for i in range(len(padded) - n + 1)]
            rows += own
            counts.append(len(own))
        total = np.add.reduceat(self.table[rows], np.cumsum(counts) - counts, axis=0) / len(RUN_LENGTHS)
        every = np.ones(len(self.languages), bool)
        fits = np.array([self.scripts.get(script(word[0]), every) for word in words])
        best = np.where(fits, total, -np.inf).max(axis=1, keepdims=True)
        return np.where(fits, np.maximum(total - best, -12.0), -100.0)

    def word_ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Rows of ``scores`` for the words of every text."""
        if len(self.known) > MAX_WORDS:
            self.__post_init__()
        new = list({word for words in texts for word in words if word not in self.known})
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, *[self.score(new[i:i + 10_000]) for i in range(0, len(new), 10_000)]])
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language index of every word of every text; texts advance side by side."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    steps = int(lengths[0]) if len(order) else 0
    live = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts that have a word at each step
    starts = np.cumsum(lengths) - lengths
    flat = np.concatenate([scores[i] for i in order]) if steps else np.zeros((0, 1))
    stay, top = np.zeros(flat.shape, bool), np.zeros(len(flat), np.int8)
    value = np.zeros((len(order), flat.shape[1]))
    for t in range(steps):
        n = live[t]
        at, now = starts[:n] + t, value[:n]
        best = now.argmax(axis=1)
        switch = now[np.arange(n), best][:, None] - penalty
        top[at], stay[at] = best, now >= switch
        value[:n] = np.maximum(now, switch) + flat[at]
    path, state = np.zeros(len(flat), np.int8), value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = live[t]
        at = starts[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], top[at])
    out = [np.zeros(0, np.int8)] * len(order)
    for i, start, length in zip(order, starts, lengths):
        out[i] = path[start:start + length]
    return out


def _runs(word: str, size: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word) - (size - 1)), lambda i: F.substring(word, i, size))


def sample_languages(docs: DataFrame, size: int) -> DataFrame:
    """text and lang of about ``size`` documents per language at most, so rare languages are learned too."""
    known = docs.select("text", "lang").dropna()
    shares = docs.select("lang").dropna().groupBy("lang").agg((F.lit(1_000_000 * size) / F.count("*")).alias("share"))
    return (known.join(broadcast_if_small(shares), "lang")
            .where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) < F.col("share")).drop("share"))


def fit_language_model(docs: DataFrame, sample: int = LANGUAGE_DOCUMENTS) -> LanguageModel:
    """Learn from documents with text and lang; about ``sample`` of each language at most."""
    chosen = sample_languages(docs, sample)
    words = (chosen.select("lang", F.explode(F.split(F.lower("text"), "[^\\p{L}]+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    words = words.select("lang", "n", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"))
    runs = [words.where(F.length("word") >= size).select("lang", "n", F.explode(_runs("word", size)).alias("run"))
            for size in RUN_LENGTHS]
    counted = functools.reduce(DataFrame.union, runs).groupBy("run").pivot("lang").agg(F.sum("n"))
    languages = counted.columns[1:]
    if not languages:
        return LanguageModel([UNKNOWN], {}, np.zeros((1, 1)), {})
    total = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in languages), F.lit(0))
    rows = counted.orderBy(total.desc(), "run").limit(MAX_RUNS).collect()
    counts = np.array([[v or 0 for v in r[1:]] for r in rows], float) + 0.5
    logs = np.log(counts / counts.sum(axis=0))
    scripts: dict[str, np.ndarray] = {}
    for r, n in zip(rows, counts):
        if len(r[0]) == 1 and r[0] != " ":
            scripts[script(r[0])] = scripts.get(script(r[0]), 0) + n - 0.5
    letters = np.maximum(sum(scripts.values(), np.zeros(len(languages))), 1)
    fits = {name: n / letters >= SCRIPT_SHARE for name, n in scripts.items()}
    return LanguageModel(languages, {r[0]: i for i, r in enumerate(rows)}, np.vstack([logs, np.log(0.5 / counts.sum(axis=0))]),
                         {name: f for name, f in fits.items() if f.any()})


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label the spans of every text and name its main language.

    ``docs`` has doc_id and text. Returns doc_id, lang (the one with most letters, the first by name
    of equals), score (its share of the letters) and spans (lang, first_word, n_words). A text that
    is null or has no letters is `und` with score 0 and no spans. Repeated rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(part: pa.RecordBatch) -> dict:
        own, names = shared.value, shared.value.languages
        words = [WORD.findall((text or "").lower()) for text in part.column("text").to_pylist()]
        ids = own.word_ids(words)
        langs, scores, spans = [], [], []
        for text, path in zip(words, best_paths([own.scores[i] for i in ids], penalty)):
            if not text:
                langs.append(UNKNOWN), scores.append(0.0), spans.append([])
                continue
            letters = np.bincount(path, np.fromiter(map(len, text), np.int64, len(text)), len(names))
            langs.append(names[int(letters.argmax())])
            scores.append(float(letters.max() / letters.sum()))
            first = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
            spans.append([{"lang": names[path[a]], "first_word": int(a), "n_words": int(b - a)}
                          for a, b in zip(first, np.append(first[1:], len(path)))])
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        return {"doc_id": part.column("doc_id"), "lang": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64()),
                "spans": pa.array(spans, kind)}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), kernel,
                     "doc_id bigint, lang string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>",
                     max_bytes=4 << 20)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model of the two thirds of documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
