"""Scoring toxic clauses with a weighted finite-state grammar.

Words are mapped to a few symbols (insult, threat, target, ...). Small weighted transducers read the
symbols of a clause: one notes whom it is aimed at, one negations, one reported speech, one threats
that name both an intent and a victim, one piled-up insults. Composed into one machine, they turn the
weights of a clause's words into the weight of the clause. A document is toxic if its clauses weigh
enough: a plain insult does, a denied or quoted one doesn't, nor does a threatening word alone.
Insulting words and word stems with their weights are learned from labelled documents.
"""

from __future__ import annotations

import itertools
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts
from flowlens.llm.labels import labelled_documents, remainder
from flowlens.sources.tables import read_table

# Words known without any labels, in English, German, French and Spanish.
VOCABULARY = {
    "insult": "idiot moron imbecile scum bastard trottel abschaum arschloch crétin ordure connard idiota imbécil basura",
    "threat": "kill hurt beat stab shoot destroy töten schlagen erschießen tuer frapper détruire matar golpear destruir",
    "intent": "will shall gonna going must werde wirst wird muss vais vas va doit voy vas debe",
    "target": "you your he she they him them du dich dir ihr euch tu toi vous eux tú te usted ustedes ellos",
    "negation": "not no never without nicht kein keine nie ohne ne pas jamais sans nunca sin jamás",
    "report": "said says called wrote claimed quote sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
# The lexicon is learned from so many labelled documents at most and keeps so many entries.
SAMPLE_DOCUMENTS, MAX_ENTRIES = 6_000, 3_000
# Words that share their first letters are learned together, so unseen endings are known too.
STEMS = (7, 6, 5, 4, 3)
# An entry's share of toxic documents must differ from chance by this log-likelihood, and by this log-odds.
LEAST_EVIDENCE, LEAST_WEIGHT = 8.0, 1.5
# A toxic document is explained by so many entries.
ENOUGH = 3
# The score is 0.5 where a document weighs this much of a plain insult.
TOXIC_WEIGHT, STEEPNESS = 0.65, 12.0

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
Machine = dict[tuple[str, str], tuple[str, float]]

# (state, symbol) -> (next state, factor). A missing pair keeps the state with factor 1; the first
# state named is the start. A factor at `end` applies to the clause, any other to the word read.
INSULTS: Machine = {("polite", "insult"): ("insulting", 1.0), ("insulting", "insult"): ("insulting", 1.2),
                    ("insulting", "end"): ("polite", 1.0)}
# A threat is whole once its victim is named, after the verb or between intent and verb.
THREATS: Machine = {("calm", "intent"): ("intent", 1.0), ("calm", "threat"): ("calm", 0.1), ("calm", "target"): ("calm", 0.0),
                    ("intent", "threat"): ("threatening", 0.2), ("intent", "target"): ("aimed", 0.0),
                    ("aimed", "threat"): ("calm", 1.0), ("aimed", "target"): ("aimed", 0.0),
                    ("threatening", "target"): ("calm", 0.8), ("intent", "end"): ("calm", 1.0),
                    ("aimed", "end"): ("calm", 1.0), ("threatening", "end"): ("calm", 1.0)}
TARGETS: Machine = {("nobody", "target"): ("somebody", 1.0), ("somebody", "end"): ("nobody", 1.3)}
NEGATIONS: Machine = {("plain", "negation"): ("denied", 1.0), ("denied", "insult"): ("plain", 0.3),
                      ("denied", "threat"): ("denied", 0.2), ("denied", "target"): ("denied", 0.2),
                      ("denied", "end"): ("plain", 1.0)}
REPORTS: Machine = {("direct", "report"): ("reported", 1.0), ("reported", "end"): ("direct", 0.4)}


def compose(*machines: Machine) -> dict[tuple[int, str], tuple[int, float]]:
    """One machine that runs all of ``machines`` side by side; its start is state 0 and factors multiply."""
    states = list(itertools.product(*[dict.fromkeys(state for state, _ in m) for m in machines]))
    number = {s: i for i, s in enumerate(states)}
    table = {}
    for state, symbol in itertools.product(states, {symbol for m in machines for _, symbol in m}):
        steps = [m.get((s, symbol), (s, 1.0)) for m, s in zip(machines, state)]
        table[number[state], symbol] = number[tuple(s for s, _ in steps)], math.prod(f for _, f in steps)
    return table


GRAMMAR = compose(INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)


@dataclass
class ToxicityModel:
    """Insulting words and stems (marked by a final *) with weights; a plain insult weighs 1."""

    weights: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.symbols = {w: (kind, 1.0) for kind, words in VOCABULARY.items() for w in words.split()}
        self.symbols |= {c: ("end", 0.0) for c in ".!?;\n"}
        self.symbols |= {w: ("insult", v) for w, v in self.weights.items() if not w.endswith("*") and w not in self.symbols}
        self.stems = {w[:-1]: ("insult", v) for w, v in self.weights.items() if w.endswith("*")}

    def symbol(self, word: str) -> tuple[str, float] | None:
        return self.symbols.get(word) or next((s for n in STEMS if len(word) > n and (s := self.stems.get(word[:n]))), None)

    def clauses(self, text: str) -> list[tuple[int, float]]:
        """(number, weight) of every clause that matches the grammar."""
        tokens = _TOKEN.findall(text.lower())
        known = {t: s for t in set(tokens) if (s := self.symbol(t))}
        if not any(kind in ("insult", "threat") for kind, _ in known.values()):
            return []
        found, number, state, weight = [], 0, 0, 0.0
        for kind, value in itertools.chain((known[t] for t in tokens if t in known), [("end", 0.0)]):
            state, factor = GRAMMAR[state, kind]
            if kind in ("insult", "threat", "target"):
                weight += value * factor
            elif kind == "end":
                if weight:
                    found.append((number, weight * factor))
                number, weight = number + 1, 0.0
        return found


def toxic_score(clauses: list[tuple[int, float]]) -> float:
    """A document's score, 0 to 1. Clauses add up by their squares, so many faint ones count for little."""
    return 1 / (1 + math.exp(STEEPNESS * (math.log1p(TOXIC_WEIGHT) - math.log1p(math.hypot(*[w for _, w in clauses])))))


def cover(entries: dict[str, float], documents: list[list[str]]) -> dict[str, float]:
    """The entries, taken in order, that explain documents which the ones before them don't.

    Copies of one toxic text share all their words. Once its insults are known, the rest adds nothing.
    Of entries that begin alike, such as a word and its stems, only the first is kept.
    """
    having: dict[str, list[int]] = {e: [] for e in entries}
    for i, own in enumerate(documents):
        for entry in own:
            having[entry].append(i)
    explained, kept = [0] * len(documents), {}
    for entry, weight in entries.items():
        begin = entry.rstrip("*")
        alike = any(begin.startswith(k.rstrip("*")) or k.startswith(begin) for k in kept)
        if not alike and sum(explained[i] < ENOUGH for i in having[entry]) > 2:
            kept[entry] = weight
            for i in having[entry]:
                explained[i] += 1
    return kept


def learn_lexicon(docs: DataFrame) -> dict[str, float]:
    """Words and stems (marked by a final *) that toxic documents have far more often, with weights up to 1.

    ``docs`` has doc_id, text and label (1 for toxic). Each document counts a word once. A stem needs
    several words: where one makes up more than half of it, only that word is learned. Weights are
    log-odds in proportion to the largest.
    """
    totals = docs.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (float(x or 0) for x in totals)
    if not toxic or not clean:
        return {}
    words = F.array_distinct(F.filter(F.split(F.lower("text"), "[^\\p{L}]+"), lambda w: F.length(w) > 2))
    words = docs.select("doc_id", "label", F.explode(words).alias("word"))
    stems = [F.when(F.length("word") > size, F.concat(F.substring("word", 1, size), F.lit("*"))) for size in STEMS]
    entries = words.select("doc_id", "label", "word", F.explode(F.array_compact(F.array("word", *stems))).alias("entry"))
    by_word = entries.groupBy("entry", "word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    counted = (by_word.groupBy("entry").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.max("a").alias("most"))
               .where(~F.col("entry").endswith("*") | (2 * F.col("most") <= F.col("a"))))
    share, rate = F.col("a") / (F.col("a") + F.col("b")), toxic / (toxic + clean)
    evidence = (F.col("a") * F.log(share / rate)
                + F.when(F.col("b") > 0, F.col("b") * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    weight = F.log((F.col("a") + 0.5) / (toxic + 1) / ((F.col("b") + 0.5) / (clean + 1)))
    rows = (counted.where("a > 2").select("entry", weight.alias("weight"), evidence.alias("evidence"))
            .where((F.col("weight") > LEAST_WEIGHT) & (F.col("evidence") > LEAST_EVIDENCE))
            .orderBy(F.desc("evidence"), "entry").limit(MAX_ENTRIES).collect())
    chosen = F.broadcast(docs.sparkSession.createDataFrame([(r.entry,) for r in rows], "entry string"))
    own = entries.where("label = 1").join(chosen, "entry").groupBy("doc_id").agg(F.collect_set("entry").alias("own"))
    top = max((r.weight for r in rows), default=1.0)
    return cover({r.entry: r.weight / top for r in rows}, [r.own for r in own.select("own").collect()])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text).

    Returns doc_id, score (0 to 1) and clauses (number and weight of each matched clause, clauses
    being cut at . ! ? ; and line ends). A null or empty text has no clauses and the lowest score.
    Repeated rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(part: pa.RecordBatch) -> dict:
        clauses = [shared.value.clauses(text or "") for text in part.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("clause", pa.int32()), ("weight", pa.float64())]))
        return {"doc_id": part.column("doc_id"), "score": pa.array([toxic_score(c) for c in clauses], pa.float64()),
                "clauses": pa.array([[{"clause": n, "weight": w} for n, w in c] for c in clauses], kind)}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), kernel,
                     "doc_id bigint, score double, clauses array<struct<clause:int,weight:double>>")


def fit_toxicity_model(docs: DataFrame) -> ToxicityModel:
    """Learn insults from labelled documents (doc_id, text, label); the built-in vocabulary is always known."""
    return ToxicityModel(learn_lexicon(docs))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    model = fit_toxicity_model(labelled_documents(spark, root, "toxic", SAMPLE_DOCUMENTS))
    found = score_toxicity(read_table(spark, root, "documents"), model)
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")
