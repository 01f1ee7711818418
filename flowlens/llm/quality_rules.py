"""Quality rules learned as an ordered decision list over native text measures.

Sequential covering grows one rule at a time: a conjunction of thresholds that picks out documents
of one label. A rule grows on two thirds of the labelled counts, is pruned on the rest, and the
documents it covers are set aside before the next one. The list becomes one CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.labels import labelled_documents
from flowlens.sources.tables import read_table

# The rules are learned from so many labelled documents at most.
SAMPLE_DOCUMENTS = 8_000
# Thresholds tried per measure, conditions per rule and rules per list.
MAX_CUTS, MAX_CONDITIONS, MAX_RULES = 24, 4, 12
# A rule must cover so many documents of the growing part, and so large a share of them must be bad.
LEAST_COVERED, LEAST_PURITY = 5, 0.8

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of five words that occur at least twice in the text.

    Runs are compared by hash. Most texts have as many distinct runs as runs; only others are sorted.
    """
    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = lambda a, k: F.get(o, k)["h"] == a["h"]
            twice = F.filter(o, lambda a, k: F.coalesce(same(a, k - 1), F.lit(False)) | F.coalesce(same(a, k + 1), F.lit(False)))
            return F.array_sort(F.transform(twice, lambda a: a["i"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(ordered, starts), total)

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    counted = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, as the only element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct_words")
# Measures the rules may use, as expressions over the base columns.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "words": "n_words",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word and symbol counts of the column text; a null text counts as empty.

    Words are runs of characters other than ASCII white space. Added: n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, base_failed (under ten words, or over a fifth of them repeated), and the counts
    behind MEASURES. Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) > 0)

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _without(text, SPACES).cast("bigint").alias("word_chars"),
            (F.length(text) - _without(text, SYMBOLS)).cast("bigint").alias("n_symbols"),
            _let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
            (F.length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
            (F.length(text) - _without(text, "!?")).alias("n_marks"),
            F.size(F.array_distinct(words)).alias("n_distinct_words"))

    # A generator keeps the optimizer from copying these expressions into every filter that uses them.
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in (*BASE_COLUMNS, "base_failed")]
    counted = docs.select(*own, F.inline(F.transform(F.array(words), measures)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


@dataclass(frozen=True)
class Condition:
    """``measure`` at least (or below) ``cut``."""

    measure: str
    cut: float
    above: bool

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return (x[self.measure] >= self.cut) == self.above

    def __str__(self) -> str:
        return f"({MEASURES[self.measure]}) {'>=' if self.above else '<'} {self.cut!r}"


def _covered(rule: list[Condition], x: dict[str, np.ndarray]) -> np.ndarray:
    return np.all([c.holds(x) for c in rule], axis=0)


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Condition]]:
    """Conjunctions that mark bad documents, in order; ``x`` has an array for each measure.

    Conditions are added while they gain information, then dropped from the end while that doesn't
    lower (bad - good) / covered on the third kept for pruning.
    """
    cuts = {m: np.unique(np.quantile(v, np.linspace(0, 1, MAX_CUTS + 1)[1:])) if len(v) else [] for m, v in x.items()}
    prune, left, rules = np.arange(len(bad)) % 3 == 2, np.ones(len(bad), bool), []

    def worth(rule: list[Condition]) -> float:
        inside = _covered(rule, x) & left & prune
        return (2 * bad[inside].sum() - inside.sum() + 0.0) / max(inside.sum(), 1)

    while len(rules) < MAX_RULES and bad[left & ~prune].sum() >= LEAST_COVERED:
        rule, inside = [], left & ~prune
        while len(rule) < MAX_CONDITIONS and not bad[inside].all():
            share = bad[inside].mean()
            options = []
            for condition in (Condition(m, float(c), above) for m, own in cuts.items() for c in own for above in (True, False)):
                then = inside & condition.holds(x)
                hits = int(bad[then].sum())
                if hits >= LEAST_COVERED:
                    options.append((hits * (math.log2(hits / then.sum()) - math.log2(share)), condition.measure, condition.cut, condition))
            best = max(options, key=lambda o: o[:3], default=(0,))
            if best[0] <= 1e-9:
                break
            rule.append(best[-1])
            inside = inside & best[-1].holds(x)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        inside = _covered(rule, x) & left if rule else np.zeros(len(bad), bool)
        if inside.sum() < LEAST_COVERED or bad[inside].mean() < LEAST_PURITY:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def decision_list(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    return F.expr("CASE " + " ".join(f"WHEN {' AND '.join(map(str, r))} THEN {i}" for i, r in enumerate(rules, 1)) + " END")


def fit_quality_rules(docs: DataFrame) -> list[list[Condition]]:
    """Learn rules from labelled documents (doc_id, text, label: 1 for good) that pass the base checks."""
    measured = text_measures(docs).where("NOT base_failed")
    rows = measured.select("doc_id", "label", *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]).collect()
    rows.sort(key=lambda r: r.doc_id)
    return learn_rules({m: np.array([r[m] for r in rows]) for m in MEASURES}, np.array([r.label == 0 for r in rows], bool))


def apply_rules(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add the text measures, rule (the number of the first one that rejects the document) and kept."""
    judged = text_measures(docs).withColumn("rule", decision_list(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, by rules learned from labelled ones that aren't held out."""
    rules = fit_quality_rules(labelled_documents(spark, root, "quality", SAMPLE_DOCUMENTS))
    judged = apply_rules(read_table(spark, root, "documents").select("doc_id", "text"), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
