import random
import re

import numpy as np
from pyspark.sql import functions as F

from flowlens.llm.quality_rules import MEASURES, apply_rules, document_rules, learn_rules, text_measures


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(inside), failed


def test_measures_match_brute_force(documents):
    draw = random.Random(6)
    texts = [None, "", " \n ", "a", "🙂 é\x0b#|\x85x\xa0y", "a a a a a a", "x\n\nx\nx \n", "w " * 30_000]
    texts += ["".join(draw.choice(["a", "b", "cc"]) + draw.choice([" ", " ", "\n", "\t "]) for _ in range(n)) for n in (4, 5, 6, 20, 60, 200)]
    texts += [" ".join(map(str, range(50))) + tail for tail in ("", " 1 2 3 4 5", " 3 4 5 6 7 8 9")]
    rows = text_measures(documents(enumerate(texts))).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert [g for g in got[:7]] == [brute_force(t) for t in texts[:7]]
    assert got[7] == (30_000, 30_000, 0, 0, 30_000, True)
    assert got[8:] == [brute_force(t) for t in texts[8:]]


def test_learned_rules_find_planted_thresholds(documents):
    draw = np.random.default_rng(1)
    x = {m: draw.uniform(0, 1, 3000) for m in MEASURES}
    bad = (x["symbols_per_word"] > 0.8) | ((x["word_length"] < 0.3) & (x["capitals_per_char"] > 0.6))
    rules = learn_rules(x, bad)
    found = np.any([np.all([c.holds(x) for c in r], axis=0) for r in rules], axis=0)
    assert (found == bad).mean() > 0.95
    assert learn_rules({m: np.zeros(0) for m in MEASURES}, np.zeros(0, bool)) == []
    text = " ".join(f"w{i}" for i in range(30))
    kept = {r.doc_id: r.kept for r in apply_rules(documents([(1, text), (2, text.replace("w", "$$ ")), (3, None)]), rules[:0]).collect()}
    assert kept == {1: True, 2: True, 3: False}


def test_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    held = document_rules(spark, medium).join(labels, "doc_id").where("crc32(cast(doc_id AS string)) % 5 = 0 AND NOT base_failed")
    assert held.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
