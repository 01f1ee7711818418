import random
import re

import numpy as np
import pytest

from flowlens.llm.components import connected_components
from flowlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, signatures


def shingles(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    n = min(5, len(w))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()


def brute_force(texts):
    parent = list(range(len(texts)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(i) for i in range(len(texts))]


def test_classes_match_all_pairs(documents):
    draw = random.Random(3)
    word = lambda: "w" + str(draw.randrange(5000))
    texts = [None, "", "...", "one two", "One, two!", "same line " * 30]
    for n in (30, 80, 200, 600):
        base = [word() for _ in range(n)]
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 4, 9, 20, 40):
            for _ in range(6):
                copy = list(base)
                for _ in range(edits * n // 200 + 1):
                    copy[draw.randrange(n)] = word()
                texts.append(" ".join(copy))
    rows = near_duplicate_classes(documents(enumerate(texts)).repartition(4)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == brute_force(texts)


def test_original_holds_a_family_of_edited_copies_together(documents):
    draw = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(f"x{draw.randrange(9999)}" if i in set(draw.sample(range(300), 5)) else w
                      for i, w in enumerate(base)) for _ in range(150)]
    texts.insert(70, " ".join(base))
    rows = near_duplicate_classes(documents(enumerate(texts))).collect()
    want = brute_force(texts)
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(want))


def test_pairs_within_a_family_of_templated_pages(documents):
    frame, texts = " ".join(f"t{i}" for i in range(92)), []
    for i in range(400):  # 88 of 100 shingles are the frame's (similarity 0.79); every other page has a partner (0.85)
        own = [f"p{i}x{j}" for j in range(12)]
        texts.append(" ".join([frame, *own]))
        if i % 2:
            texts.append(" ".join([frame, *own[:4], *[f"q{i}x{j}" for j in range(8)]]))
    want = brute_force(texts)
    rows = near_duplicate_classes(documents(enumerate(texts))).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(want))
    assert {r.doc_id: r.class_texts for r in rows} == {i: want.count(c) for i, c in enumerate(want)}
    assert len(set(want)) == 400


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    hashes = draw.integers(0, 1 << 63, 300).astype(np.uint64)
    one, two = draw.uniform(0.1, 4, 300), draw.uniform(0.1, 4, 300)
    out = signatures(np.repeat([0, 1], 300), np.tile(hashes, 2), np.append(one, two), 2, 4000)
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert (out[0] == out[1]).mean() == pytest.approx(want, abs=0.035)


def test_one_of_each_group_stays(documents):
    text = " ".join(map(str, range(50)))
    docs = documents([(4, text), (2, text), (2, text), (9, "other"), (None, text), (7, None), (7, None)])
    out = drop_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in out.collect()) == [(False, 2), (False, 7), (False, 9), (True, 0)]
    assert drop_near_duplicates(documents([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)] + [(150, 60)]
    rows = connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()
    got = {r.node: r.component for r in rows}
    assert len(rows) == len(got) == 41 + 61
    assert all(got[n] == (0 if n <= 40 else 60) for n in got)
