import hashlib
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm.repeated_runs import collapse_runs, find_runs, run_figures


def plain_runs(words, min_words=24):
    """Every stretch that keeps a period as far as it goes, once with its smallest period."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 3 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, p, e) for (s, e), p in found.items())


phrases = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(st.lists(phrases, min_size=1, max_size=3), st.sampled_from([3, 24]))
def test_runs_equal_trying_every_period(texts, min_words):
    texts = [[w for phrase, times in text for w in phrase * times] for text in texts]
    words = np.array([w for text in texts for w in text], np.int64)
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    want, before = [], 0
    for text in texts:
        want += [(s + before, e + before, p) for s, p, e in plain_runs(text, min_words)]
        before += len(text)
    assert [tuple(r) for r in find_runs(words, owners, min_words)] == want


def test_figures_and_collapsed_texts(documents):
    texts = [None, "", " \n", "ham " * 23, "ham\t" * 24, "a b\x0bc \x85é\n" * 8 + "d", "Ham ham " * 20 + "x " * 50,
             "say it again and again " * 3000, "same words", "same words", " ".join(map(str, range(3000)))]
    got = {r.doc_id: r for r in run_figures(collapse_runs(documents(enumerate(texts)).repartition(3))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 5, 15000)] if i == 7 else []
        dropped = {w for s, p, e in runs for w in range(s + p, e)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{s},{e - s},{p}\n" for s, p, e in runs)
        best = min(runs, key=lambda r: (-Fraction(r[2] - r[0], r[1]), r[0], r[1]), default=None)
        want = (best[0], best[2] - best[0], best[1], 1000 * (best[2] - best[0]) // best[1]) if best else (None,) * 4
        r = got[i]
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *want)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table(documents):
    assert run_figures(collapse_runs(documents([]))).count() == 0
