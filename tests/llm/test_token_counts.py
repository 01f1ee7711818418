import base64
import os

import numpy as np
import tiktoken

from flowlens.llm.token_counts import PATTERN, attribute, count_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_counts_match_token_by_token_attribution(documents):
    texts = ["one line", "two\nlines here\n", "\n\n\n  a\n\n", "é漢字 🙂\nñ", "", None, "x" * 50_000, "two\nlines here\n"]
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = count_tokens(documents(enumerate(texts)), RANKS).collect()
    for doc_id, text in enumerate(texts):
        got = {r.section: r for r in rows if r.doc_id == doc_id}
        lines = (text or "").encode().splitlines(keepends=True)
        want, at = dict.fromkeys(range(len(lines)), 0), 0
        ends = np.cumsum([len(x) for x in lines])
        for token in encoding.encode_ordinary(text or ""):
            want[int(np.searchsorted(ends, at, "right"))] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert {k: r.n_tokens for k, r in got.items()} == want
        assert "".join((text or "")[r.start:r.start + r.length] for _, r in sorted(got.items())) == (text or "")


def test_rules_for_crossing_tokens():
    bounds, sections = np.array([0, 2, 9, 10]), np.array([0, 3, 8, 10])
    assert attribute(bounds, sections, "first")[0].tolist() == [2, 0, 1]
    counts, crossing = attribute(bounds, sections, "largest")
    assert counts.tolist() == [1, 1, 1] and crossing.tolist() == [0, 1, 0]


def test_empty_table(documents):
    assert count_tokens(documents([]), RANKS).count() == 0
