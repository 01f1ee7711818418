import random
import re

from flowlens.llm.line_duplicates import drop_repeated_lines, repeated_lines, within_one_edit


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def brute_force(docs):
    seen, gone = [], set()
    for doc_id, text in sorted((d for d in docs if d[0] is not None and d[1] is not None)):
        for number, line in enumerate(text.split("\n")):
            w = re.findall(r"[^\W_]+", line.lower())
            if not w:
                continue
            bound = lambda v: 1 if min(len(v), len(w)) >= 10 else 0
            if any(abs(len(v) - len(w)) <= 1 and distance(v, w) <= bound(v) for v in seen):
                gone.add((doc_id, number))
            seen.append(w)
    return gone


def test_matches_all_pairs(documents):
    draw = random.Random(8)
    bases = [[f"w{draw.randrange(30)}" for _ in range(n)] for n in (3, 5, 9, 10, 11, 12, 21, 40) for _ in range(2)]
    docs = [(100, None), (101, ""), (102, "\n\n"), (None, "a b c d e f")]
    for doc_id in range(60):
        lines = []
        for _ in range(draw.randrange(5)):
            line = list(draw.choice(bases))
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                at = draw.randrange(len(line))
                line[at:at + draw.randrange(2)] = draw.choice([[], ["É"], [f"w{draw.randrange(30)}"]])
            lines.append(draw.choice([" ", ", "]).join(line) + draw.choice(["", ".", " !"]))
        docs.append((doc_id, "\n".join(lines)))
    got = {(r.doc_id, r.line) for r in repeated_lines(documents(docs).repartition(3)).collect()}
    assert got == brute_force(docs) and len(got) > 20


def test_word_edits():
    assert within_one_edit("a b c", "A, b c!") and within_one_edit("a b c", "a x c") and within_one_edit("a b", "a b c")
    assert not within_one_edit("a b c", "b c d") and not within_one_edit("a b c d", "a x c y")


def test_texts_with_one_id_lose_only_their_own_repeats(documents):
    line = "the same words stand in this line"
    docs = documents([(1, line), (2, f"first\n{line}"), (2, "first\nbut this line stands nowhere else")])
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == [
        "first", "first\nbut this line stands nowhere else", line]


def test_short_repeats_are_found_and_may_be_removed(documents):
    docs = documents([(1, "All rights reserved"), (2, "Own.\nall rights reserved!\n--")])
    assert [(r.doc_id, r.line) for r in repeated_lines(docs).collect()] == [(2, 1)]
    assert {r.text for r in drop_repeated_lines(docs, min_words=1).collect()} == {"All rights reserved", "Own.\n--"}


def test_text_keeps_earliest_lines(documents):
    line = "Subscribe to our weekly letter for all the latest news from the town"
    docs = documents([(1, f"Own text.\n{line}\nYes."), (2, f"{line}!\nYes."), (3, line.replace("town", "city")), (4, None), (4, None), (5, "")])
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in out.collect()) == [
        (1, f"Own text.\n{line}\nYes."), (2, "Yes."), (4, ""), (4, ""), (5, "")]
    assert drop_repeated_lines(documents([])).count() == 0
