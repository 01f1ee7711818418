import random
import re

from flowlens.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(texts, items, size):
    out = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            n = min(size, len(w))
            for window in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ():
                for i in range(len(own) - n + 1):
                    if tuple(own[i:i + n]) == window:
                        hit.update(range(i, i + n))
                        names.add(str(name))
        out.append((len(own), len(hit), sorted(names)))
    return out


def test_matches_brute_force_in_one_and_many_blocks(spark, documents):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "ç", "É", "x1", "b,"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 3, 4, 5, 6, 9, 12, 12])] + [(10, None), (2, "q r s t u")]
    texts = [text(n) for n in (0, 1, 3, 30, 200)] * 3 + [None, "", "-- ..", "Q r\ns t, u v", "zz " + items[8][1] + "!"]
    docs, bench = documents(enumerate(texts)), spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(texts, [i for i in items if i[1]], 4)
    for block in (1 << 20, 40):
        rows = find_contamination(docs, bench, size=4, block_chars=block).orderBy("fields.doc_id").collect()
        assert [(r.n_words, r.n_hit, list(r["items"])) for r in rows] == want


def test_items_without_id_count_but_are_not_listed(spark, documents):
    bench = spark.createDataFrame([(None, "a b c"), (None, "d e f"), (7, "d e f"), (8, None)], "item_id long, text string")
    docs = documents([(1, "x a b c"), (2, "d e f y"), (3, "z")])
    rows = find_contamination(docs, bench, size=3).orderBy("fields.doc_id").collect()
    assert [(r.text.strip(), r.n_hit, list(r["items"])) for r in rows] == [("x", 3, []), ("y", 3, ["7"]), ("z", 0, [])]


def test_only_the_passage_is_cut(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([("i", passage)], "item_id string, text string")
    docs = documents([(1, f"Before, {passage.upper()}! After."), (2, "Clean  text."), (3, passage), (4, None)])
    out = remove_contamination(docs, bench)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "Before, ! After.", 2: "Clean  text.", 4: None}


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id string, text string")
    assert find_contamination(documents([]), bench).count() == 0
    assert find_contamination(documents([(1, "a b")]), bench).first().n_hit == 0
