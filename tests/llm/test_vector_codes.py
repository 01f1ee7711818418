import numpy as np
import pytest

from flowlens.llm import vector_codes as vc


def plain_nearest(x, entries):
    distance = ((x[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [2, 300])
def test_sliced_search_equals_measuring_every_entry(spread):
    rng = np.random.default_rng(spread)
    for entries in (1, 5, 64):
        book, x = rng.integers(-spread, spread, (entries, 4)), rng.integers(-2 * spread, 2 * spread, (500, 4))
        x[:50] = book[rng.integers(0, entries, 50)]
        entry, error = vc.SliceIndex(book).nearest(x)
        want, distance = plain_nearest(x, book)
        assert (entry == want).all() and (error == distance).all()


def plain_codes(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        found = [plain_nearest(x[:, p], books[p]) for p in range(parts)]
        for p, (entry, _) in enumerate(found if turn < rounds else []):
            for e in set(entry):
                books[p, e] = x[entry == e, p].sum(axis=0) // (entry == e).sum()
    return books, np.array([f[0] for f in found]).T, sum(f[1] for f in found)


@pytest.fixture
def table(spark):
    rng = np.random.default_rng(5)
    good = rng.normal(0, 0.3, (300, 8)).astype(np.float32)
    good[40:60] = good[40]
    rows = [(i, [float(v) for v in row], i % 3 or None, "x") for i, row in enumerate(good)]
    odd = [(-1, None, 1, "x"), (-2, [0.1, None] * 4, 1, "x"), (-3, [float("nan")] * 8, 1, "x"),
           (-4, [float("-inf")] * 8, 1, "x"), (-5, [], 1, "x"), (1000, [0.5] * 3, 1, "x"), rows[250]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string")
    return frame.repartition(5), np.vstack([good, good[250]])


def test_codes_equal_plain_rounds(table):
    frame, good = table
    books = vc.fit_codebooks(frame, parts=4, entries=20)
    want, codes, error = plain_codes(good, 4, 20, 2)
    assert (books.entries == want).all()
    got = vc.encode_vectors(frame, books, keep=("vec_id", "label")).cache()
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got.collect()) == sorted(
        (i if i < 300 else 250, bytes(c.astype(np.uint8)), int(e)) for i, (c, e) in enumerate(zip(codes, error)))
    sums = {}
    for r in got.collect():
        sums[r.label] = sums.get(r.label, 0) + r.error
    summed = vc.error_by_label(got).collect()
    assert len(summed) == 301 and all(r.label_error == sums[r.label] for r in summed)


def test_decoding_comes_back_near(table):
    frame, good = table
    books = vc.fit_codebooks(frame, parts=8, entries=64, rounds=4)
    rows = vc.decode_vectors(vc.encode_vectors(frame, books), books).collect()
    assert np.mean([np.abs(np.array(r.decoded) - good[r.vec_id]).max() for r in rows]) < 0.05


def test_uneven_parts_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(1, [0.1, 0.2, 9e30], None), (2, [0.3, 0.1, -0.4], None)], schema)
    books = vc.fit_codebooks(few, parts=2)
    assert [r.error for r in vc.encode_vectors(few, books).collect()] == [0, 0]
    none = few.where("vec_id > 5")
    assert vc.encode_vectors(none, vc.fit_codebooks(none)).count() == 0
