"""Finding stretches of a text that repeat one phrase over and over, and keeping the phrase once.

A run is a stretch of words in which the words ``period`` places apart are equal, and which holds its
smallest period at least three times. Runs are found by naming factors: every place gets the name of
the 1, 2, 4, ... words that begin there, each name made from the two halves' names. Where a factor of
length L comes again within the next L words, at the same distance for place after place, these
occurrences form an arithmetic progression, and the distance is a period. A run with a period of more
than L / 2 and at most L shows in this way at its first word, since it is long enough to hold the
factor twice and its factors can't come again sooner. So each run is proposed at one length, and only
places whose factor repeats within the text take part in the next length.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts

MIN_WORDS = 24      # shorter stretches are no runs
MIN_REPEATS = 3     # a run holds its period this often at least


def find_runs(words: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs as rows (start, end, period), ordered by start and period.

    ``words`` are word ids, ``texts`` the number of the text each word lies in, in order. No run spans two texts.
    """
    found, length = [], 1
    places, names = _repeated(np.arange(len(words)), texts * (words.max(initial=0) + 1) + words)
    while len(places):
        found.append(_proposals(places, names, length))
        position = np.full(len(words) + length, -1)
        position[places] = np.arange(len(places))
        second = position[places + length]
        first = np.flatnonzero(second >= 0)
        first = first[texts[places[first]] == texts[places[second[first]]]]
        pairs = names[first] * (names.max() + 1) + names[second[first]]
        places, names = _repeated(places[first], pairs)
        length *= 2
    runs = _extend(np.vstack(found or [np.zeros((0, 3), np.int64)]), words, texts)
    size = runs[:, 1] - runs[:, 0]
    runs = runs[size >= np.maximum(min_words, MIN_REPEATS * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeated(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key comes more than once, with a small number for each key. Keys differ between texts."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[names] > 1
    return places[again], names[again]


def _proposals(places: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """Stretches of places whose factor comes again next at one distance of length/2 to ``length`` words."""
    order = np.argsort(names, kind="stable")
    distance = np.zeros(len(places), np.int64)
    following = names[order[1:]] == names[order[:-1]]
    distance[order[:-1][following]] = (places[order[1:]] - places[order[:-1]])[following]
    near = (2 * distance > length) & (distance <= length)
    places, distance = places[near], distance[near]
    first = np.ones(len(places), bool)
    first[1:] = (np.diff(places) != 1) | (np.diff(distance) != 0)
    last = np.roll(first, -1)
    period = distance[first]
    return np.column_stack([places[first], places[last] + length + period, period])


def _extend(runs: np.ndarray, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Move both ends of every stretch outwards while it keeps its period."""
    start, end, period = runs.T.copy()
    moving = np.arange(len(runs))
    while len(moving):
        at = start[moving] - 1
        moving, at = moving[at >= 0], at[at >= 0]
        other = at + period[moving]
        same = (words[at] == words[other]) & (texts[at] == texts[other])
        moving = moving[same]
        start[moving] -= 1
    moving = np.arange(len(runs))
    while len(moving):
        at = end[moving]
        moving, at = moving[at < len(words)], at[at < len(words)]
        other = at - period[moving]
        same = (words[at] == words[other]) & (texts[at] == texts[other])
        moving = moving[same]
        end[moving] += 1
    return np.column_stack([start, end, period])


def _collapse(batch: pa.RecordBatch) -> dict:
    split = [(text or b"").split() for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
    before = np.cumsum([0, *map(len, split)])
    texts = np.repeat(np.arange(len(split)), np.diff(before))
    words = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode().indices
    runs = find_runs(words.to_numpy().astype(np.int64), texts)

    repeats = np.zeros(len(texts) + 1, np.int64)    # +1 where repeats of a phrase begin, -1 where they end
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    owner = np.searchsorted(before, runs[:, 0], "right") - 1
    for row in np.unique(owner):
        split[row] = compress(split[row], kept[before[row]:])

    fields = [runs[:, 0] - before[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    listed = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
    return {batch.schema.names[0]: batch.column(0), "runs": pa.ListArray.from_arrays(pa.array(bounds), listed),
            "collapsed": pa.array([b" ".join(text) for text in split], pa.binary()).view(pa.string())}


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, runs (start, length and period in words) and the collapsed text.

    Words are what ASCII white space separates, and are compared exactly. A word is dropped if some
    run holds it after that run's first period. The collapsed text joins the kept words by one space.
    A null or empty text has no runs and an empty collapsed text. Repeated rows stay.
    """
    key_type = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, text), _collapse,
                     f"`{key}` {key_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                     "collapsed string", text)


def run_figures(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: the number of runs, the one that repeats its phrase most often, and digests.

    Equals go to the earlier run, then to the smaller period.
    """
    most = F.get(F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period > b.length * a.period THEN -1
        WHEN a.length * b.period < b.length * a.period THEN 1
        WHEN a.start < b.start OR a.start = b.start AND a.period < b.period THEN -1
        ELSE 1 END)"""), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return (collapsed.withColumn("most", most)
            .select(key, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
