"""Near-duplicate documents by DartMinHash signatures, banded joining and exact checks.

Every shingle of a document (a run of five words) owns a region as wide as its weight, and hashed
darts hit that region at random times, the same in every document. Each dart names a coordinate of
the signature, which keeps its earliest dart. Two documents agree in a coordinate with a probability
equal to their weighted Jaccard similarity. Only the few shingles with early darts need more than
one hash, so a signature costs about one pass over the shingles, however many coordinates it has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts, text_buffer
from flowlens.llm.components import connected_components
from flowlens.llm.words import Words, mix, seeds, windows
from flowlens.session import job_dir
from flowlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 24 bands of 5 coordinates: a pair at the least similarity meets in a band with probability 0.9999.
BANDS, BAND_SIZE = 24, 5
# Each band's bucket first compares its members with up to so many of the most central ones.
HUBS = 4
# Counters by which shingles are ranked from rare to common; ranks decide the work, not the result.
RANK_SLOTS = 1 << 20


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS):
    """Distinct shingle hashes of each row with their counts: rows, hashes, counts, sorted.

    A text of fewer words is one shingle; one without words has none.
    """
    words = Words(data, offsets)
    hashes, counts = words.hashes(), np.bincount(words.rows, minlength=len(offsets) - 1)
    found, at = windows(hashes, words.rows, size)
    parts = [(words.rows[at], found)]
    for length in range(1, size):
        short, at = windows(hashes, words.rows, length)
        own = counts[words.rows[at]] == length
        parts.append((words.rows[at[own]], short[own]))
    rows, hashes = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[:len(rows)])
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """One signature of ``size`` 64-bit dart ids per row; a row without weight keeps zeros.

    ``weights`` are positive real numbers, one per entry of a row. Darts hit a region of unit width
    at rate 1; an entry of weight w throws those of ceil(w) regions that land left of w.
    """
    out, best = np.zeros((n_rows, size), np.uint64), np.full((n_rows, size), np.inf)
    copies = np.ceil(weights).astype(np.int64)
    entry = np.repeat(np.arange(len(rows)), copies)
    region = np.arange(len(entry)) - np.repeat(np.cumsum(copies) - copies, copies)
    key = mix(hashes[entry] + region.astype(np.uint64) * seeds(1)[0])
    room, row = weights[entry] - region, rows[entry]
    total = np.maximum(np.bincount(rows, weights, n_rows), 1e-9)
    until = size * (math.log(size) + 2) / total  # by then nearly every coordinate has a dart
    pending = np.bincount(rows, minlength=n_rows) > 0
    while pending.any():
        live = pending[row]
        k, r, w, at = key[live], row[live], room[live], np.zeros(int(live.sum()))
        while len(k):
            k = mix(k + seeds(1, 7)[0])
            at = at - np.log(_uniform(k))
            early = at <= until[r]
            k, r, w, at = k[early], r[early], w[early], at[early]
            dart = mix(k ^ seeds(1, 11)[0])
            hit = _uniform(mix(dart + np.uint64(1))) < w
            where, when, what = r[hit] * size + (dart[hit] % np.uint64(size)).astype(np.int64), at[hit], dart[hit]
            order = np.lexsort((-when, where))  # the last write to a place is its earliest dart
            where, when, what = where[order], when[order], what[order]
            last = np.append(where[1:] != where[:-1], True)[:len(where)]
            where, when, what = where[last], when[last], what[last]
            sooner = when < best.ravel()[where]
            best.ravel()[where[sooner]], out.ravel()[where[sooner]] = when[sooner], what[sooner]
        pending &= np.isinf(best).any(axis=1)
        best[pending], until = np.inf, np.where(pending, until * 2, until)
    return out


def _sign(part: pa.RecordBatch, weigh) -> dict:
    rows, hashes, counts = shingles(*text_buffer(part.column("text")))
    n, size = part.num_rows, BANDS * BAND_SIZE
    coordinates = signatures(rows, hashes, weigh(counts), n, size).reshape(n, BANDS, BAND_SIZE)
    bands = np.zeros((n, BANDS), np.uint64)
    for i, seed in enumerate(seeds(BAND_SIZE, 50)):
        bands += coordinates[:, :, i] * seed
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * seeds(1, 60)[0]).view(np.int64)
    filled = np.bincount(rows, minlength=n) > 0
    content = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
    for total, seed in zip(content, seeds(2, 70)):
        np.add.at(total, rows, mix(hashes * seed + counts.astype(np.uint64)))
    offsets = np.append(0, np.cumsum(np.where(filled, BANDS, 0)))
    return {"doc_id": part.column("doc_id"),
            "content": pa.array(np.char.add(np.char.add(content[0].astype(str), "-"), content[1].astype(str)).tolist()
                                if n else [], pa.string(), mask=~filled),
            "bands": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands[filled].ravel()))}


def set_weights(counts: np.ndarray) -> np.ndarray:
    """Every distinct shingle weighs one: plain Jaccard similarity."""
    return np.ones(len(counts))


def _similar(part: pa.RecordBatch, least: float, weigh) -> dict:
    sides = [shingles(*text_buffer(part.column(c))) for c in ("text", "other_text")]
    n = part.num_rows
    rows, hashes, weights = (np.concatenate(x) for x in zip(*[(r, h, weigh(c)) for r, h, c in sides]))
    order = np.lexsort((hashes, rows))
    rows, hashes, weights = rows[order], hashes[order], weights[order]
    same = np.flatnonzero((rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(rows[same], np.minimum(weights[same], weights[same + 1]), n)
    joint = np.bincount(rows, weights, n) - shared
    keep = pa.array(shared >= least * joint - 1e-9)
    return {"a": part.column("a").filter(keep), "b": part.column("b").filter(keep)}


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(RANK_SLOTS)).astype(np.int64)


def _count_shingles(part: pa.RecordBatch) -> dict:
    slots, counts = np.unique(_slots(shingles(*text_buffer(part.column("text")))[1]), return_counts=True)
    return {"slot": pa.array(slots), "n": pa.array(counts)}


def _rare_shingles(part: pa.RecordBatch, least: float, weigh, common: np.ndarray) -> dict:
    """The rarest shingles of each text, with the weight from each one on to the most common.

    All that two texts share lies from their rarest shared shingle on. So texts of at least this
    similarity have that shingle where the remaining weight is still ``least`` of the whole.
    """
    rows, hashes, counts = shingles(*text_buffer(part.column("text")))
    order = np.lexsort((hashes, common[_slots(hashes)], rows))
    rows, hashes, weights = rows[order], hashes[order], weigh(counts)[order]
    total, before = np.bincount(rows, weights, part.num_rows), np.cumsum(weights) - weights
    rest = total[rows] - before + before[np.searchsorted(rows, rows)]
    keep = np.flatnonzero(rest >= least * total[rows] - 1e-6)
    rows = rows[keep]
    return {"doc_id": part.column("doc_id").take(pa.array(rows)), "component": part.column("component").take(pa.array(rows)),
            "shingle": pa.array(hashes[keep].view(np.int64)), "rest": pa.array(rest[keep]), "total": pa.array(total[rows])}


def _pairs_across(texts: DataFrame, similarity: float, weigh) -> DataFrame:
    """Pairs (a, b) of ``texts`` (doc_id, component, text) that may be similar, none within a component.

    No pair of at least this similarity is missing. Texts that share only common shingles, such as
    those of a page template, don't pair up unless these alone would make them similar.
    """
    common = np.zeros(RANK_SLOTS, np.int64)
    counted = map_texts(texts, _count_shingles, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(common)
    rare = map_texts(texts, lambda part: _rare_shingles(part, similarity, weigh, shared.value),
                     "doc_id bigint, component bigint, shingle bigint, rest double, total double")
    half = similarity / (1 + similarity)  # similar texts share at least this part of their summed weights
    light, heavy = rare.where(F.col("rest") >= 2 * half * F.col("total") - 1e-6).alias("light"), rare.alias("heavy")
    light_total, heavy_total = F.col("light.total"), F.col("heavy.total")
    return (light.join(heavy, (F.col("light.shingle") == F.col("heavy.shingle"))
                       & (F.col("light.component") != F.col("heavy.component"))
                       & (F.struct("light.total", "light.doc_id") < F.struct("heavy.total", "heavy.doc_id"))
                       & (light_total >= similarity * heavy_total - 1e-6)
                       & (F.least("light.rest", "heavy.rest") >= half * (light_total + heavy_total) - 1e-6))
            .select(F.least("light.doc_id", "heavy.doc_id").alias("a"), F.greatest("light.doc_id", "heavy.doc_id").alias("b"))
            .distinct())


def _similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, weigh) -> DataFrame:
    """The ``pairs`` (a, b) whose texts have at least this similarity."""
    compared = (pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b"))
    return map_texts(compared, lambda part: _similar(part, similarity, weigh), "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, weigh=set_weights) -> DataFrame:
    """Group documents (doc_id, text) whose texts are linked by pairs of at least this similarity.

    Similarity is the Jaccard similarity of five-word shingles without regard to case and
    punctuation, weighted by ``weigh`` (shingle counts to weights). Texts with equal shingles are
    one text from the start and are joined as such. Returns one row per distinct doc_id: doc_id,
    class_id (the smallest doc_id of the class) and class_texts (how many distinct texts the class
    has). A document without words and one without near copies are classes of their own. Rows
    without doc_id are left out; if a doc_id comes with several texts, these are one document.

    Members of a bucket are compared with its most central ones first. Where that leaves a bucket in
    several components, all pairs between these that can be similar are compared as well.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    (map_texts(texts, lambda part: _sign(part, weigh), "doc_id bigint, content string, bands array<bigint>")
     .write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")

    # One document stands for all with the same shingles.
    owners = signed.where("content is not null").groupBy("content").agg(
        F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first"))
    buckets = owners.select("first.doc_id", F.explode("first.bands").alias("band"))
    counts = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = buckets.join(counts, "band")
    # In a family of edited copies the original meets the most others, so it leads its buckets.
    central = met.groupBy("doc_id").agg(F.sum("n").alias("central"))
    met.join(central, "doc_id").select("band", "doc_id", "central").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    lead = F.struct("central", "doc_id")
    hubs = met.groupBy("band").agg(F.array_compact(F.array(*[
        F.max(F.when(F.pmod(F.xxhash64("doc_id", "band"), F.lit(HUBS)) == h, lead)) for h in range(HUBS)])).alias("hubs"))
    led = met.join(hubs, "band").select("band", "doc_id", F.col("hubs.doc_id").alias("hubs"))
    pairs = (led.select("doc_id", F.explode("hubs").alias("hub")).where("doc_id != hub")
             .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    near = texts.dropDuplicates(["doc_id"]).join(met.select("doc_id").distinct(), "doc_id")
    _similar_pairs(pairs, near, similarity, weigh).write.parquet(f"{folder}/links")
    copies = (signed.join(owners.select("content", F.col("first.doc_id").alias("owner")), "content")
              .select(F.col("doc_id").alias("a"), F.col("owner").alias("b")).where("a != b"))
    classes = connected_components(spark.read.parquet(f"{folder}/links").union(copies)).withColumnRenamed("node", "doc_id")

    others = (led.where(~F.array_contains("hubs", F.col("doc_id"))).join(classes, "doc_id", "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = others.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = others.join(split, "band").select("doc_id", "component").distinct()
    near.join(apart, "doc_id").select("doc_id", "component", "text").write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    if not apart.isEmpty():
        _similar_pairs(_pairs_across(apart, similarity, weigh), apart, similarity, weigh).write.parquet(f"{folder}/more_links")
        more = spark.read.parquet(f"{folder}/more_links")
        if not more.isEmpty():
            classes = connected_components(classes.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
                                           .union(more)).withColumnRenamed("node", "doc_id")

    found = (signed.select("doc_id").distinct().join(classes, "doc_id", "left")
             .select("doc_id", F.coalesce("component", "doc_id").alias("class_id")))
    sizes = (owners.select("first.doc_id").join(classes, "doc_id").groupBy(F.col("component").alias("class_id"))
             .agg(F.count("*").alias("class_texts")))
    return found.join(sizes, "class_id", "left").select("doc_id", "class_id", F.coalesce("class_texts", F.lit(1)).alias("class_texts"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document of the documents table."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of every class, once, with its columns unchanged.

    Rows without doc_id can't be told apart and all stay.
    """
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return (docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(*docs.columns).union(docs.where("doc_id is null")))
