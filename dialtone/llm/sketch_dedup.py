"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  Documents with equal sets form one class, and
only one member of each class goes on.  A class gets a sketch: every shingle
is thrown into one of T bins, round after round, each bin keeping the least
(round, hash) it meets, until no bin is empty; from round T on all shingles go
to one bin after the other, so every bin fills.  Two sets agree in a bin with a
probability equal to their similarity, and the bins are spread evenly enough
for tight concentration.  Bands of bins that agree make candidates.

A bucket of thousands of near copies is not expanded into pairs.  Each member
is first compared with the bucket's most central one, the class whose buckets
hold most others.  Members that are still in different components after that
are compared with each other only where they share one of their rarest shingles,
so texts that have a template in common, but too little else, never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialized
from .components import components

BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
M1, M2, M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
WORDS_KEPT = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * M2
    x = (x ^ (x >> np.uint64(27))) * M3
    return x ^ (x >> np.uint64(31))


ROUND_SEEDS = _mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * M1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for as long as they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct `size`-word shingles of a text as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.  A-Z count as a-z.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(size, len(found))
    out = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out * M1 + h[i: len(h) - width + 1 + i])
    return np.unique(out)


def sketch(items: np.ndarray) -> np.ndarray:
    """The T bins of a non-empty set: in each, the least (round, hash) of the items that fell into it."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(BINS, empty)
    start, step = 0, max(1, -(-4 * BINS // len(items)))
    while start < 2 * BINS:
        rounds = np.arange(start, min(start + step, 2 * BINS), dtype=np.uint64)
        h = _mix(items[None, :] ^ ROUND_SEEDS[rounds.astype(np.int64), None])
        place = (h % np.uint64(BINS)).astype(np.int64)
        late = rounds >= BINS
        if late.any():
            place[late] = (rounds[late].astype(np.int64) - BINS)[:, None]
        # the hash's upper bits rank the items of one round; the round ranks first
        value = (rounds[:, None] << np.uint64(48)) | (_mix(h) >> np.uint64(16))
        np.minimum.at(bins, place.ravel(), value.ravel())
        start += len(rounds)
        # rounds that were computed beyond the one that filled the last bin only add greater values
        if not (bins == empty).any():
            break
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of bins."""
    rows = bins.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = _mix(key * M1 + rows[:, i])
    return key


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles, set_key (a hash of its shingle set; null for an empty one) and band keys.

    Equal sets have equal sketches, so a document repeated in a batch is sketched once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                items = shingles(text, size, hashes)
                sizes.append(len(items))
                if not len(items):
                    keys.append(None)
                    bands.append(None)
                    continue
                key = _set_key(items)
                if key not in known:
                    if len(known) >= 10_000:
                        known.clear()
                    known[key] = band_keys(sketch(items)).view(np.int64)
                keys.append(key)
                bands.append(known[key])
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_key", "bands"],
            )

    return _texts(docs).withColumn("text_key", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>")


def _set_key(items: np.ndarray) -> int:
    """A signed 64-bit hash of a shingle set."""
    key = xxhash.xxh3_64_intdigest(items.tobytes())
    return key - (1 << 64) if key >> 63 else key


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set_key and its full shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t, size, hashes) for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [pa.array(map(_set_key, sets), pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["set_key", "items"],
            )

    return _texts(docs).mapInArrow(run, "set_key long, items array<long>")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (u, v) with the full sets a and b, and how much of their union they have in common."""
    a = sets.select(F.col("set_key").alias("u"), F.col("items").alias("a"))
    b = sets.select(F.col("set_key").alias("v"), F.col("items").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return pairs.join(a, "u").join(b, "v").withColumn("common", common).withColumn(
        "total", F.size("a") + F.size("b") - F.col("common"))


def _linked(percent: int) -> Column:
    return F.col("common") * 100 >= F.col("total") * percent


def _rarest(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per class u of `classes`: those of its rarest shingles that others have too.

    Each `item` has its place `at` in the set's order from rare to common; n
    is the size of the set.  A linked set misses at most (100 - percent)
    percent of the shingles, so one of them is among the first places.
    """
    items = sets.join(classes, sets["set_key"] == classes["u"]).select("u", F.size("items").alias("n"), F.explode("items").alias("item"))
    shared = items.groupBy("item").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    listed = items.join(shared, "item").groupBy("u", "n").agg(F.array_sort(F.collect_list(F.struct("held", "item"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    room = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1 - own
    first = listed.withColumn("own", own).withColumn("first", F.slice("shared", F.lit(1), F.greatest(room, F.lit(0))))
    placed = first.select("u", "n", "own", F.posexplode("first").alias("place", "s"))
    return placed.select("u", "n", (F.col("own") + F.col("place")).alias("at"), F.col("s.item").alias("item"))


def _still_open(stars: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one centre that are in different components and may be linked.

    Of two linked sets the smaller one misses at most (100 - percent) /
    (100 + percent) of its shingles in the larger one.  So in an order from
    rare to common, one of the smaller set's first places, up to that share,
    holds a shingle that is among the larger set's `_rarest`.  The first such
    shingle leaves room for no more common ones than the shorter rest.
    Members in the component of their centre are not paired with each other.
    """
    root = lambda node: roots.select(F.col("node").alias(node), F.col("root").alias(f"root_{node}"))
    placed = stars.join(root("u"), "u", "left").join(root("v"), "v", "left").select(
        "u", "v", F.coalesce("root_u", "u").alias("root"), F.coalesce("root_v", "v").alias("main"))
    several = placed.groupBy("v").agg(F.count(F.lit(1)).alias("members"), F.max(F.col("root") != F.col("main")).alias("open"))
    placed = materialized(placed.join(several.where("open and members > 1").select("v"), "v"))
    rare = materialized(_rarest(placed.select("u").distinct(), sets, percent))

    rows = placed.withColumn("apart", F.col("root") != F.col("main")).drop("main").join(rare, "u")
    x, y = (rows.select("v", "item", *[F.col(c).alias(f"{side}_{c}") for c in ("u", "root", "n", "at", "apart")]) for side in "xy")
    y = y.where(F.col("y_at") <= F.floor(F.col("y_n") * (100 - percent) / (100 + percent)))
    room = F.least(F.col("x_n") - F.col("x_at"), F.col("y_n") - F.col("y_at"))
    fits = room * (100 + percent) >= (F.col("x_n") + F.col("y_n")) * percent
    larger = F.struct("x_n", "x_u") > F.struct(F.col("y_n").alias("x_n"), F.col("y_u").alias("x_u"))
    met = x.join(y.where("y_apart"), ["v", "item"]).unionByName(x.where("x_apart").join(y.where("not y_apart"), ["v", "item"]))
    return met.where(larger & (F.col("x_root") != F.col("y_root")) & fits).select(
        F.col("x_u").alias("u"), F.col("y_u").alias("v")).distinct()


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles and `least`, the doc_id and text_key of its group's first row.

    `least` is null for rows without a doc_id or without words.
    """
    rows = materialized(sketches(docs, size))
    classes = materialized(rows.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.min_by("bands", "doc_id").alias("bands")))
    member = classes.select("set_key", F.explode("bands").alias("band"))
    crowd = member.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    member = materialized(member.join(crowd, "band"))

    ranked = member.join(member.groupBy("set_key").agg(F.sum("crowd").alias("met")), "set_key")
    centre = ranked.groupBy("band").agg(F.max(F.struct("met", "set_key")).alias("c"))
    stars = member.join(centre, "band").select(F.col("set_key").alias("u"), F.col("c.set_key").alias("v"))
    stars = materialized(stars.where("u <> v").distinct())

    wanted = member.select("set_key").distinct()
    bearers = classes.join(wanted, "set_key", "left_semi").select("first.doc_id")
    sets = shingle_sets(docs.join(bearers, "doc_id", "left_semi"), size)
    sets = materialized(sets.join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"]))

    links = materialized(_with_sets(stars, sets).where(_linked(percent)).select("u", "v"))
    late = _with_sets(_still_open(stars, components(links), sets, percent), sets).where(_linked(percent)).select("u", "v")
    roots = components(links.union(late))

    whole = classes.join(roots, classes["set_key"] == roots["node"], "left").select(
        "set_key", "first", F.coalesce("root", "set_key").alias("root"))
    least = whole.groupBy("root").agg(F.min("first").alias("least"))
    named = whole.join(least, "root").select("set_key", "least")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("least")).alias("least"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    `component_id` is the least doc_id that can be reached over links, the
    document's own included; `kept` marks the document that bears it.  A
    document without words or text has no shingle, no link, and is kept.  A
    row without doc_id is kept with a null component_id.  Rows that repeat a
    doc_id each get their own result.  Banding misses a pair at the threshold
    itself with a probability of 7 in 100,000, and more similar ones less.
    """
    component = F.coalesce("least.doc_id", "doc_id")
    return _grouped(docs, size, percent).select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near-duplicates.

    Rows are told apart by doc_id and text, so where two texts share an id,
    only the one that is a copy goes.  Of rows that repeat both, one stays.
    Rows without an id all stay.
    """
    row = ["doc_id", "text_key"]
    judged = _grouped(docs, size, percent).where("doc_id is not null").groupBy(*row).agg(
        F.first("least").alias("least"), F.count(F.lit(1)).alias("rows"))
    judged = materialized(judged.withColumn("goes", F.coalesce(F.struct(*row) != F.col("least"), F.lit(False))).where("goes or rows > 1"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("binary")).alias("text_key"),
                        F.struct(*docs.columns).alias("row"))
    left = keyed.join(judged, row, "left_anti")
    again = keyed.join(judged.where("not goes"), row, "left_semi").dropDuplicates(row)
    return left.unionByName(again).select("row.*")
