"""Mix sources to target weights, and deal the mix out to shards.

Each source's documents are dealt to blocks by hash and the blocks put in a
random order.  A source is taken as many whole times as its target allows, then
its blocks in order, and of the block where the target is reached as many
documents as fit.  Room that is left then goes on to the next blocks; documents
larger than the room are passed over.  How many blocks of each source go to which output shard is
drawn by a splitting tree: a node holds exact quotas of blocks by source, and its
left half gets a multivariate hypergeometric draw of them, as if all blocks had
been shuffled and cut in the middle.  So quotas are never missed, and every
shard has the sources in about the same shares.  In a shard documents are
shuffled locally.

Only counts of sources and blocks are planned with; texts do not move until
the shards are written.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.states import small_side
from ..session import materialized
from .common import words

WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150  # words of the mix, of all words
MOST_PASSES = 2
BLOCK_DOCS = 256  # at least; large sources have as many blocks as a block has documents
SHARD_LEVELS = 4
SEED = 17


def _unit(*what: Column) -> Column:
    """A number from 0 to 1 that depends on its arguments alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *what), 11).cast("double") / float(1 << 53)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = SHARE_PERCENT) -> DataFrame:
    """Per source: g_source, source_size, docs, target, in words.

    Sources in code point order, null last, weigh `weights` in turn and share
    `percent` percent of all words.  A target stops at twice its source's
    size, and the rest is shared again by weight.  In order of size to weight,
    the sources that stop come first, so running sums find them.
    """
    held = sizes.groupBy("g_source").agg(
        F.min("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = held.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    most = F.col("source_size") * MOST_PASSES
    order = Window.orderBy(most / F.col("weight"), "g_source")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * percent / 100 - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighed.withColumn("each", left / weight_left)
    open_ = shared.withColumn("stops", most <= F.col("each") * F.col("weight"))
    # all sources that do not stop share at the rate of the first of them
    rate = F.min_by(F.when(~F.col("stops"), F.col("each")), F.when(~F.col("stops"), most / F.col("weight"))).over(every)
    return open_.select("g_source", "source_size", "docs", F.when(
        F.col("stops"), most).otherwise(F.least(most, rate * F.col("weight"))).cast("double").alias("target"))


def _drawn(q: Column, total: Column, room: Column, *seed: Column) -> Column:
    """A hypergeometric draw: of `total` items, `q` of one source, how many of these fall among the first `room`."""
    start = F.struct(total.cast("long").alias("total"), room.cast("long").alias("room"), F.lit(0).cast("long").alias("got"))

    def one(s: Column, i: Column) -> Column:
        goes = F.when(_unit(*seed, i) * s["total"] < s["room"], 1).otherwise(0).cast("long")
        return F.struct((s["total"] - 1).alias("total"), (s["room"] - goes).alias("room"), (s["got"] + goes).alias("got"))

    return F.when(q > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), q), start, one)["got"]).otherwise(0).cast("long")


def split_quotas(quotas: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """(shard, g_source, blocks): exact quotas (g_source, blocks) dealt to 2^levels shards."""
    part = F.struct("g_source", F.col("blocks").cast("long").alias("q"))
    nodes = quotas.agg(F.array_sort(F.collect_list(part)).alias("quotas")).withColumn("node", F.lit(1).cast("long"))
    for _ in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x["q"])
        nodes = nodes.withColumn("total", total)
        start = F.struct(F.col("total").alias("total"), F.floor((F.col("total") + 1) / 2).cast("long").alias("room"),
                         F.array().cast("array<bigint>").alias("left"))

        def next_source(s: Column, x: Column) -> Column:
            bound = F.transform(F.array(_drawn(x["q"], s["total"], s["room"], F.col("node"), x["g_source"])), lambda got: F.struct(
                (s["total"] - x["q"]).alias("total"), (s["room"] - got).alias("room"), F.array_append(s["left"], got).alias("left")))
            return bound[0]

        nodes = nodes.withColumn("left", F.aggregate("quotas", start, next_source)["left"])
        side = lambda take: F.zip_with("quotas", "left", lambda x, got: F.struct(x["g_source"].alias("g_source"), take(x["q"], got).alias("q")))
        nodes = materialized(nodes.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), side(lambda q, got: got).alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), side(lambda q, got: q - got).alias("quotas")))).alias("n")).select("n.*"))
    return nodes.select((F.col("node") - (1 << levels)).cast("int").alias("shard"), F.inline("quotas")).select(
        "shard", "g_source", F.col("q").alias("blocks"))


def _last_pass(placed: DataFrame) -> DataFrame:
    """What the last, partial pass takes: g_source, block, most, taken.

    Of a block with null `taken` it takes the rows of up to `most` words, of
    the others the documents in `taken`.  `placed` has g_source, block, g_doc,
    size and, by source, rest: the words to take.

    A walk over a source's blocks passes over documents that are larger than
    the room, and stops at the block where the others do not all fit.  As many
    as fit are taken there, the largest first, and the next walk starts after it
    with the room left.  Every document passed over is larger than what is left
    in the end, so no source stays short while one of its documents would fit.
    """
    turn = F.xxhash64("g_source", "block", F.lit(SEED))
    rows = placed.where("size > 0").select("g_source", "block", "g_doc", "size", turn.alias("turn"))
    open_ = materialized(placed.groupBy("g_source").agg(F.floor(F.first("rest")).alias("room")).where("room > 0").withColumn(
        "after", F.lit(None).cast("long")))
    before = Window.partitionBy("g_source").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1)
    found = None
    while not open_.isEmpty():
        fits = rows.join(small_side(open_), "g_source").where("size <= room and (after is null or turn > after)")
        walk = fits.groupBy("g_source", "block", "turn", "room").agg(F.sum("size").alias("words"))
        walk = walk.withColumn("left", F.col("room") - F.coalesce(F.sum("words").over(before), F.lit(0)))
        walk = materialized(walk.where("left > 0"))
        edge = walk.where("words > left").select("g_source", "block", "turn", "left")

        units = fits.select("g_source", "block", "g_doc", "size").join(small_side(edge), ["g_source", "block"]).groupBy(
            "g_source", "block", "turn", "left", "g_doc").agg(F.sum("size").alias("size"))
        listed = units.groupBy("g_source", "block", "turn", "left").agg(
            F.sort_array(F.collect_list(F.struct("size", "g_doc")), asc=False).alias("units"))
        start = F.struct(F.col("left").alias("room"), F.array().cast("array<bigint>").alias("taken"))
        fitted = F.aggregate("units", start, lambda s, x: F.when(x["size"] <= s["room"], F.struct(
            (s["room"] - x["size"]).alias("room"), F.array_append(s["taken"], x["g_doc"]).alias("taken"))).otherwise(s))
        partly = materialized(listed.select("g_source", "block", "turn", fitted.alias("f")).select("g_source", "block", "turn", "f.*"))

        whole = walk.where("words <= left").select("g_source", "block", F.col("room").alias("most"), F.lit(None).cast("array<bigint>").alias("taken"))
        step = whole.unionByName(partly.where(F.size("taken") > 0).select("g_source", "block", F.lit(0).cast("long").alias("most"), "taken"))
        found = step if found is None else found.unionByName(step)
        open_ = partly.where("room > 0").select("g_source", "room", F.col("turn").alias("after"))
    none = placed.sparkSession.createDataFrame([], "g_source long, block long, most long, taken array<long>")
    return none if found is None else found


def plan(docs: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """Per row of `docs` (doc_id, text, source): its columns with size, source_size, target and shards.

    `shards` names the output shard of each copy that the mix takes, so its
    length is the number of copies.  A document's size is its number of words;
    null texts have none, and are taken when their block is.  Rows that repeat
    id, size and source are taken together.
    """
    rows = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    keyed = lambda d: d.withColumn("g_source", F.xxhash64(F.coalesce("source", F.lit("\n")))).withColumn(
        "g_doc", F.xxhash64("doc_id", "size", "g_source"))
    sizes = materialized(keyed(rows))
    sources = materialized(source_targets(sizes))
    per_block = F.greatest(F.lit(BLOCK_DOCS), F.sqrt("docs"))
    sources = sources.withColumn("n_blocks", F.ceil(F.col("docs") / per_block)).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    sources = sources.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    block = F.pmod(F.xxhash64("g_doc", F.lit(SEED)), F.col("n_blocks"))
    placed = sizes.join(sources, "g_source").withColumn("block", block)
    blocks = placed.groupBy("g_source", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"))
    blocks = materialized(blocks.join(_last_pass(placed), ["g_source", "block"], "left"))

    copies = F.col("passes") + F.when(F.col("most").isNotNull() | (F.col("words") == 0) & (F.col("passes") == 0), 1).otherwise(0)
    draws = blocks.select("g_source", "block", F.explode(F.when(copies > 0, F.sequence(F.lit(1).cast("long"), copies))).alias("copy"))
    nth = F.row_number().over(Window.partitionBy("g_source").orderBy(F.xxhash64("g_source", "block", "copy"), "block", "copy")) - 1
    draws = materialized(draws.withColumn("nth", nth.cast("long")))
    dealt = split_quotas(draws.groupBy("g_source").agg(F.count(F.lit(1)).alias("blocks")), levels)
    upto = F.sum("blocks").over(Window.partitionBy("g_source").orderBy("shard"))
    dealt = dealt.withColumn("upto", upto).where("blocks > 0").select(
        "g_source", "shard", F.explode(F.sequence(F.col("upto") - F.col("blocks"), F.col("upto") - 1)).alias("nth"))
    where = draws.join(dealt, ["g_source", "nth"]).groupBy("g_source", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("all_shards"))
    chosen = blocks.select("g_source", "block", "passes", "most", "taken").join(where, ["g_source", "block"], "left")

    every = keyed(docs.withColumn("size", F.size(words(F.col("text"))).cast("long")))
    every = every.join(small_side(sources.select("g_source", "source_size", "target", "n_blocks")), "g_source")
    every = every.withColumn("block", block).join(materialized(chosen), ["g_source", "block"], "left")
    # where the last pass takes a part of a block, the last copy holds the chosen documents alone
    chosen_here = F.when(F.col("taken").isNotNull(), F.array_contains("taken", F.col("g_doc")) | (F.col("size") == 0)).otherwise(
        F.col("size") <= F.col("most"))
    left_out = F.col("most").isNotNull() & ~chosen_here
    shards = F.coalesce(F.when(left_out, F.slice("all_shards", F.lit(1), F.col("passes").cast("int"))).otherwise(
        F.col("all_shards")), F.array().cast("array<int>"))
    return every.withColumn("shards", shards).drop("g_source", "g_doc", "n_blocks", "block", "passes", "all_shards", "most", "taken")


def mix(docs: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """The mix itself: each copy as a row with the columns of `docs`, one shard after the other, shuffled in each.

    A shard is written in up to as many parts as the session has shuffle partitions, so tasks stay small as the mix grows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    copies = plan(own, levels).select("row", F.posexplode("shards").alias("copy", "shard"))
    place = F.xxhash64("row.doc_id", "copy", "shard", F.lit(SEED))
    dealt = copies.withColumn("place", place).repartition("shard", F.pmod("place", F.lit(parts))).sortWithinPartitions("shard", "place")
    return dealt.select("row.*")


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, in words, and its shards."""
    planned = plan(docs.select("doc_id", "source", "text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")
