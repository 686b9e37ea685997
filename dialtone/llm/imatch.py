"""I-Match fingerprints: hashes of a text's terms of middling rarity.

Very common terms say nothing about a text and very rare ones are often
accidents, so only terms within a band of document frequencies count, the
lexicon.  A fingerprint has one hash for each of several random subsets of the
lexicon, over the distinct terms of the text that are in the subset.  Large
subsets tell whether texts are all but equal; small ones, which hold only a few
of a text's terms, still agree when half of it has changed.  So the share of
subsets in which two texts agree says how alike they are.

Where near copies of one text are a large part of the corpus, their terms are
too common for the lexicon.  A fingerprint therefore has a second row of hashes,
over all the text's terms, and a mark if few of them are in the lexicon; texts are
compared by all terms where either has the mark.

Term hashes are joined by exclusive or, which gives the same result as hashing
the sorted terms would: it does not depend on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import words

LEAST_SHARE, MOST_SHARE = 0.001, 0.1  # of all documents that hold a lexicon term
# A subset of level k holds 1 in 2^k lexicon terms.  Most are small, as those tell degrees of likeness apart.
LEVELS = [1, 2, 3, 4] + 4 * [5] + 6 * [6] + 8 * [7] + 10 * [8]
ALWAYS = 0  # a term that every text has, so that each keeps a row
FEW = 0.25  # a text with a smaller share of its terms in the lexicon is compared by all of them


def _terms(text: Column) -> Column:
    return F.array_distinct(words(F.lower(text)))


def lexicon(docs: DataFrame) -> DataFrame:
    """Hashes of the terms within the band.

    A term in it is in at least one in a thousand documents, so there are at
    most a thousand times as many as an average text has terms, however large
    the corpus: small enough to broadcast.
    """
    n = docs.count()
    terms = docs.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("t")).select(F.xxhash64("t").alias("term"))
    held = terms.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    return held.where((F.col("docs") >= max(2, LEAST_SHARE * n)) & (F.col("docs") <= max(2, MOST_SHARE * n))).select("term")


def _subset_hashes() -> list[Column]:
    """For each subset, the exclusive or of its terms' hashes; 0 if the text has none."""
    own, out = F.xxhash64("term"), []
    for i, level in enumerate(LEVELS):
        bits = F.shiftrightunsigned(F.xxhash64("term", F.lit(i // 6)), 10 * (i % 6))
        chosen = (bits.bitwiseAND((1 << level) - 1) == 0) & (F.col("term") != ALWAYS)
        out.append(F.coalesce(F.bit_xor(F.when(chosen, own)), F.lit(0).cast("long")))
    return out


def fingerprints(rows: DataFrame, texts: list[str], known: DataFrame) -> DataFrame:
    """`rows` with each column named in `texts` replaced by its fingerprint; `known` is the lexicon.

    A fingerprint has the hashes over lexicon terms, `some`, over all terms,
    `every`, and whether the text has `few` of the former.  Equal texts have
    equal fingerprints, and null texts count as empty.  A text without terms in any
    subset has a hash of the whole text in `every`, and is like equal texts
    only.  Repeated rows each keep their own.
    """
    key = ["_row", *(c for c in rows.columns if c not in texts)]
    sides = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.coalesce(c, F.lit("")).alias("body")) for i, c in enumerate(texts)]))
    found = rows.withColumn("_row", F.monotonically_increasing_id()).select(*key, sides.alias("_s"))
    term = F.explode(F.array_append(_terms(F.col("_s.body")), F.lit("\n"))).alias("_t")  # no term holds white space
    found = found.select(*key, F.col("_s.side").alias("_side"), F.xxhash64("_s.body").alias("_whole"), term)
    found = found.withColumn("term", F.when(F.col("_t") == "\n", ALWAYS).otherwise(F.xxhash64("_t"))).drop("_t")
    found = found.join(F.broadcast(known.withColumn("_in", F.lit(True))), "term", "left").withColumn("_known", F.col("_in").isNotNull())
    found = found.groupBy(*key, "_side", "_whole", "_known").agg(
        F.count_if(F.col("term") != ALWAYS).alias("_n"), *[h.alias(f"_h{i}") for i, h in enumerate(_subset_hashes())])
    found = found.select(*key, "_side", "_whole", "_known", "_n", F.array(*[f"_h{i}" for i in range(len(LEVELS))]).alias("_hashes"))
    part = lambda side, known, c: F.max(F.when((F.col("_side") == side) & (F.col("_known") == known), F.col(c)))
    parts = found.groupBy(*key).agg(*[
        part(side, known, c).alias(f"{c}{side}{int(known)}") for side in range(len(texts)) for known in (False, True) for c in ("_hashes", "_n")],
        *[F.max(F.when(F.col("_side") == side, F.col("_whole"))).alias(f"_whole{side}") for side in range(len(texts))])
    return parts.select(*key[1:], *[_joined(side).alias(name) for side, name in enumerate(texts)])


def _joined(side: int) -> Column:
    """The fingerprint from its parts."""
    empty = lambda hashes: F.forall(hashes, lambda x: x == 0)
    some = F.coalesce(f"_hashes{side}1", F.array_repeat(F.lit(0).cast("long"), len(LEVELS)))
    every = F.zip_with(some, f"_hashes{side}0", lambda a, b: a.bitwiseXOR(b))
    n = F.coalesce(f"_n{side}1", F.lit(0))
    few = (n < FEW * (n + F.col(f"_n{side}0"))) | empty(some)
    return F.struct(some.alias("some"), F.when(empty(every), F.array(f"_whole{side}")).otherwise(every).alias("every"), few.alias("few"))


def written(fingerprint: str) -> Column:
    """A fingerprint as text: `f` if few terms are in the lexicon, else `m`, then both rows of hashes in hexadecimal."""
    code = lambda hashes: F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
    return F.concat(F.when(F.col(f"{fingerprint}.few"), "f").otherwise("m"), code(F.col(f"{fingerprint}.some")), F.lit("-"), code(F.col(f"{fingerprint}.every")))


def alike(a: str, b: str) -> Column:
    """How alike two texts are, by their lexicon terms, or by all terms if either has few of them."""
    few = F.col(f"{a}.few") | F.col(f"{b}.few")
    side = lambda c: F.when(few, F.col(f"{c}.every")).otherwise(F.col(f"{c}.some"))
    return likeness(side(a), side(b))


def likeness(a: Column, b: Column) -> Column:
    """Of the subsets in which either text has terms, the share in which they agree; texts without terms must be equal."""
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    used = F.size(F.filter(both, lambda x: (x["a"] != 0) | (x["b"] != 0)))
    same = F.size(F.filter(both, lambda x: (x["a"] != 0) & (x["a"] == x["b"])))
    return F.when(used > 0, same / used).otherwise(F.lit(0.0))
