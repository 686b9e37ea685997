"""Which tokens of two tokenizers stand for the same text, and which pairs go together most often.

Both tokenizers encode a text; where tokens of both end at the same byte, the
text is cut, and the tokens between two cuts form a group.  The spans that the
libraries report give the coarse cuts, at ends of characters.  Groups with
characters of several bytes are cut again by the bytes that their tokens decode
to, since a token may hold a part of a character.

Neither tokenizer has tokens that begin inside a word and reach into the space
or punctuation after it, so texts are aligned word by word, and most words of a corpus
have been seen before.  Counts of token pairs over the corpus stay
distributed.  The most common pairs travel with the tasks: a pair that makes up
1 in 500,000 of all is one of 500,000 at most.  The others meet their counts in
a join.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .byte_pairs import byte_letters
from .common import LETTERS, MARKS, SPACES, Recent

# Words end before a space or line end.  Other white space may be in one token with what stands before it, as in ;\r
STAYS = SPACES.replace(r"\t-\r ", r"\t\x0b-\r")
WORDS = re.compile(f" ?[{LETTERS}]+(?![^ \n{MARKS}])|[{SPACES}]*[^{SPACES}]+(?:[{STAYS}][{SPACES}]*[^{SPACES}]*)*|[{SPACES}]+")
REACHES_ON = re.compile(f"[^{SPACES}][ \n]|[{LETTERS}][{MARKS}]")
KEPT, LONGEST_KEPT = 350_000, 64
WIDTH = 32  # a pair of ids is one number: the first times 2^32, plus the second
COMMON = 500_000
LARGE = 256  # links of a group that are listed one by one

# Of one word: whether the tokens of both sides give back its text; how many each side has, and groups; the groups, each
# ending with a semicolon; pairs of linked ids, and how often each counts, as 64-bit integers.
Aligned = tuple[bool, int, int, int, str, bytes, bytes]
BROKEN: Aligned = (False, 0, 0, 0, "", b"", b"")


class Aligner(Recent):
    """Alignments of words, remembered while they fit.

    `tokenizer_json` is the content of a tokenizers file with byte-level
    tokens, `piece_model` that of a SentencePiece model with byte pieces.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as model_pb2
        from tokenizers import Tokenizer

        super().__init__(KEPT)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        added = {t["id"]: t["content"].encode() for t in json.loads(tokenizer_json)["added_tokens"]}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.first_bytes = added | {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if i not in added}

        model = model_pb2.ModelProto.FromString(piece_model)
        model.normalizer_spec.add_dummy_prefix = False  # texts come with the space that it would add
        if model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("a model that drops white space cannot be aligned")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        kinds = model_pb2.ModelProto.SentencePiece
        self.second_bytes = {
            i: bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.replace("▁", " ").encode()
            for i, p in enumerate(model.pieces)}
        self.first_sizes, self.second_sizes = (
            np.array([len(known.get(i, b"")) for i in range(max(known) + 1)]) for known in (self.first_bytes, self.second_bytes))
        control = {i for i, p in enumerate(model.pieces) if p.type in (kinds.CONTROL, kinds.UNKNOWN)}
        for known, special in ((self.first_bytes, added), (self.second_bytes, control)):
            if any(REACHES_ON.search(b.decode("utf-8", "ignore")) for i, b in known.items() if i not in special):
                raise ValueError("a token reaches from a word into what stands after it")

    def learn(self, words: list[str]) -> None:
        """Align words that are not yet known, all of them together."""
        if not words:
            return
        firsts = self.tokenizer.encode_batch(words, add_special_tokens=False)
        seconds = self.pieces.encode(words, return_type="offset_mapping", num_threads=1)
        sides = [(self.first_bytes, [e.ids for e in firsts]), (self.second_bytes, [p["ids"] for p in seconds])]
        data = "".join(words).encode()
        if any(b"".join(map(known.__getitem__, chain.from_iterable(ids))) != data for known, ids in sides):
            whole = [all(b"".join([known[i] for i in ids[at]]) == w.encode() for known, ids in sides) for at, w in enumerate(words)]
            if not all(whole):
                self.update({w: BROKEN for w, good in zip(words, whole, strict=True) if not good})
                return self.learn([w for w, good in zip(words, whole, strict=True) if good])
        first = Side(words, sides[0][1], [e.offsets for e in firsts], self.first_sizes, parts_end=False)
        second = Side(words, sides[1][1], [p["offsets"] for p in seconds], self.second_sizes, parts_end=True)
        self.update(zip(words, align(words, first, second), strict=True))

    def words(self, texts: list[str]) -> list[list[Aligned]]:
        """The alignment of each word of each text."""
        split = [WORDS.findall(t) for t in texts]
        new = self.missing(split)
        for start in range(0, len(new), 8192):
            self.learn(new[start: start + 8192])
        out = [list(map(self.__getitem__, ws)) for ws in split]
        for w in new:
            if len(w) > LONGEST_KEPT:
                del self[w]
        return out


class Side:
    """One tokenizer's tokens of many words in a row: `ids`, the byte at which each `ends`, and the ends of characters among these."""

    def __init__(self, words: list[str], ids: list[list[int]], spans: list[list[tuple[int, int]]], bytes_of: np.ndarray, parts_end: bool):
        """`parts_end`: of the tokens of one character only the last has a span; otherwise each spans the whole character."""
        self.sizes = np.array([len(i) for i in ids])
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, int(self.sizes.sum()))
        self.ends = np.cumsum(bytes_of[self.ids])
        span = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(self.ids)).reshape(-1, 2)
        span += np.repeat(np.cumsum([0, *map(len, words[:-1])]), self.sizes)[:, None]
        begin, end = span.T
        self.character = end > begin if parts_end else np.append(begin[1:] >= end[:-1], True)


def align(words: list[str], first: Side, second: Side) -> list[Aligned]:
    """Cut the tokens of many words into groups."""
    cuts = np.intersect1d(first.ends[first.character], second.ends[second.character])
    if not all(map(str.isascii, words)):
        # groups with characters of several bytes are cut again, by what their tokens decode to
        letters = np.frombuffer("".join(words).encode(), np.uint8)
        wide = np.add.reduceat(letters >= 128, np.concatenate(([0], cuts[:-1]))) > 0
        inner = np.intersect1d(first.ends, second.ends)
        cuts = np.union1d(cuts, inner[wide[np.searchsorted(cuts, inner)]])
    counts, lows, groups = [], [], []
    for side in (first, second):
        stops = np.searchsorted(side.ends, cuts) + 1
        lows.append(np.concatenate(([0], stops[:-1])))
        counts.append(stops - lows[-1])
        groups.append(np.repeat(np.arange(len(cuts)), counts[-1]))
    # written: each group's tokens of the first side, then those of the second, with the mark that follows each
    n, m = len(first.ids), len(second.ids)
    place = np.concatenate((np.arange(n) + lows[1][groups[0]], np.arange(m) + (lows[0] + counts[0])[groups[1]]))
    marks, ids = np.full(n + m, ",", object), np.empty(n + m, np.int64)
    ids[place] = np.concatenate((first.ids, second.ids))
    ends = np.cumsum(counts[0] + counts[1])
    marks[ends - 1] = ";"
    marks[ends - counts[1] - 1] = "|"
    parts = [f"{i}{mark}" for i, mark in zip(ids.tolist(), marks.tolist(), strict=True)]
    # linked: every token of the first side in a group with every one of the second, equal ones counted together in large groups
    products = counts[0] * counts[1]
    small = products <= LARGE
    each = np.where(small, counts[1], 0)[groups[0]]
    left = np.repeat(np.arange(n), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + lows[1][groups[0][left]]
    pairs, times = first.ids[left] << WIDTH | second.ids[right], np.ones(len(left), np.int64)
    group_of_pair = groups[0][left]
    for g in np.flatnonzero(~small):
        own, own_n = np.unique(first.ids[lows[0][g]: lows[0][g] + counts[0][g]], return_counts=True)
        other, other_n = np.unique(second.ids[lows[1][g]: lows[1][g] + counts[1][g]], return_counts=True)
        at = np.searchsorted(group_of_pair, g)
        pairs = np.insert(pairs, at, (own[:, None] << WIDTH | other).ravel())
        times = np.insert(times, at, (own_n[:, None] * other_n).ravel())
        group_of_pair = np.insert(group_of_pair, at, np.full(len(own) * len(other), g))

    token_ends = [np.concatenate(([0], np.cumsum(s.sizes))) for s in (first, second)]
    group_ends = np.searchsorted(lows[0], token_ends[0]).tolist()
    pair_ends = (8 * np.searchsorted(group_of_pair, group_ends)).tolist()
    part_ends = (token_ends[0] + token_ends[1]).tolist()
    pair_data, time_data = pairs.tobytes(), times.tobytes()
    same: dict[bytes, bytes] = {}  # most words count each pair once, and share the bytes that say so
    return [
        (True, a, b, g2 - g, "".join(parts[p:p2]), pair_data[q:q2], same.setdefault(t := time_data[q:q2], t))
        for a, b, (g, g2), (p, p2), (q, q2) in zip(
            first.sizes.tolist(), second.sizes.tolist(), pairwise(group_ends), pairwise(part_ends), pairwise(pair_ends), strict=True)]


_ALIGNERS: dict[int, Aligner] = {}


def aligner_for(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """This worker's aligner, which one task leaves to the next."""
    key = hash((tokenizer_json, piece_model))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(tokenizer_json, piece_model)
    return _ALIGNERS[key]


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per row of `docs` (doc_id, text): its groups, and how often each pair of ids is linked in it.

    `groups` is written as `a1,a2|b1;a3|b2,b3`.  Texts get a space in front.
    Null and empty texts have no tokens, nor has a text that either
    tokenizer doesn't give back; their groups are the empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = aligner_for(tokenizer_json, piece_model), TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            texts = [f" {t}" if t else "" for t in batch.column("text").to_pylist()]
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), aligner.words(texts), strict=True):
                whole, n_a, n_b, n_groups, groups, pairs, times = zip(*words, strict=True) if words else [()] * 7
                if not all(whole):
                    n_a = n_b = n_groups = groups = pairs = times = ()
                pairs, times = (np.frombuffer(b"".join(x), np.int64) for x in (pairs, times))
                if times.sum() == len(pairs):  # each counts once
                    pairs, times = np.unique(pairs, return_counts=True)
                else:
                    pairs, at = np.unique(pairs, return_inverse=True)
                    times = np.bincount(at, times).astype(np.int64)
                out.append((row, doc_id, sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), "".join(groups)[:-1], pairs, times))
                row += 1
            if out:
                kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                      names=[c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Per pair of ids: `docs`, how many texts link it, and `top`, whether no other pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    first = F.shiftright("pair", WIDTH).alias("first")
    counts = _stored(counts.select("pair", "docs", first), "pair-counts")
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))  # one row for each token of a vocabulary at most
    return counts.join(F.broadcast(most), "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("top"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder, as compressed Parquet, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Judge the links of aligned texts by how common they are among all of them.

    `aligned` comes from `align_texts`, less or plus any columns but row,
    pairs and times; the other columns are returned with n_best and count_sum.
    A link's count is how many texts have it; `n_best` says how many links no
    other partner of their first token beats, `count_sum` adds up the counts.
    Rows that share an id, or are equal, each get their result and count as
    texts of their own.
    """
    aligned = _stored(aligned, "alignments")
    counts = count_pairs(aligned)
    every = aligned.agg(F.coalesce(F.sum(F.size("pairs")), F.lit(0))).first()[0]
    common = F.broadcast(counts.where(F.col("docs") * COMMON >= every))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    judged = [F.sum(F.when(F.col("top"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    rare = links.join(common, "pair", "left_anti").join(counts, "pair").groupBy("row").agg(*judged)
    sums = links.join(common, "pair").groupBy("row").agg(*judged).unionByName(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
