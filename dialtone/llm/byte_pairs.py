"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A text is cut at white space and after words into chunks, of which most in a
corpus have been seen before.  New ones are split into words by the vocabulary's own rules and
merged together: the symbols of many words lie in one flat array, and each
round joins the lowest-ranked pair of every word at once.  Ranks are found by
binary search over the sorted keys of all pairs.  Joining a pair only makes pairs
of higher rank, so a round may join all places of a word's lowest pair.

A word of thousands of symbols would need as many rounds.  Such words go
through their ranks in ascending order instead, and only the places next to a
joined pair are looked up again.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import LETTERS, MARKS, SPACES, Recent

CHUNKS = re.compile(f"[{SPACES}]+(?![^{SPACES}])|[{SPACES}]?[{LETTERS}]+(?![^{SPACES}{MARKS}])|[{SPACES}]?[^{SPACES}]+")
WORD_END = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")
# What byte-level vocabularies take as a word.  Below U+0530 all versions of Unicode agree about letters and digits.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
AGREED = "\u0530"
SLICE = 1 << 20  # characters of a very long text that are handled at a time
KEPT, LONGEST_KEPT = 500_000, 64
LONG = 1024
NONE = np.iinfo(np.int64).max


class Merges:
    """The vocabulary's pairs: `lookup` finds the rank and the joined symbol of many at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order, joined[order]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks, NONE for pairs that never join, and joined symbols."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NONE), self.joined[at]


def _every_other(follows: np.ndarray) -> np.ndarray:
    """Of places in order, those that join: where equal pairs overlap, as in aaa, the first, the third and so on.

    `follows` tells of each place but the first whether it overlaps the one before.
    """
    place = np.arange(len(follows) + 1)
    start = np.maximum.accumulate(np.where(np.concatenate(([False], follows)), 0, place))
    return (place - start) % 2 == 0


def merge_words(symbols: np.ndarray, sizes: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Merge many words, whose symbols follow each other; returns their symbols and sizes after it."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    done_symbols, done_words = [], []
    while len(symbols):
        ranks, joined = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        ranks[:-1], joined[:-1] = merges.lookup(symbols[:-1], symbols[1:])
        ranks[:-1][word[:-1] != word[1:]] = NONE
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
        at = np.flatnonzero((ranks == lowest) & (ranks != NONE))
        at = at[_every_other(np.diff(at) == 1)] if len(at) else at
        symbols[at] = joined[at]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        finished = lowest == NONE
        done_symbols.append(symbols[finished])
        done_words.append(word[finished])
        stays &= ~finished
        symbols, word = symbols[stays], word[stays]
    if not done_words:
        return symbols, sizes
    word = np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(sizes))


def merge_long_word(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge one very long word, rank by rank."""
    n = len(symbols)
    symbols = np.append(symbols, -1)  # an end that joins with nothing
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    ranks, joined = np.full(n + 1, NONE), np.zeros(n + 1, np.int64)
    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def look_up(at: np.ndarray) -> None:
        ranks[at], joined[at] = merges.lookup(symbols[at], symbols[after[at]])
        at = at[ranks[at] != NONE]
        at = at[np.argsort(ranks[at], kind="stable")]
        found, first = np.unique(ranks[at], return_index=True)
        for rank, part in zip(found.tolist(), np.split(at, first[1:]), strict=False):
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(part)

    look_up(np.arange(n))
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.unique(np.concatenate(places.pop(rank)))
        at = at[ranks[at] == rank]
        if not len(at):
            continue
        at = at[_every_other(after[at[:-1]] == at[1:])]
        gone = after[at]
        symbols[at] = joined[at]
        after[at] = after[gone]
        before[after[at]] = at
        symbols[gone], ranks[gone] = -1, NONE
        ahead = before[at]
        look_up(np.unique(np.concatenate((at, ahead[ahead >= 0]))))
    return symbols[symbols >= 0]


class Surfaces(dict):
    """What each id decodes to; ids without a token decode to nothing."""

    def __missing__(self, _: int) -> bytes:
        return b""


class Encoder(Recent):
    """Token ids of chunks of text, as 32-bit integers, remembered while they fit."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import pre_tokenizers

        super().__init__(KEPT)
        spec = json.loads(tokenizer_json)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or spec["normalizer"]:
            raise ValueError("not a byte-level pair vocabulary that leaves texts as they are")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.split_added = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(model["vocab"], pairs)
        self.vocabulary, self.letters = model["vocab"], byte_letters()
        self.symbol = np.array([self.vocabulary[letter] for letter in self.letters])

    def surfaces(self) -> Surfaces:
        byte = {letter: b for b, letter in enumerate(self.letters)}
        plain = {i: bytes([byte[c] for c in t]) for t, i in self.vocabulary.items() if t not in self.added}
        return Surfaces(plain | {i: t.encode() for t, i in self.added.items()})

    def split_words(self, chunk: str) -> list[str]:
        if chunk.isascii() or max(chunk) < AGREED:
            return WORDS.findall(chunk)
        return [chunk[start:end] for _, (start, end) in self.library_split(chunk)]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not yet known."""
        split = [self.split_words(c) for c in chunks]
        counts = [len(ws) for ws in split]
        words = [w.encode() for w in chain.from_iterable(split)]
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.symbol[np.frombuffer(b"".join(words), np.uint8)]
        long = np.repeat(sizes > LONG, sizes)
        merged, merged_sizes = merge_words(symbols[~long], np.where(sizes > LONG, 0, sizes), self.merges)
        if long.any():
            ends, parts = np.cumsum(sizes), np.split(merged, np.cumsum(merged_sizes)[:-1])
            for i in np.flatnonzero(sizes > LONG):
                parts[i] = merge_long_word(symbols[ends[i] - sizes[i]: ends[i]], self.merges)
            merged, merged_sizes = np.concatenate(parts), np.array([len(p) for p in parts])
        ends = np.concatenate(([0], np.cumsum(merged_sizes)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        data = merged.astype("<i4").tobytes()
        self.update(zip(chunks, [data[4 * a: 4 * b] for a, b in zip(ends, ends[1:], strict=False)], strict=True))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts in which nothing stands for an added token."""
        split = [CHUNKS.findall(t) for t in texts]
        new = self.missing(split)
        if new:
            self.learn(new)
        out = [b"".join(map(self.__getitem__, cs)) for cs in split]
        for c in new:
            if len(c) > LONGEST_KEPT:
                del self[c]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts; the strings of added tokens become those tokens."""
        parts: list[str | bytes] = []
        counts = []
        for text in texts:
            before = len(parts)
            for part in self.split_added.split(text) if any(t in text for t in self.added) else [text]:
                if part in self.added:
                    parts.append(self.added[part].to_bytes(4, "little"))
                elif part:
                    parts.extend(slices(part))
            counts.append(len(parts) - before)
        plain = [i for i, p in enumerate(parts) if isinstance(p, str)]
        start = 0
        while start < len(plain):  # as many parts at a time as make up a slice
            stop, held = start, 0
            while stop < len(plain) and held < SLICE:
                held += len(parts[plain[stop]])
                stop += 1
            for i, ids in zip(plain[start:stop], self.encode_plain([parts[i] for i in plain[start:stop]]), strict=True):
                parts[i] = ids
            start = stop
        rest = iter(parts)
        return [b"".join(next(rest) for _ in range(n)) for n in counts]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Bytes that print as Latin-1 characters stand for themselves; the others take the letters from U+0100 on.
    """
    shown = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


def slices(text: str) -> Iterator[str]:
    """A long text in parts that end with a word."""
    start = 0
    while len(text) - start > SLICE:
        found = WORD_END.search(text, start + SLICE)
        if not found:
            break
        yield text[start: found.start()]
        start = found.start()
    yield text[start:]


_ENCODERS: dict[int, tuple[Encoder, Surfaces]] = {}


def encoder_for(tokenizer_json: str) -> tuple[Encoder, Surfaces]:
    """This worker's encoder and decoding table, which one task leaves to the next."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        encoder = Encoder(tokenizer_json)
        _ENCODERS[key] = encoder, encoder.surfaces()
    return _ENCODERS[key]


def id_lists(values: list[bytes]) -> pa.Array:
    """Lists of 32-bit integers from their bytes."""
    offsets = np.cumsum([0, *(len(v) // 4 for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), "<i4")))


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and ids.

    `tokenizer_json` is the content of a tokenizers file with a byte-level
    pair vocabulary; ids equal those of that library without special tokens
    around the text.  Null and empty texts have no ids.  Repeated rows each
    get their ids, and other columns are left alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = encoder_for(tokenizer_json)
        for batch in batches:
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), id_lists(ids)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of `encoded` (doc_id, ids): doc_id, ids and text.

    Ids without a token count as nothing, null ids as none; bytes that are
    not UTF-8, which cut-off ids can leave, become U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, surfaces = encoder_for(tokenizer_json)
        for batch in batches:
            ids = batch.column("ids")
            ends, values = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist(), ids.flatten().to_numpy()
            found = [map(surfaces.__getitem__, values[a:b].tolist()) for a, b in pairwise(ends)]
            texts = [b"".join(tokens).decode("utf-8", "replace") for tokens in found]
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
