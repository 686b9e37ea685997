"""SentencePiece encoding and decoding, with very long documents encoded in parallel.

A text is cut into the pieces of a vocabulary so that the sum of the pieces'
log probabilities is greatest (the unigram rule).  Characters without a piece
are written as their UTF-8 bytes, so decoding gives back every text exactly.

A document longer than a chunk is split.  A piece may reach over the edge of
a chunk, so the state at an edge is how many characters past it the last piece
ends.  Each chunk yields a matrix: the best score from every state at its left
edge to every state at its right edge.  Matrices combine by the (max, +)
product, which is associative: blocks of chunks are multiplied in parallel, a
scan over the blocks finds the states at their edges, and a scan inside each
block those of its chunks.  With both states known, each chunk is traced back
on its own.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized

CHUNK = 32_768
BLOCK = 64
NEVER = -(1 << 60)
UNIT = 1 << 20  # log probabilities are integers of this many units, so sums do not depend on their order
MARK = "▁"  # stands for a space inside pieces
LITERAL_MARK = "\udfff"  # stands for U+2581 itself; no text holds a lone surrogate
RUNS = re.compile(" *[^ \n]+| +|\n")  # no piece reaches from one of these into the next
RUNS_KEPT = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """`pieces`: (id, score) by text, with spaces as spaces; `name` tells vocabularies apart."""

    name: str
    pieces: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    longest: int

    def surfaces(self) -> dict[int, bytes]:
        """What each id decodes to."""
        out = {i: text.encode() for text, (i, _) in self.pieces.items()}
        return out | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file on the driver; a vocabulary is small and travels with the tasks.

    A unigram model stores log probabilities.  A merge model (BPE) stores each
    piece's merge rank as a whole negative number instead; its pieces get the
    log probabilities of Zipf's law for those ranks.
    """
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(sp.get_piece_size())
    plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    by_byte = {sp.id_to_piece(i): i for i in ids if sp.is_byte(i)}
    if len(by_byte) != 256:
        raise ValueError(f"{model_file} has no byte pieces, so it cannot encode every text")
    scores = {i: sp.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        total = math.log(sum(1 / (1 - s) for s in scores.values()))
        scores = {i: -math.log(1 - s) - total for i, s in scores.items()}
    pieces = {sp.id_to_piece(i).replace(MARK, " "): (i, round(scores[i] * UNIT)) for i in plain}
    for text in pieces:
        if " " in text.lstrip(" ") or "\n" in text:
            raise ValueError(f"piece {text!r} reaches over the end of a word")
    return Vocabulary(
        hashlib.sha256(repr(pieces).encode()).hexdigest(), pieces,
        tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)), max(map(len, pieces)),
    )


class Encoder(dict):
    """The best pieces of a run of text, as (ids as 32-bit integers, score), remembered while they fit."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.lost = min(s for _, s in vocabulary.pieces.values()) - 10 * UNIT
        # a tree by character; under the key "" stand the (score, id) of the piece that ends there
        self.tree: dict = {}
        for text, (i, score) in vocabulary.pieces.items():
            node = self.tree
            for char in text:
                node = node.setdefault(char, {})
            node[""] = (score, i)

    def steps(self, text: str, start: int) -> list[tuple[int, int]]:
        """(length, score) of every piece that begins at `start`, or of the character alone if it has no piece."""
        out, node = [], self.tree.get(text[start])
        end = start
        while node is not None:
            end += 1
            if "" in node:
                out.append((end - start, node[""][0]))
            node = node.get(text[end]) if end < len(text) else None
        if not out or out[0][0] > 1:
            out.append((1, self.lost))
        return out

    def best(self, text: str) -> tuple[bytes, int]:
        n, tree = len(text), self.tree
        score, came, piece = [0] + [NEVER] * n, [0] * (n + 1), [-1] * (n + 1)
        for p, char in enumerate(text):
            so_far, node, end = score[p], tree.get(char), p
            if node is None or "" not in node:
                if so_far + self.lost > score[p + 1]:
                    score[p + 1], came[p + 1], piece[p + 1] = so_far + self.lost, p, -1
            while node is not None:
                end += 1
                if "" in node:
                    gain, i = node[""]
                    if so_far + gain > score[end]:
                        score[end], came[end], piece[end] = so_far + gain, p, i
                if end == n:
                    break
                node = node.get(text[end])
        ids, p = [], n
        while p:
            start = came[p]
            if piece[p] < 0:
                char = MARK if text[start] == LITERAL_MARK else text[start]
                ids.extend([self.vocabulary.byte_ids[b] for b in reversed(char.encode())])
            else:
                ids.append(piece[p])
            p = start
        return array("i", ids[::-1]).tobytes(), score[n]

    def __missing__(self, run: str) -> tuple[bytes, int]:
        found = self.best(run)
        if len(run) <= 64:
            if len(self) >= RUNS_KEPT:
                self.clear()
            self[run] = found
        return found

    def encode(self, text: str) -> tuple[bytes, int]:
        """Ids and score of a text (or of a part of one) in which spaces stand for themselves."""
        parts = list(map(self.__getitem__, RUNS.findall(text)))
        return b"".join([ids for ids, _ in parts]), sum([score for _, score in parts])

    def _reach(self, text: str, entries: int, stop: int) -> np.ndarray:
        """[p, i]: the best score from character i to p, over pieces that begin before `stop`."""
        width = self.vocabulary.longest
        best = np.full((stop + width, width), NEVER, np.int64)
        best[np.arange(entries), np.arange(entries)] = 0
        for p in range(stop):
            if best[p].max() > NEVER // 2:
                for length, s in self.steps(text, p):
                    np.maximum(best[p + length], best[p] + s, out=best[p + length])
        return best

    def transfer(self, before: str, text: str, size: int) -> np.ndarray:
        """[i, j]: the best score from i characters into a chunk to j characters past its end.

        `text` is the chunk of `size` characters and those that follow it;
        `before` is the character ahead of it.  Where a run of text ends
        inside the chunk all paths meet, so only the parts before the first
        and after the last such place have to be kept apart by state.
        """
        width = self.vocabulary.longest
        whole = before + text[: size + 1]
        cuts = [m.start() - len(before) for m in RUNS.finditer(whole) if m.start() >= len(before)]
        cuts = [c for c in cuts if c <= size]
        if not cuts:
            best = self._reach(text, min(width, size + 1), size)
            return best[size: size + width].T.copy()
        first, last = cuts[0], cuts[-1]
        head = np.full(width, NEVER, np.int64)
        entries = min(first + 1, width)
        head[:entries] = self._reach(text[:first], entries, first)[first][:entries]
        tail = self._reach(text[last:], 1, size - last)[size - last: size - last + width, 0]
        return np.maximum(head[:, None] + self.encode(text[first:last])[1] + tail[None, :], NEVER)


_ENCODERS: dict[str, tuple[Encoder, dict[int, bytes]]] = {}


def encoder_for(vocabulary: Vocabulary) -> tuple[Encoder, dict[int, bytes]]:
    """This worker's encoder and decoding table, which one task leaves to the next."""
    if vocabulary.name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.name] = Encoder(vocabulary), vocabulary.surfaces()
    return _ENCODERS[vocabulary.name]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product: the best scores over two neighbouring stretches of text."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), NEVER)


def edge_states(matrices: list[np.ndarray], entry: np.ndarray, leave: int) -> list[tuple[np.ndarray, int, int]]:
    """For each matrix in a row: the scores of the states before it, and the best path's states before and after it.

    `entry` has the scores of the states before the first; `leave` is the state after the last.
    """
    ahead = [entry]
    for m in matrices:
        ahead.append(np.maximum((ahead[-1][:, None] + m).max(axis=0), NEVER))
    out = []
    for scores, m in zip(reversed(ahead[:-1]), reversed(matrices), strict=True):
        came = int(np.argmax(scores + m[:, leave]))
        out.append((scores, came, leave))
        leave = came
    return out[::-1]


def decode(ids: bytes, surfaces: dict[int, bytes]) -> str:
    """The text of ids written by `Encoder.encode`."""
    return b"".join(map(surfaces.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode()


OUT = "doc_id long, n_chars long, score double, exact boolean, ids array<int>"


def _id_lists(values: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(v) // 4 for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), "<i4")))


def _encode_whole(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, surfaces = encoder_for(vocabulary)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [encoder.encode(" " + t.replace(MARK, LITERAL_MARK)) if t else (b"", 0) for t in texts]
            exact = [decode(ids, surfaces)[1:] == t for (ids, _), t in zip(found, texts, strict=True)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array([s / UNIT for _, s in found], pa.float64()), pa.array(exact), _id_lists([i for i, _ in found])],
                names=["doc_id", "n_chars", "score", "exact", "ids"],
            )

    return docs.mapInArrow(run, OUT)


CHUNKS = "row long, doc_id long, chunk int, last boolean, before string, size int, text string"


def _split(docs: DataFrame, chunk: int, ahead: int) -> DataFrame:
    """Chunks of documents, each with the characters that a piece may reach into; `row` tells documents apart."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = " " + text
                starts = range(0, len(text), chunk)
                yield pd.DataFrame({
                    "row": row, "doc_id": doc_id, "chunk": range(len(starts)), "last": [s + chunk >= len(text) for s in starts],
                    "before": [text[s - 1: s] if s else "" for s in starts],
                    "size": [min(chunk, len(text) - s) for s in starts], "text": [text[s: s + chunk + ahead] for s in starts],
                })
                row += 1

    return docs.mapInPandas(run, CHUNKS)


def _encode_in_chunks(docs: DataFrame, vocabulary: Vocabulary, chunk: int) -> DataFrame:
    width = vocabulary.longest
    unpack = lambda values: [np.frombuffer(v, np.int64).reshape(width, width) for v in values]
    parts = materialized(_split(docs, chunk, width - 1).repartition("row", "chunk"))

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, _ = encoder_for(vocabulary)
        for batch in batches:
            rows = zip(batch["before"], batch["text"], batch["size"], strict=True)
            found = [encoder.transfer(b, t.replace(MARK, LITERAL_MARK), n).tobytes() for b, t, n in rows]
            yield batch[["row", "chunk"]].assign(block=batch["chunk"] // BLOCK, matrix=found)

    of_chunks = materialized(parts.select("row", "chunk", "before", "size", "text").mapInPandas(
        matrices, "row long, chunk int, block int, matrix binary"))

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        found = unpack(group.sort_values("chunk")["matrix"])
        product = found[0]
        for m in found[1:]:
            product = combine(product, m)
        return group[["row", "block"]].head(1).assign(matrix=product.tobytes())

    def over_blocks(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        start = np.full(width, NEVER, np.int64)
        start[0] = 0
        states = edge_states(unpack(group["matrix"]), start, 0)
        return group[["row", "block"]].assign(entry=[s.tobytes() for s, _, _ in states], leave=[j for _, _, j in states])

    def in_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        states = edge_states(unpack(group["matrix"]), np.frombuffer(group["entry"].iat[0], np.int64), int(group["leave"].iat[0]))
        return group[["row", "chunk"]].assign(first=[i for _, i, _ in states], past=[j for _, _, j in states])

    of_blocks = of_chunks.groupBy("row", "block").applyInPandas(multiply, "row long, block int, matrix binary")
    edges = of_blocks.groupBy("row").applyInPandas(over_blocks, "row long, block int, entry binary, leave int")
    states = of_chunks.join(edges, ["row", "block"]).groupBy("row", "block").applyInPandas(
        in_block, "row long, chunk int, first int, past int")

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, surfaces = encoder_for(vocabulary)
        for batch in batches:
            rows = zip(batch["text"], batch["size"], batch["first"], batch["past"], strict=True)
            own = [text[first: size + past] for text, size, first, past in rows]
            found = [encoder.encode(t.replace(MARK, LITERAL_MARK)) for t in own]
            yield batch[["row", "doc_id", "chunk"]].assign(
                n_chars=[len(t) for t in own], score=[s for _, s in found],
                exact=[decode(ids, surfaces) == t for (ids, _), t in zip(found, own, strict=True)],
                ids=[np.frombuffer(ids, "<i4") for ids, _ in found],
            )

    traced = parts.join(states, ["row", "chunk"]).select(
        "row", "doc_id", "chunk", "text", "size", "first", "past",
    ).mapInPandas(trace, "row long, doc_id long, chunk int, n_chars long, score long, exact boolean, ids array<int>")
    return traced.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), (F.sum("n_chars") - 1).alias("n_chars"),
        (F.sum("score") / UNIT).alias("score"), F.bool_and("exact").alias("exact"),
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"),
    ).select("doc_id", "n_chars", "score", "exact", F.flatten("parts.ids").alias("ids"))


def encode(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """Per document: doc_id, n_chars, n_tokens, score, exact and ids.

    `score` is the log probability of the pieces; `exact` tells that the ids
    decode to the very text.  An empty or null text has no ids and the score
    0.  Like the usual encoders this puts a space before each text, which
    decoding takes away.  Where several segmentations share the best score,
    one of them is returned.  Repeated rows and ids each keep their own
    result; other columns of `docs` are left alone.
    """
    if chunk < vocabulary.longest:
        raise ValueError(f"a chunk must hold the longest piece, {vocabulary.longest} characters")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = _encode_whole(texts.where(F.length("text") < chunk), vocabulary)
    long = _encode_in_chunks(texts.where(F.length("text") >= chunk), vocabulary, chunk)
    return short.unionByName(long).select("doc_id", "n_chars", F.size("ids").cast("long").alias("n_tokens"), "score", "exact", "ids")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row with doc_id and ids: doc_id and the text; null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = vocabulary.surfaces()
        for batch in batches:
            texts = [decode(np.array(ids or [], "<i4").tobytes(), surfaces)[1:] for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")
