"""Token ids in length-delimited binary record files, with a separate offset index.

A record file is a row of frames.  A frame is

    length of the payload     unsigned 64-bit
    masked checksum of that   unsigned 32-bit
    payload
    masked checksum of it     unsigned 32-bit

all little-endian.  A payload is a flag byte (1 if the document has an id),
the id as a signed 64-bit integer, the width of a token id in bytes (2 or 4),
and the token ids as unsigned integers of that width.  A checksum is the
CRC-32 of the bytes, rotated right by 15 bits plus a constant, so that a
checksum of data that hold checksums stays useful.

The index, a Parquet table, says where each document's frame lies; a reader
that shuffles documents seeks by it.  Files are named by the attempt that
wrote them, and only the index of finished attempts counts, so a task that
runs again after a lost executor leaves no broken or double records.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialized

LENGTH, CHECK, HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<BqB")
INDEX = "doc_id long, shard int, file string, at long, size long, n_tokens long"
WORDS_KEPT = 1_500_000
ROWS_RETURNED = 10_000


def masked_checksum(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = LENGTH.pack(len(payload))
    return b"".join((length, CHECK.pack(masked_checksum(length)), payload, CHECK.pack(masked_checksum(payload))))


def read_frame(f) -> memoryview | None:
    """The next payload of an open record file, None at its end; damaged frames raise."""
    head = f.read(LENGTH.size + CHECK.size)
    if not head:
        return None
    if len(head) < LENGTH.size + CHECK.size or CHECK.unpack_from(head, LENGTH.size)[0] != masked_checksum(head[: LENGTH.size]):
        raise ValueError("damaged record length")
    size = LENGTH.unpack_from(head)[0]
    data = memoryview(f.read(size + CHECK.size))
    if len(data) < size + CHECK.size or CHECK.unpack_from(data, size)[0] != masked_checksum(data[:size]):
        raise ValueError("damaged record")
    return data[:size]


def payload_of(doc_id: int | None, ids: bytes, width: int) -> bytes:
    return HEAD.pack(doc_id is not None, doc_id or 0, width) + ids


def parse_payload(payload: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """doc_id and token ids."""
    known, doc_id, width = HEAD.unpack_from(payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=HEAD.size)


class WordIds(dict):
    """Token ids of white-space separated words as bytes, remembered while they fit.

    For tokenizers that drop white space and never join words over it, the ids
    of a text are those of its words in order, and most words of a corpus
    have been seen before.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # where A and a have the same ids anyway, they share an entry; special tokens in a text keep their case
        self.fold = '"Lowercase"' in json.dumps(json.loads(tokenizer_json).get("normalizer"))
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [(t.lower() if self.fold and b"<" not in t else t).split() for t in texts]
        known = [list(map(self.get, ws)) for ws in split]
        new = list({w for ws, ids in zip(split, known, strict=True) if None in ids for w, i in zip(ws, ids, strict=True) if i is None})
        if not new:
            return [b"".join(ids) for ids in known]
        if len(self) + len(new) > WORDS_KEPT:
            first = dict(islice(self.items(), WORDS_KEPT // 2))  # common words are met early
            self.clear()
            self.update(first)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        kind = "H" if self.width == 2 else "I"
        self.update(zip(new, [array(kind, e.ids).tobytes() for e in found], strict=True))
        return [b"".join([self[w] if i is None else i for w, i in zip(ws, ids, strict=True)] if None in ids else ids)
                for ws, ids in zip(split, known, strict=True)]


_WORDS: dict[int, WordIds] = {}


def _word_ids(tokenizer_json: str) -> WordIds:
    """This worker's word table, which one task leaves to the next."""
    key = hash(tokenizer_json)
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = WordIds(tokenizer_json)
    return _WORDS[key]


def write_records(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode texts and write them to record files in `folder`, in ascending doc_id order; returns the index.

    Shards follow each other in that order too; rows without an id come
    first, and rows that share one are ordered by their text.  A null text
    counts as empty: its record holds the end id alone.  `tokenizer_json`
    is the content of a tokenizers file that drops white space.  `folder`
    must be one that all executors reach; Arrow opens it, so it may be a
    mounted path or an object store.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    records, index = f"{folder.rstrip('/')}/records", f"{folder.rstrip('/')}/index"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _word_ids(tokenizer_json), TaskContext.get().partitionId()
        end = end_id.to_bytes(encoder.width, "little")
        store, root = fs.FileSystem.from_uri(records)
        name = f"{shard:06d}-{uuid.uuid4().hex}.rec"
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out:
            at = 0
            for batch in batches:
                ids = [i + end for i in encoder.encode(batch.column("text").to_pylist())]
                docs_ = batch.column("doc_id").to_pylist()
                frames = [frame(payload_of(d, i, encoder.width)) for d, i in zip(docs_, ids, strict=True)]
                out.write(b"".join(frames))
                sizes = [len(f) for f in frames]
                starts = [at, *(np.cumsum(sizes[:-1]) + at).tolist()] if sizes else []
                at += sum(sizes)
                yield pa.record_batch([
                    batch.column("doc_id"), pa.array([shard] * len(ids), pa.int32()), pa.array([name] * len(ids), pa.string()),
                    pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array([len(i) // encoder.width for i in ids], pa.int64()),
                ], names=["doc_id", "shard", "file", "at", "size", "n_tokens"])

    ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, INDEX).write.parquet(index)
    return docs.sparkSession.read.parquet(index)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the record files that the index names: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it; `ids_crc32` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.  Each file
    has a task of its own, which holds one record at a time and checks every
    checksum.
    """
    records = f"{folder.rstrip('/')}/records"
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("held"), F.count(F.lit(1)).alias("docs"))
    before = F.sum("held").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = materialized(files.select("file", "docs", F.coalesce(before, F.lit(0)).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(records)
        for row in (r for batch in batches for r in batch.to_pylist()):
            start, left = row["start"], row["docs"]
            with store.open_input_stream(f"{root}/{row['file']}", buffer_size=1 << 20) as f:
                while left:
                    found = []
                    for _ in range(min(left, ROWS_RETURNED)):
                        payload = read_frame(f)
                        if payload is None:
                            raise ValueError(f"{row['file']} ends {left - len(found)} records early")
                        doc_id, tokens = parse_payload(payload)
                        found.append((doc_id, start, len(tokens), zlib.crc32(tokens.astype("<u4"))))
                        start += len(tokens)
                    left -= len(found)
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found, strict=True)],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # a fixed number of partitions, as adaptive execution would put such small rows into one
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(folder: str, file: str, at: int) -> tuple[int | None, np.ndarray]:
    """One document's id and token ids, by its row of the index."""
    store, root = fs.FileSystem.from_uri(f"{folder.rstrip('/')}/records")
    with store.open_input_file(f"{root}/{file}") as f:
        f.seek(at)
        return parse_payload(read_frame(f))
