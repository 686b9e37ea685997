import io
import os
import random
import zlib

import numpy as np
import pytest

from dialtone.llm import token_records as tr

TEXTS = ["The cat's 12 hats", None, "", " \n\t ", "Él <|endoftext|> <|ENDOFTEXT|> x", "İI ΑΣ ß ﬁ", "a\x0bb\x0cc\x00d\x1ce", "naïve  café", "x" * 5000,
         "THE END", "don't\n\nstop", "🙂 漢字"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_records_hold_what_the_tokenizer_gives(spark, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    rows = [(i * 7 % 100, t, "y") for i, t in enumerate(TEXTS)] + [(None, "no id", "z")]
    random.Random(0).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    index = {r.doc_id: r for r in tr.write_records(docs, str(tmp_path), tokenizer, 1).collect()}
    got = {r.doc_id: r for r in tr.read_records(spark, str(tmp_path)).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        r = got.pop(doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        at = index[doc_id]
        assert tr.read_document(str(tmp_path), at.file, at.at)[1].tolist() == ids
    assert not got


def test_damage_is_noticed():
    data = bytearray(tr.frame(b"payload"))
    whole = io.BytesIO(data)
    assert tr.read_frame(whole) == b"payload" and tr.read_frame(whole) is None
    for i in range(len(data)):
        broken = bytes(data[:i]) + bytes([data[i] ^ 1]) + bytes(data[i + 1:])
        with pytest.raises(ValueError):
            tr.read_frame(io.BytesIO(broken))
    with pytest.raises(ValueError):
        tr.read_frame(io.BytesIO(data[:-1]))


def test_files_are_read_by_tasks_of_their_own(spark, tokenizer, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 200) as text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small shards, for several files
    try:
        files = tr.write_records(docs, str(tmp_path), tokenizer, 1).select("file").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    read = tr.read_records(spark, str(tmp_path))
    assert files > 1 and read.rdd.getNumPartitions() == files
    assert read.count() == 3000


def test_empty_table(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tr.write_records(docs, str(tmp_path), tokenizer, 1).count() == 0
    assert tr.read_records(spark, str(tmp_path)).count() == 0
