import os
import random

import numpy as np
import pytest

from dialtone.llm import byte_pairs as bp

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "a", " ", "  a  b \n\n c", "aaa aaaa aaaaa", "x" * 5000, "ab" * 3000, "thequickbrownfox" * 300, "don't we'll 'tis", "a\tb \tc  \td",
       "<|endoftext|>a<|endoftext|>  b<|endoftext", "漢字かな" * 700, "՘֋ x\x1c\x1d y\x85 z　 w", "🙂🙃 é", " \x0b\x0c\r\n", "\x00\x01"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def test_ids_equal_those_of_the_library(tokenizer):
    rng = random.Random(1)
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABC0123+/") for _ in range(30_000))
    scripts = "".join(map(chr, rng.sample([c for c in range(0x20000) if not 0xD800 <= c < 0xE000], 10_000)))
    texts = [*ODD, letters, scripts, " ".join(ODD)]
    ids = [np.frombuffer(i, "<i4").tolist() for i in bp.Encoder(tokenizer).encode(texts)]
    assert ids == [library().encode(t, add_special_tokens=False).ids for t in texts]


def test_long_words_merge_like_short_ones(tokenizer):
    encoder, rng = bp.Encoder(tokenizer), random.Random(2)
    for _ in range(30):
        word = "".join(rng.choice(["a", "b", "the", "ing", "é"]) for _ in range(rng.randint(1, 200)))
        symbols = encoder.symbol[np.frombuffer(word.encode(), np.uint8)]
        merged, _ = bp.merge_words(symbols.copy(), np.array([len(symbols)]), encoder.merges)
        assert bp.merge_long_word(symbols, encoder.merges).tolist() == merged.tolist()


def test_a_text_in_slices(tokenizer, monkeypatch):
    text = "some words,  more words\n\n and 　 others " * 40
    monkeypatch.setattr(bp, "SLICE", 50)
    assert np.frombuffer(bp.Encoder(tokenizer).encode([text])[0], "<i4").tolist() == library().encode(text).ids


def test_round_trip_through_tables(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "a"])] + [(None, "no id", "y"), (1, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    decoded = bp.decode(bp.encode(docs, tokenizer), tokenizer).collect()
    assert sorted(((r.doc_id, r.text) for r in decoded), key=repr) == sorted(((i, t or "") for i, t, _ in rows), key=repr)
    cut = spark.createDataFrame([(1, [12520]), (2, None), (3, [999_999])], "doc_id long, ids array<int>")
    assert [r.text for r in bp.decode(cut, tokenizer).orderBy("doc_id").collect()] == [library().decode([12520]), "", ""]
    assert bp.encode(docs.limit(0), tokenizer).count() == 0
