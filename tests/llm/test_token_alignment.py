import os
import random
from collections import Counter

import pytest

from dialtone.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["", None, "a", " ", "  a  b \n\n c", "aaa aaaa", "x" * 3000, "don't we'll", "<|endoftext|>a</s><s><unk>", "漢字かな交じり文、🙂 🙃é" * 9, "a mark ▁ here",
       "\x1c y\x85 z　 w", "a\tb \tc  \td;\r\nif ();\r\n", "\x00 b", "naïve  café", "line\nnext\n\n  in", "ไทยภาษา" * 9, "é ﬁ ½ ²", "꽶怃"]


@pytest.fixture(scope="module")
def files():
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def plain():
    """Groups of a whole text, by comparing the bytes at which tokens end."""
    import sentencepiece
    from tokenizers import Tokenizer

    pieces, tokenizer = sentencepiece.SentencePieceProcessor(model_file=PIECES), Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    letters = {letter: b for b, letter in enumerate(ta.byte_letters())}

    def piece(i):
        text = pieces.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode()

    def ends(tokens):
        out, at = [], 0
        for t in tokens:
            at += len(t)
            out.append(at)
        return out

    def groups(text):
        encoded, second = tokenizer.encode(f" {text}", add_special_tokens=False), pieces.encode(text or "")
        a, b = [bytes(letters[c] for c in t) for t in encoded.tokens], [piece(i) for i in second]
        if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
            return []
        shared, out = set(ends(a)) & set(ends(b)), {}
        for side, (ids, stops) in enumerate(((encoded.ids, ends(a)), (second, ends(b)))):
            for i, stop in zip(ids, stops, strict=True):
                out.setdefault(min(s for s in shared if s >= stop), ([], []))[side].append(i)
        return [out[s] for s in sorted(out)]

    return groups


def test_counts_equal_plain_ones(spark, files, plain, monkeypatch):
    rng = random.Random(3)
    words = ["the", " quick", "naïve", "12345", " 漢字", ";\r\n", "  ", "\n", "Straße", "unbelievably", "🙂", ".", ",\t"]
    texts = ODD + ["".join(rng.choice(words) for _ in range(40)) for _ in range(40)] + ["a", "same text", "same text"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, "an id twice", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, pairs string")
    found = [(i, plain(t)) for i, t, _ in rows]
    links = [Counter((a, b) for firsts, seconds in groups for a in firsts for b in seconds) for _, groups in found]
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = []
    for (doc_id, groups), own in zip(found, links, strict=True):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
                         sum(n for p, n in own.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in own.items()), written))
    for common in (500_000, 50):  # with all pairs travelling with the tasks, and with few of them
        monkeypatch.setattr(ta, "COMMON", common)
        got = ta.link_counts(ta.align_texts(docs, *files)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_large_groups_count_equal_pairs_together(files, monkeypatch):
    texts = [f" {t}" for t in ODD if t]
    one_by_one = ta.Aligner(*files).words(texts)
    monkeypatch.setattr(ta, "LARGE", 1)
    together = ta.Aligner(*files).words(texts)

    def links(word):
        out = Counter()
        for pair, n in zip(memoryview(word[5]).cast("q"), memoryview(word[6]).cast("q"), strict=True):
            out[pair] += n
        return out

    assert [[w[:5] for w in ws] for ws in together] == [[w[:5] for w in ws] for ws in one_by_one]
    assert [[links(w) for w in ws] for ws in together] == [[links(w) for w in ws] for ws in one_by_one]


def test_empty_table(spark, files):
    assert ta.link_counts(ta.align_texts(spark.createDataFrame([], "doc_id long, text string"), *files)).count() == 0
