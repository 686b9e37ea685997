import os
import random

import numpy as np
import pytest

from dialtone.llm import sentence_pieces as sp

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return sp.load_vocabulary(MODEL)


def library_encoder(vocabulary):
    """The sentencepiece library over the same pieces and scores, as a unigram model."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(MODEL, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    by_id = {i: score for i, score in vocabulary.pieces.values()}
    for i, piece in enumerate(model.pieces):
        piece.score = by_id.get(i, 0) / sp.UNIT
        if piece.type == pb.ModelProto.SentencePiece.USER_DEFINED:
            piece.type = pb.ModelProto.SentencePiece.NORMAL
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def score_of(ids, vocabulary):
    by_id = {i: score for i, score in vocabulary.pieces.values()}
    return sum(by_id.get(i, 0) for i in ids)


def test_best_pieces_score_as_high_as_the_library(vocabulary):
    library, encoder = library_encoder(vocabulary), sp.Encoder(vocabulary)
    rng = random.Random(5)
    words = ["the", "quick", "naïve", "internationalisation", "x1", "...", "Straße", "aaaaaa", "don't", "return"]
    for _ in range(200):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "   ", "\n", ""]) for _ in range(12))
        ids = np.frombuffer(encoder.encode(" " + text)[0], "<i4").tolist()
        theirs = library.encode(text)
        assert len([i for i in ids if i < 259]) == len([i for i in theirs if i < 259])
        assert abs(score_of(ids, vocabulary) - score_of(theirs, vocabulary)) < 200


ODD = ["", None, " ", "  two  spaces  ", "a", "\n\n", "tab\tand\x0bmore", "▁ literal ▁▁ marks", "漢字かな交じり文", "🙂🙃 " * 30,
       "word " * 300, "n" * 900, " " * 400, "line\n" * 120, "\x00\x01", "été à la plage, " * 60]


@pytest.mark.parametrize("chunk", [16, 41, 32_768])
def test_round_trip_and_score_do_not_depend_on_chunks(spark, vocabulary, chunk):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, "a"])], "doc_id int, text string, ids string")
    out = {r.doc_id: r for r in sp.encode(docs, vocabulary, chunk=chunk).collect()}
    encoder = sp.Encoder(vocabulary)
    assert len(out) == len(ODD) + 1
    for i, text in enumerate(ODD):
        row = out[i]
        ids, score = encoder.encode(" " + text.replace(sp.MARK, sp.LITERAL_MARK)) if text else (b"", 0)
        assert row.exact and row.n_chars == len(text or "") and row.n_tokens == len(row.ids)
        assert row.score == score / sp.UNIT
        assert sp.decode(np.array(row.ids, "<i4").tobytes(), vocabulary.surfaces())[1:] == (text or "")
    decoded = sp.decode_documents(sp.encode(docs, vocabulary, chunk=chunk), vocabulary)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate([*ODD, "a"])}


def test_matrices_combine_associatively(vocabulary):
    encoder, text, width = sp.Encoder(vocabulary), " unbelievably long unspaced" + "internationalisation" * 4, vocabulary.longest
    parts = [encoder.transfer(text[s - 1: s] if s else "", text[s: s + 2 * width - 1], min(width, len(text) - s)) for s in range(0, len(text), width)]
    a, b, c = parts[:3]
    assert (sp.combine(sp.combine(a, b), c) == sp.combine(a, sp.combine(b, c))).all()
    whole = parts[0]
    for m in parts[1:]:
        whole = sp.combine(whole, m)
    assert whole[0, 0] == encoder.encode(text)[1]


def test_empty_table(spark, vocabulary):
    assert sp.encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
