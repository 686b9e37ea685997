"""Jobs over a folder of tables: each reads what it needs and returns its whole result.

Vocabulary files are found in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (
    bilinear_lm,
    byte_pairs,
    host_reputation,
    imatch,
    main_text,
    mixture,
    robust_outliers,
    rule_ensemble,
    sentence_pieces,
    sketch_dedup,
    token_alignment,
    token_records,
)
from .common import id_bucket, read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(name: str) -> str:
    """The content of a vocabulary file in JSON."""
    with open(tokenizer_file(name), encoding="utf-8") as f:
        return f.read()


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the ids of its best sentence pieces."""
    vocabulary = sentence_pieces.load_vocabulary(tokenizer_file(PIECE_MODEL))
    return sentence_pieces.encode(read_table(spark, folder, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 percent or more."""
    return sketch_dedup.near_duplicates(read_table(spark, folder, "documents"), size=2)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, next to those of a unigram model."""
    return bilinear_lm.score(read_table(spark, folder, "documents"))


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files in the shared folder, and report what is read back."""
    out = scratch_path(spark, "token-records")
    token_records.write_records(read_table(spark, folder, "documents"), out, tokenizer_text(WORD_TOKENIZER), END_ID)
    return token_records.read_records(spark, out)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The I-Match fingerprint of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return imatch.fingerprints(docs, ["text"], imatch.lexicon(docs)).select("doc_id", imatch.written("text").alias("fingerprint"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and which to keep."""
    return robust_outliers.judge(read_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixture.mixed_words(read_table(spark, folder, "documents"))


URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rules and by its host's reputation.

    The last number in a page's path is the document that was published
    there; that document's quality label is the page's outcome.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    number = F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) as bigint)")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("good"))
    outcomes = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id")
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, from rules learnt on the labelled ones outside id bucket 2 of 4."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    rules = rule_ensemble.learn(docs, labels.where(id_bucket(F.col("doc_id"), 4) != 2))
    scored = rule_ensemble.score(docs.select("doc_id", "text"), rules)
    return scored.select("row.doc_id", (id_bucket(F.col("row.doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return main_text.main_texts(read_table(spark, folder, "pages"))


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of what these decode to."""
    tokenizer = tokenizer_text(BYTE_TOKENIZER)
    decoded = byte_pairs.decode(byte_pairs.encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    with open(tokenizer_file(PIECE_MODEL), "rb") as f:
        pieces = f.read()
    aligned = token_alignment.align_texts(read_table(spark, folder, "documents"), tokenizer_text(BYTE_TOKENIZER), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = token_alignment.link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
