"""A training corpus from raw documents: five stages, each on all that the one before kept.

    classify     drop documents that the quality classifier rejects
    apply_rules  drop documents that break the quality rules or are outliers of their language and source
    drop_copies  keep one document of each group of near-duplicates
    mix          take the sources by their target weights, in shuffled shards
    encode       write each text as sentence piece ids

Each stage's result is written as Parquet and read back for the next, so a
run that loses executors repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm import mixture, robust_outliers, rule_ensemble, sentence_pieces, sketch_dedup
from dialtone.llm.common import kept_rows, read_table, text_session
from dialtone.llm.jobs import PIECE_MODEL, tokenizer_file
from dialtone.session import scratch_path


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.7 or more; the classifier learns from the labelled ones among them.

    Where none of them has a label there is nothing to learn from, and all are kept.
    """
    rules = rule_ensemble.learn(docs, read_table(spark, sf_dir, "labels"))
    if not rules.learned:
        return docs
    good = F.col("predicted") == 1
    return kept_rows(rule_ensemble.score(docs, rules).withColumn("good", good), "good")


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers."""
    text_session(spark)
    return robust_outliers.keep_sound(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more."""
    text_session(spark)
    return sketch_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    text_session(spark)
    return mixture.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sentence piece ids of every document in the mix."""
    text_session(spark)
    return sentence_pieces.encode(docs, sentence_pieces.load_vocabulary(tokenizer_file(PIECE_MODEL)))


STAGES = [("classify", classify), ("apply_rules", apply_rules), ("drop_copies", drop_copies), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
