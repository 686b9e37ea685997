"""Column expressions and session settings that the text operators share."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure

# A word is a run of characters other than the ASCII white space below.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

# All characters that Unicode counts as white space, for use inside a character class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and punctuation of Latin-1, likewise; no tokenizer here has a token that goes from one of the former to the latter.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"


class Recent(dict):
    """Results of words, of which the latest are remembered: `most` of them, and as many that came before."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.before = most, {}
        # hundreds of thousands of small results hold no cycles; the default would walk them over and over
        gc.set_threshold(200_000, 20, 100)

    def missing(self, texts: list[list[str]]) -> list[str]:
        """Words of the texts without a result.  Those of all others are here after it."""
        new = {w for ws in texts for w in ws if w not in self}
        if len(self) + len(new) > self.most:
            self.before = dict(self)
            self.clear()
            new = {w for ws in texts for w in ws}
        again = {w: self.before[w] for w in new if w in self.before}
        self.update(again)
        return [w for w in new if w not in again] if again else list(new)


def text_session(spark: SparkSession) -> SparkSession:
    """Session settings for jobs that hand whole texts to Python tasks.

    Texts run from a few characters to megabytes, so Arrow batches hold few
    rows; that bounds what one worker keeps in memory at a time.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` in `folder`."""
    return text_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """A stable bucket of a row: CRC-32 of its id, written as text, modulo `buckets`; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))


def kept_rows(judged: DataFrame, flag: str) -> DataFrame:
    """The columns of the struct `row` where `flag` is true.

    A plain filter would move below the projections that compute the flag, and
    copy their expressions for every mention; a generator stays where it is.
    """
    return judged.select(F.explode(F.when(F.col(flag), F.array("row"))).alias("row")).select("row.*")
