"""Language-model scores of texts from a log-bilinear neural model.

Words fall into a few hundred classes: each very frequent word is a class of
its own, the others share one by their last letters.  The model predicts the
next word's class from the classes of the words before it: each of them adds a
learned vector for its place, and the sum's inner products with the classes'
output vectors, plus biases, are normalised over all classes.  Within its
class a word has its share of the training counts, and a word that training
has not seen has the share that words seen once had.

The vectors are trained by noise-contrastive estimation in numpy.  A short
first fit on a few documents gives a common start; then every partition of the
training documents trains on, and the partitions' parameters are averaged.
Word counts cover the whole corpus and stay distributed: only the most
frequent words travel with the tasks, the others meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized
from .common import id_bucket

END = b"\n"  # no word holds white space
OWN_CLASS, ENDINGS = 191, 64
CLASSES = 1 + OWN_CLASS + ENDINGS  # class 0 is the end of a text, which also stands before its first word
CONTEXT, WIDTH, NOISE = 3, 24, 64
FREQUENT = 200_000
FIRST_FIT_DOCS = 300
BLOCK = 256  # rows of class scores that fit into a core's cache
LARGEST = 4.0
PAIRS = np.arange(CONTEXT * CLASSES * WIDTH // 2).reshape(-1, WIDTH // 2)  # where each row's pairs of numbers lie in a flat array
HIGHEST = 60.0  # scores of classes beyond it, or below its negative, count as it


@dataclass
class Words:
    """What tasks know about words.

    The frequent words have places 0, 1 and so on; then come a place for each ending that other words share, and last that
    of a text's end.  `classes`, `share`, `smoothed` and `known` are by place: class, log10 share of the class,
    log10(count + 0.1), and 1 if training has the word.  Shares of other words lack their own count, the rest is 0 for them.
    """

    places: dict[bytes, int]
    classes: np.ndarray
    share: np.ndarray
    smoothed: np.ndarray
    known: np.ndarray
    unseen: np.ndarray  # log10 of the count that unseen words of a class have together


def ending(word: bytes) -> int:
    return 1 + OWN_CLASS + zlib.crc32(word[-3:]) % ENDINGS


def _add_rows(to: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of `rows` to the row of `to` that `at` names.

    numpy does this several times faster on flat arrays, and two numbers at a time if they pass for a complex one.
    """
    np.add.at(to.reshape(-1).view(np.complex64), PAIRS.take(at, axis=0).reshape(-1), rows.reshape(-1).view(np.complex64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), written over `x`."""
    np.negative(np.clip(x, -30, 30, out=x), out=x)
    np.exp(x, out=x)
    x += 1
    return np.divide(1, x, out=x)


@dataclass
class Model:
    """`ahead[k]`: the vector that a class adds when it stands k + 1 words before; `out`, `bias`: the classes' outputs."""

    ahead: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @staticmethod
    def start(counts: np.ndarray) -> Model:
        rng = np.random.default_rng(0)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        p = (counts + 1) / (counts + 1).sum()
        return Model(small(CONTEXT, CLASSES, WIDTH), small(CLASSES, WIDTH), np.log(p).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.ahead.ravel(), self.out.ravel(), self.bias])

    @staticmethod
    def from_flat(v: np.ndarray) -> Model:
        v, a, o = np.asarray(v, np.float32), CONTEXT * CLASSES * WIDTH, CLASSES * WIDTH
        return Model(v[:a].reshape(CONTEXT, CLASSES, WIDTH).copy(), v[a: a + o].reshape(CLASSES, WIDTH).copy(), v[a + o:].copy())

    def log_probabilities(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Normalised natural log probability of each class in `word` after the classes in `before` (a row each).

        A score is a sum of what each class before adds to it, so its exponential is a product of factors that are
        worked out once for all pairs of classes.  Only where scores may go beyond HIGHEST are they added up and cut.
        """
        adds, places = self.ahead @ self.out.T, range(CONTEXT)
        adds[0] += self.bias
        most = adds.max(axis=2)
        factors = np.exp(adds - most[:, :, None])
        out = np.minimum(sum(adds[k][before[:, k], word] for k in places), HIGHEST)
        highest = sum(most[k][before[:, k]] for k in places)
        for s in range(0, len(word), BLOCK):
            rows, top = before[s: s + BLOCK], highest[s: s + BLOCK]
            product = factors[0].take(rows[:, 0], axis=0)
            for k in places[1:]:
                product *= factors[k].take(rows[:, k], axis=0)
            total = np.log(np.maximum(product.sum(axis=1), 1e-20)) + top
            # sums so small may also miss terms that single precision can't hold
            cut = (top > HIGHEST) | (total < -HIGHEST / 2) | (total - top < -40)
            if cut.any():
                scores = sum(adds[k].take(rows[cut, k], axis=0) for k in places)
                np.clip(scores, -HIGHEST, HIGHEST, out=scores)
                total[cut] = np.log(np.exp(scores, out=scores).sum(axis=1))
            out[s: s + BLOCK] -= total
        return out

    def fit(self, before: np.ndarray, word: np.ndarray, noise: np.ndarray, rate: float, seed: int) -> None:
        """One pass of noise-contrastive estimation over the targets, in batches that share their noise words."""
        rng = np.random.default_rng(seed)
        order, log_noise = rng.permutation(len(word)), np.log(noise * NOISE).astype(np.float32)
        starts, ahead = range(0, len(order), 256), self.ahead.reshape(-1, WIDTH)
        word, before = word[order], before.T[:, order] + np.arange(CONTEXT)[:, None] * CLASSES  # rows of `ahead`
        for s, drawn in zip(starts, rng.choice(CLASSES, (len(starts), NOISE), p=noise), strict=True):
            target, ctx = word[s: s + 256], before[:, s: s + 256]
            h = ahead.take(ctx[0], axis=0)
            for at in ctx[1:]:
                h += ahead.take(at, axis=0)
            out, noise_out = self.out.take(target, axis=0), self.out.take(drawn, axis=0)
            # gradients of the log likelihood of telling the true word from the noise
            true = 1 - _sigmoid((h * out).sum(axis=1) + self.bias[target] - log_noise[target])
            scores = h @ noise_out.T
            scores += self.bias[drawn]
            scores -= log_noise[drawn]
            false = np.negative(_sigmoid(scores), out=scores)
            to_h = true[:, None] * out + false @ noise_out
            step = np.float32(rate / len(target) ** 0.5)
            _add_rows(self.out, target, step * true[:, None] * h)
            _add_rows(self.out, drawn, step * (false.T @ h))
            np.add.at(self.bias, target, step * true)
            np.add.at(self.bias, drawn, step * false.sum(axis=0))
            to_h *= step
            for at in ctx:
                _add_rows(ahead, at, to_h)
            np.clip(self.out, -LARGEST, LARGEST, out=self.out)
            np.clip(self.ahead, -LARGEST, LARGEST, out=self.ahead)


def _contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The CONTEXT classes before each word; `first` marks the first words of texts, before which only ends stand."""
    out, place = np.zeros((len(classes), CONTEXT), np.int64), np.arange(len(classes))
    since = place - np.maximum.accumulate(np.where(first, place, 0))
    for k in range(CONTEXT):
        reach = since > k
        out[reach, k] = classes[place[reach] - k - 1]
    return out


def _find(texts: list[bytes], words: Words) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of all texts, each text's followed by its end; their places; and marks of the texts' first words."""
    if not texts:
        return [], np.zeros(0, np.int64), np.zeros(0, bool)
    found, places, starts = [], [], []
    get, others, end = words.places.get, len(words.places), len(words.classes) - 1
    for text in texts:
        starts.append(len(found))
        ws = text.lower().split()
        places.extend([p if (p := get(w)) is not None else others + zlib.crc32(w[-3:]) % ENDINGS for w in ws])
        places.append(end)
        found.extend(ws)
        found.append(END)
    first = np.zeros(len(found), bool)
    first[starts] = True
    return found, np.array(places, np.int64), first


def _class_rows(texts: list[bytes], words: Words) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """As `_find`, with the words' classes instead of their places."""
    found, places, first = _find(texts, words)
    return found, words.classes[places], first


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end of a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        send = lambda: pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(text.lower().split())
            seen[END] += batch.num_rows
            if len(seen) > 500_000:
                yield send()
                seen = Counter()
        yield send()

    found = texts.select("text").mapInArrow(count, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _known_words(counts: DataFrame) -> tuple[Words, np.ndarray]:
    """The frequent words, and every class's training count."""
    # a histogram of counts tells from which count on the words are few enough
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n"))
    least, held_words = None, 0
    for r in sorted(steps.collect(), key=lambda r: -r.step):
        held_words += r.words
        if held_words > FREQUENT:
            break
        least = r.n
    found = counts.where(F.col("n") >= (least or 0)).collect() if least else []
    top = sorted(((bytes(r.word), r.n) for r in found), key=lambda x: (-x[1], x[0]))
    own = {w: 1 + i for i, (w, _) in enumerate([x for x in top if x[0] != END][:OWN_CLASS])} | {END: 0}
    by_ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    class_of = F.when(F.col("word").isin([bytearray(w) for w in own]), -1).otherwise(by_ending)
    shared = counts.groupBy(class_of.alias("c")).agg(F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once"))
    held, once = np.zeros(CLASSES), np.ones(CLASSES)
    for r in shared.collect():
        if r.c >= 0:
            held[1 + OWN_CLASS + r.c], once[1 + OWN_CLASS + r.c] = r.n, max(r.once, 1)
    once[: 1 + OWN_CLASS] = 0
    for w, n in top:
        if w in own:
            held[own[w]] = n
    total, unseen = np.log10(np.maximum(held + once, 1)), np.log10(np.maximum(once, 1))
    frequent = [(w, n) for w, n in top if w != END]
    ends = [n for w, n in top if w == END]
    n = np.array([n for _, n in frequent], float)
    endings = np.arange(1 + OWN_CLASS, CLASSES)
    classes = np.array([*(own[w] if w in own else ending(w) for w, _ in frequent), *endings, 0], np.int64)
    share = np.concatenate([np.log10(n) - total[classes[: len(n)]], -total[endings], [0.0]])
    smoothed = np.concatenate([np.log10(n + 0.1), np.zeros(ENDINGS), [np.log10(sum(ends) + 0.1)]])
    known = np.array([1] * len(n) + [0] * ENDINGS + [len(ends)], np.int64)
    return Words({w: i for i, (w, _) in enumerate(frequent)}, classes, share, smoothed, known, unseen), held


def train(texts: DataFrame, words: Words, held: np.ndarray) -> Model:
    """Fit the model on every word of `texts` (doc_id, text)."""
    noise = (held + 1) / (held + 1).sum()
    model = Model.start(held)
    few = texts.orderBy(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), "doc_id").limit(FIRST_FIT_DOCS)
    _, classes, first = _class_rows([bytes(r.text) for r in few.select("text").collect()], words)
    if len(classes):
        before = _contexts(classes, first)
        for turn in range(3):
            model.fit(before, classes, noise, 0.5 / (1 + turn), turn)
    common = model.flat()

    def fit_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seed, used = Model.from_flat(common), 0, 0
        for batch in batches:
            _, classes, first = _class_rows(batch.column("text").to_pylist(), words)
            if len(classes):
                own.fit(_contexts(classes, first), classes, noise, 0.2, seed)
                used += len(classes)
            seed += 1
        if used:
            yield pa.record_batch([pa.array(range(len(common)), pa.int32()), pa.array(own.flat().astype(float) * used),
                                   pa.array([used] * len(common), pa.int64())], names=["at", "value", "used"])

    fitted = texts.select("text").mapInArrow(fit_on, "at int, value double, used long")
    mean = fitted.groupBy("at").agg((F.sum("value") / F.sum("used")).alias("value")).orderBy("at").collect()
    return Model.from_flat(np.array([r.value for r in mean])) if mean else model


SCORED = {"row": pa.int64(), "word": pa.binary(), "times": pa.int64(), "unseen": pa.float64(), "doc_id": pa.int64(), "held_out": pa.bool_(),
          "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
SCORED_COLUMNS = ("row long, word binary, times long, unseen double, doc_id long, held_out boolean, n_tokens long, n_known long, "
                  "base double, score double")


def score(docs: DataFrame) -> DataFrame:
    """Score every text, learning from the documents whose id bucket (of 10) is not 0.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Words are lower-cased (A-Z only); each text ends with one end
    token.  `base_score` is a unigram model with 0.1 added to each count;
    `score` is the log-bilinear model's log10 probability.  Both treat all
    unseen words alike, the model by class.  Null texts count as empty; a
    row without doc_id is held out; repeated rows each get their score.
    Without a training text, each class is as likely as any other and no word is known.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        (id_bucket(F.col("doc_id"), 10) == 0).alias("held_out"))
    training = texts.where("not held_out")
    counts = materialized(word_counts(training))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words, held = _known_words(counts)
    model = train(training, words, held)
    base_total = float(np.log10(n + 0.1 * (v + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        others, end = len(words.places), len(words.classes) - 1

        def send(size: int, **columns: Iterable) -> pa.RecordBatch:
            return pa.record_batch({c: pa.array(columns[c], kind) if c in columns else pa.nulls(size, kind) for c, kind in SCORED.items()})

        for batch in batches:
            found, places, first = _find(batch.column("text").to_pylist(), words)
            if not found:
                continue
            classes, starts = words.classes[places], np.flatnonzero(first)
            by_word = model.log_probabilities(_contexts(classes, first), classes) / np.log(10) + words.share[places]
            rows = np.arange(row, row + len(starts))
            row += len(starts)
            # a white space keeps these rows' keys apart from all words
            yield send(len(rows), row=rows, word=[b" %d" % r for r in rows.tolist()], times=np.zeros(len(rows), int), unseen=np.zeros(len(rows)),
                       doc_id=batch.column("doc_id"), held_out=batch.column("held_out"), n_tokens=np.diff(starts, append=len(places)),
                       n_known=np.add.reduceat(words.known[places], starts), base=np.add.reduceat(words.smoothed[places], starts),
                       score=np.add.reduceat(by_word, starts))
            rare = np.flatnonzero((places >= others) & (places < end))
            text_of, kinds = np.cumsum(first)[rare] - 1, words.classes[places[rare]].tolist()
            seen = Counter(zip(text_of.tolist(), [found[i] for i in rare.tolist()], kinds, strict=True))
            if seen:
                at, ws, kinds = zip(*seen, strict=True)
                yield send(len(seen), row=rows[list(at)], word=ws, times=list(seen.values()), unseen=words.unseen[list(kinds)])

    seen = F.col("n").isNotNull()
    joined = texts.mapInArrow(run, SCORED_COLUMNS).join(counts, "word", "left")
    rare = F.col("times")
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(seen, rare).otherwise(0))).alias("n_known"),
        (F.max("base") + F.sum(rare * F.log10(F.coalesce("n", F.lit(0)) + 0.1))).alias("base"),
        (F.max("score") + F.sum(rare * F.when(seen, F.log10("n")).otherwise(F.col("unseen")))).alias("score"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
             (F.col("base") - F.col("n_tokens") * base_total).alias("base_score"), "score")
