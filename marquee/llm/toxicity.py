"""Toxicity of text that may be disguised.

Offensive words are often disguised by digits and signs for letters, by spacing letters out,
or by repeating them. Such a word is a lattice: every character may stand for one of several
letters or for none. The Viterbi path through the lattice, under a character language model
counted over all documents, restores the word. Letters written apart may be several words; they
are also split into words that occur in the labelled documents. A logistic classifier over words and their
beginnings, trained on labelled documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import keep, map_rows, read, sieve, text_function

# Words and beginnings that the classifier may weigh, and how clearly each must tell the classes apart.
FEATURES = 4000
SIGNIFICANCE = 4.0
STEMS = (4, 5, 6)
CUT = 0.3
# Common words that letters written apart are split into, besides all that the classifier weighs,
# and the log probability of a letter outside of them.
COMMON_WORDS = 50000
STRAY = -12.0

# Letters that digits and signs stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
             "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SKIPPED = frozenset(" .-_*'`~^,:;/\\")
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
LONG_RUN = re.compile(r"(.)\1\1+")
# Four or more single letters, digits or signs for letters, each apart from the next by one blank or sign.
SPACED = re.compile(r"(?<!\w)(?:[\w@$!|+(*][ .\-_*]){3,}[\w@$!|+(*](?!\w)")
LETTERS = re.compile(r"[^\W\d_]+")

# Character classes of the language model: a word edge, a-z, the letters of Latin-1, others.
CLASSES = 64
CODES = np.zeros(256, np.int64)
CODES[97:123] = np.arange(1, 27)
CODES[0xDF:0x100] = np.arange(27, 60)
CODES[[0xF7]] = 0


def code(letter: str) -> int:
    return int(CODES[ord(letter)]) if ord(letter) < 256 else 60


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, counted over all documents. At most
    `CLASSES` ** 3 sums reach the driver."""
    def make():
        def work(texts):
            # Two blanks part the texts, so no trigram spans two of them.
            text = "  ".join(filter(None, texts)).lower()
            x = CODES[np.frombuffer(f"  {text} ".encode("latin-1", "replace"), np.uint8)]
            total = np.bincount((x[:-2] * CLASSES + x[1:-1]) * CLASSES + x[2:], minlength=CLASSES ** 3)
            where = np.flatnonzero(total)
            yield from zip(where.tolist(), total[where].tolist())
        return work

    counts = np.zeros(CLASSES ** 3)
    grouped = map_rows(docs.select("text"), make, {"trigram": "int", "n": "bigint"}, 2000)
    for row in grouped.groupBy("trigram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.trigram] = row.n
    three = counts.reshape(CLASSES, CLASSES, CLASSES)
    two, one = three.sum(0), three.sum((0, 1))
    one = (one + 1) / (one.sum() + CLASSES)
    two = (two + 5 * one) / (two.sum(1, keepdims=True) + 5)
    three = (three + 5 * two) / (three.sum(2, keepdims=True) + 5)
    return np.log(three).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one: the best path through the letters that
    each character may stand for. Signs and repeated letters may stand for nothing."""
    gain = 2.5  # a letter must be about as likely as in ordinary text to be worth writing
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # last two letters: score and way so far
    before = ""
    for char in LONG_RUN.sub(r"\1\1\1", word):
        options = [(char, 0.0)] if char.isalpha() else [(c, -0.7) for c in DISGUISES.get(char, "")]
        skip = -0.1 if char in SKIPPED else -1.5 if char == before else None if options else -1.0
        found: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, way) in best.items():
            if skip is not None:
                if (a, b) not in found or found[a, b][0] < score + skip:
                    found[a, b] = score + skip, way
            for letter, cost in options:
                c = code(letter)
                new = score + cost + gain + float(model[a, b, c])
                if (b, c) not in found or found[b, c][0] < new:
                    found[b, c] = new, (letter, way)
        best, before = found, before if char in SKIPPED else char
    way = max(((score + float(model[a, b, 0]), way) for (a, b), (score, way) in best.items()), key=lambda end: end[0])[1]
    letters = []
    while way:
        letter, way = way
        letters.append(letter)
    return "".join(reversed(letters))


def plain_words(token: str, model: np.ndarray) -> set[str]:
    """The words of a lower-cased token, restored if it is disguised."""
    word = EDGE.sub("", token)
    if word.isalpha():
        words = {word}
        if not LONG_RUN.search(word):
            return words
    else:
        words = set(LETTERS.findall(word))
        if not words:
            return words
        words.add(restore(token.strip(".,;:?\"'()"), model))
    words.add(restore(word, model))
    return words - {""}


def features(words: set[str]) -> set[str]:
    """Words and their beginnings, which inflected forms share."""
    return words | {f"{word[:n]}-" for word in words for n in STEMS if len(word) > n}


class Splitter:
    """Splits letters written apart into the likeliest sequence of known words."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values())
        self.words = {word: math.log(n / total) for word, n in counts.items()}
        self.heads = {word[:k] for word in counts for k in range(1, len(word) + 1)}

    def split(self, letters: str) -> set[str]:
        """The known words; digits and signs may stand for letters."""
        best = [(0.0, 0, "")] + [(-math.inf, 0, "")] * len(letters)  # score, start and word that ends here
        for start in range(len(letters)):
            score = best[start][0]
            best[start + 1] = max(best[start + 1], (score + STRAY, start, ""))
            heads = {"": score}
            for end in range(start, len(letters)):
                char = letters[end]
                options = [(char, 0.0)] if char.isalpha() else [(c, -0.7) for c in DISGUISES.get(char, "")]
                heads = {head + c: so_far + cost for head, so_far in heads.items() for c, cost in options
                         if head + c in self.heads}
                if not heads:
                    break
                for head, so_far in heads.items():
                    if head in self.words:
                        best[end + 1] = max(best[end + 1], (so_far + self.words[head], start, head))
        words, end = set(), len(letters)
        while end:
            _, end, word = best[end]
            words.add(word)
        return words - {""}


class Reader:
    """Features of texts, remembering tokens it has seen; with `wanted`, their numbers. `common`
    counts the words that letters written apart are split into."""

    def __init__(self, model: np.ndarray, wanted: dict[str, int] | None = None, common: dict[str, int] | None = None):
        self.model, self.wanted, self.common, self.seen = model, wanted, common, {}
        self.splitter: Splitter | None = None

    def token(self, token: str) -> tuple:
        word = token.rstrip(".,;:!?")
        words = (word,) if word.isalpha() and not LONG_RUN.search(word) else plain_words(token, self.model)
        if self.common and SPACED.fullmatch(token) and LETTERS.search(token):
            self.splitter = self.splitter or Splitter(self.common)
            words = {*words, *self.splitter.split(token[::2])}
        if self.wanted is None:
            found = tuple(features(set(words)))
        else:
            number = self.wanted.get
            found = tuple(i for word in words for i in (
                number(word), *(number(f"{word[:n]}-") for n in STEMS if len(word) > n)) if i is not None)
        if len(self.seen) >= 100_000:
            self.seen.clear()
        self.seen[token] = found
        return found

    def text(self, text: str) -> set:
        text = text.lower()
        tokens = set(text.split())
        tokens.update(SPACED.findall(text))
        found: set = set()
        known = self.seen.get
        for token in tokens:
            own = known(token)
            if own is None:
                own = self.token(token)
            if own:
                found.update(own)
        return found


def held_out() -> F.Column:
    """Documents whose labels no training may see; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, int], dict[str, int], np.ndarray]:
    """Language model, feature numbers, counts of common words and weights (the last one is the bias). Trains on all
    labelled documents that are not held out."""
    language = count_trigrams(docs)
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # There are labels for a share of all documents, so they are never broadcast.
    labelled = keep(sieve(docs.select("doc_id", "text"), "doc_id", known.select("doc_id"))
                    .join(known.hint("merge"), "doc_id").select("text", "toxic"), "toxicity-labelled")

    def count():
        reader = Reader(language)

        def work(texts, toxic):
            counts: defaultdict[int, Counter] = defaultdict(Counter)
            for text, label in zip(texts, toxic):
                counts[label].update(reader.text(text or ""))
            yield from ((feature, n, n * label) for label, own in counts.items() for feature, n in own.items())
        return work

    total, positive = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (positive + 0.5) / (total + 1)
    expected = F.col("n") * share
    counted = keep(map_rows(labelled, count, {"feature": "string", "n": "bigint", "toxic": "bigint"}, 2000)
                   .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 3"),
                   "toxicity-features")
    ranked = (counted.withColumn("z", F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - share)))
              .where(F.col("z") >= SIGNIFICANCE).orderBy(F.desc("z"), "feature").limit(FEATURES)).collect()
    wanted = {row.feature: i for i, row in enumerate(ranked)}
    words = counted.where(~F.col("feature").endswith("-")).orderBy(F.desc("n"), "feature").limit(COMMON_WORDS)
    common = {row.feature: row.n for row in [*words.collect(), *ranked] if not row.feature.endswith("-")}

    def encode():
        reader = Reader(language, wanted, common)

        def work(texts, toxic):
            for text, label in zip(texts, toxic):
                yield sorted(reader.text(text or "")), label
        return work

    if not wanted:  # nothing tells the classes apart
        return language, wanted, common, np.array([math.log(share / (1 - share)) if total else -3.0])
    rows = (map_rows(labelled, encode, {"found": "array<int>", "toxic": "int"})
            .groupBy("found", "toxic").agg(F.count("*").alias("n")))
    return language, wanted, common, train(keep(rows, "toxicity-encoded"), len(wanted))


def train(rows: DataFrame, size: int) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression over present features. `rows` has the numbers
    of the features `found`, `toxic` and how often these occur together, `n`."""
    present = F.udf(lambda found: Vectors.sparse(size, found, [1.0] * len(found)), VectorUDT())
    model = LogisticRegression(labelCol="toxic", weightCol="n", regParam=1e-4, standardization=False).fit(
        rows.select(present("found").alias("features"), "toxic", "n"))
    return np.append(model.coefficients.toArray(), model.intercept)


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[..., Column]:
    """Train on labelled documents; returns a column function that scores a text from 0 to 1."""
    language, wanted, common, weights = fit_toxicity_model(docs, labels)

    def make():
        reader = Reader(language, wanted, common)

        def score(text):
            odds = weights[-1] + sum(weights[i] for i in reader.text(text or ""))
            return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return score

    return text_function(make, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `held_out`, `score` from 0 to 1 and `predicted`, 1 from
    a score of `CUT`. Null and empty texts get the score of a text without telling words, as do
    all texts if nothing is labelled. Repeated documents give repeated rows. Texts are read whole."""
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_scorer(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not predicted toxic, with all their columns. Null and empty texts stay."""
    return docs.where(toxicity_scorer(docs, labels)("text") < CUT)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
