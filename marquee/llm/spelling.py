"""Group spelling variants of words with an index of variable-length grams.

Short grams that many words hold are of little use to find similar words, so the gram dictionary
extends them: a gram of more letters is in it if the gram that it extends is common. A word is
decomposed into the longest grams of the dictionary. One edit affects at most the grams that
overlap at one letter; with that bound, known for each word, a variant must be in one of the lists
of the word's rarest grams, one list more than an edit can affect. Lists are kept by the gram's
place and the word's length. What they hold is verified by edit distance, unless the words' letters
already differ too much.
"""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import keep, map_rows

LETTER = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 5
MIN_COUNT = 3
SHORTEST, LONGEST = 2, 6
# A gram is extended if more than one in so many words hold it, and more than so few. The first
# number bounds the dictionary, which every task holds: few grams can be that common.
COMMON_SHARE = 1000
COMMON_WORDS = 16


def lower(text: str) -> str:
    """A-Z in lower case; other letters as they are."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every `word` of at least `MIN_LETTERS` letters that occurs `min_count` times or more, with
    its number `n` of occurrences in all texts."""
    def make():
        run = re.compile(f"{LETTER}{{{MIN_LETTERS},}}")  # shorter runs are passed over

        def work(texts):
            counts: Counter = Counter()
            for text in texts:
                counts.update(run.findall(lower(text)) if text else ())
            yield from counts.items()
        return work

    return (map_rows(docs.select("text"), make, {"word": "string", "n": "bigint"}, 2000)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams and the number of their occurrences in `words`: all of `SHORTEST` letters, and those
    of up to `LONGEST` whose beginning is common."""
    def make():
        def work(names):
            yield from Counter(name[i:i + n] for name in names for n in range(SHORTEST, LONGEST + 1)
                               for i in range(len(name) - n + 1)).items()
        return work

    counted = keep(map_rows(words.select("word"), make, {"gram": "string", "n": "bigint"}, 2000)
                   .groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    common = max(COMMON_WORDS, words.count() // COMMON_SHARE)
    head = F.expr("substring(gram, 1, length(gram) - 1)")
    frequent = counted.where(F.col("n") > common).select(F.col("gram").alias("head"))
    grams = counted.where(F.length("gram") == SHORTEST).union(
        counted.where(F.length("gram") > SHORTEST).join(frequent, head == F.col("head"), "left_semi"))
    return {row.gram: row.n for row in grams.toLocalIterator()}


def decompose(word: str, grams: dict[str, int], longest: int) -> tuple[list[tuple[int, int]], int]:
    """The longest dictionary gram from each letter on, as (start, end), without those that lie
    inside the one before; and the most of them that one edit can affect."""
    found, affected = [], 0
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(start + longest, len(word)) and word[start:end + 1] in grams:
            end += 1
        if not found or end > found[-1][1]:
            found.append((start, end))
            affected = max(affected, sum(start < other for _, other in found))
    return found, affected


def rarest(word: str, grams: dict[str, int]) -> list[tuple[int, int]]:
    """Grams of which a variant of the word has at least one: the rarest, one more than an edit
    can affect. Of the decompositions by longer and shorter grams, that with the shortest lists."""
    best: tuple[int, list[tuple[int, int]]] | None = None
    for longest in range(SHORTEST, LONGEST + 1):
        found, affected = decompose(word, grams, longest)
        if len(found) > affected:
            chosen = sorted((grams[word[a:b]], a, b) for a, b in found)[:affected + 1]
            total = sum(n for n, _, _ in chosen)
            if best is None or total < best[0]:
                best = total, [(a, b) for _, a, b in chosen]
    return best[1]  # pairs of letters always leave one that isn't affected


def place(gram: str, start: int, length: int) -> int:
    """Key of a gram that starts at a position of a word of some length."""
    return xxhash.xxh3_64_intdigest(f"{gram}{start} {length}") - 2 ** 63


def odd_letters(word: str) -> int:
    """A bit for every letter that occurs an odd number of times; some share one. One edit changes at
    most two bits."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def probes(word: str, grams: dict[str, int]) -> set[int]:
    """Where variants of the same length or one letter more have one of the word's rarest grams: at
    the same place, or one further if the letter was inserted before it."""
    size = len(word)
    return {place(word[a:b], at, length) for a, b in rarest(word, grams)
            for at, length in ((a, size), (a, size + 1), (a + 1, size + 1))}


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions:
    `word`, `near` and `near_n`, the count of the latter. `words` has distinct `word` of at least
    `MIN_LETTERS` letters, and `n`."""
    grams = gram_dictionary(words)

    def probe():
        def work(names, counts):
            for name, n in zip(names, counts):
                yield name, n, odd_letters(name), list(probes(name, grams))
        return work

    def index():
        def work(names, counts):
            for name, n in zip(names, counts):
                keys, size = [], len(name)
                for start in range(size - SHORTEST + 1):
                    end = start + SHORTEST
                    while end <= min(start + LONGEST, size) and name[start:end] in grams:
                        keys.append(place(name[start:end], start, size))
                        end += 1
                yield name, n, odd_letters(name), keys
        return work

    schema = {"word": "string", "n": "bigint", "odd": "bigint", "keys": "array<bigint>"}
    left = map_rows(words.select("word", "n"), probe, schema, 2000).select("word", "n", "odd", F.explode("keys").alias("key"))
    lists = map_rows(words.select("word", "n"), index, schema, 2000).select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("odd").alias("near_odd"), F.explode("keys").alias("key"))
    # Comparing the letters first spares most of the far slower edit distances.
    similar = F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2
    # Every word has many grams: for the optimizer the lists look as small as the words, and it would broadcast them.
    pairs = (left.join(lists.hint("merge"), (left["key"] == lists["key"]) & similar & (F.levenshtein("word", "near", 1) == 1))
             .groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n")))
    # Words of one length find each other; a shorter one finds the longer for both.
    ways = [F.struct("word", "near", "near_n"),
            F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))]
    longer = F.length("near") > F.length("word")
    return pairs.select(F.explode(F.when(longer, F.array(*ways)).otherwise(F.array(ways[0]))).alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the texts (see `count_words`) with its usual spelling: `word`, `form`,
    `root`, `n`, `n_near` and `form_n`.

    `form` is the most frequent of the `n_near` words one edit away (of equals the first in
    code-point order) if it occurs at least twice as often as the word, else null; `form_n` is its
    count. `root` is where following the forms ends, the word itself if it has none. Null and empty
    texts have no words; repeated documents count again; columns other than `text` are left out."""
    words = keep(count_words(docs), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    formed = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame) -> DataFrame:
    """Where following the links from each `word` to its `root` ends. Every round doubles the
    length of the way; counts at least double from a word to its form, so ways are short."""
    while True:
        upper = links.select(F.col("word").alias("root"), F.col("root").alias("upper"))
        longer = keep(links.join(upper.hint("merge"), "root", "left").select(
            "word", F.coalesce("upper", "root").alias("root"), F.col("upper").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links
