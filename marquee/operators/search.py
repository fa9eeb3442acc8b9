"""Free-text search of the catalogue by an inverted index with BM25 weights.

A movie's text is its different titles and tags. The index holds one row per word and movie with
the word's whole contribution to the score, so a search is one join on words and a sum. It is a
table of its own that later searches reuse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.executor import ship_by_value
from marquee.functions.tagtext import normalize_tag

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION = 1.2   # how soon further occurrences of a word stop counting
LENGTH_SHARE = 0.75  # how far long texts are marked down
TOP = 10
DECIMALS = 6
# Index rows and texts that one task holds.
INDEX_PART = 1_000_000
TEXTS_PART = 20_000


def words(text: Column) -> Column:
    """Runs of Unicode letters, marks and decimal digits."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def search_index(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """`word`, `movieId` and `weight` for all words in the titles and tags of catalogue movies. A
    title or tag counts once per movie, whatever its case, accents' composition and spacing."""
    catalogue = movies.select("movieId").distinct()
    titles = movies.select("movieId", normalize_tag("title").alias("text"))
    texts = titles.unionByName(tags.select("movieId", normalize_tag("tag").alias("text"))
                               .join(catalogue, "movieId", "left_semi")).where("text is not null").distinct()
    found = texts.select("movieId", F.explode(words(F.col("text"))).alias("word")).groupBy("movieId", "word").agg(
        F.count("*").alias("times"))
    lengths = found.groupBy("movieId").agg(F.sum("times").alias("length"))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    totals = catalogue.join(lengths, "movieId", "left").agg(
        F.count("*").alias("movies"), F.avg(F.coalesce("length", F.lit(0))).alias("usual"))
    rarity = F.log(1 + (F.col("movies") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("usual")
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * relative)
    return (found.join(lengths, "movieId").join(holders, "word").join(F.broadcast(totals))
            .select("word", "movieId", weight.alias("weight")))


def best_of_part(top: int):
    """Scores the texts of one part against the movies of one part; keeps the `top` best of each text."""
    def score(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        # Movies are numbered in order of their ids, so of equal scores the first places win.
        movies, place = np.unique(index["movieId"].to_numpy(), return_inverse=True)
        code, known = pd.factorize(index["word"])
        order = np.argsort(code, kind="stable")
        place, weight = place[order], index["weight"].to_numpy()[order]
        ends = np.cumsum(np.bincount(code, minlength=len(known)))
        lists = {word: slice(end - n, end) for word, end, n in zip(known, ends, np.diff(ends, prepend=0))}
        total = np.zeros(len(movies))
        texts, found, scores = [], [], []
        for text, own in zip(asked["text"], asked["words"]):
            holders = [lists[word] for word in own if word in lists]
            if not holders:
                continue
            for one in holders:
                total[place[one]] += weight[one]
            held = np.unique(np.concatenate([place[one] for one in holders]))
            score = np.round(total[held], DECIMALS)
            total[held] = 0
            if len(held) > top:
                least = np.partition(score, len(score) - top)[len(score) - top]
                above = np.flatnonzero(score > least)
                best = np.concatenate([above, np.flatnonzero(score == least)[:top - len(above)]])
                held, score = held[best], score[best]
            texts.append(np.full(len(held), text))
            found.append(movies[held])
            scores.append(score)
        if not texts:
            return pd.DataFrame({"text": [], "movieId": [], "score": []})
        return pd.DataFrame({"text": np.concatenate(texts), "movieId": np.concatenate(found), "score": np.concatenate(scores)})
    return score


def search(queries: DataFrame, index: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` best movies for each distinct `search_text`: `rank`, `movieId` and `score`. Every
    word of a text counts once; texts with the same words are searched for once. Texts without a
    known word have no rows."""
    wanted = queries.select("search_text", F.array_sort(F.array_distinct(words(F.col("search_text")))).alias("words")).distinct()
    # The first text with the same words stands for all of them.
    asked = wanted.where(F.size("words") > 0).groupBy("words").agg(F.min("search_text").alias("text"))
    parts, slices = (max(1, -(-rows.count() // most)) for rows, most in ((index, INDEX_PART), (asked, TEXTS_PART)))

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = asked.select("text", "words", dealt("text", slices).alias("slice"), every(parts).alias("part"))
    right = index.select("word", "movieId", "weight", dealt("movieId", parts).alias("part"), every(slices).alias("slice"))
    scored = left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInPandas(
        best_of_part(top), "text string, movieId bigint, score double")
    order = Window.partitionBy("text").orderBy(F.desc("score"), "movieId")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (wanted.join(asked, "words").select("search_text", "text").join(best, "text")
            .select("search_text", "rank", "movieId", "score"))


def tag_texts(tags: DataFrame) -> DataFrame:
    """Every different normalized tag, as texts to search for."""
    return tags.select(normalize_tag("tag").alias("search_text")).where("search_text is not null").distinct()


ship_by_value(__name__)
