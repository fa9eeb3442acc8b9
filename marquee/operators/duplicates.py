"""Catalogue entries that are probably the same film under different ids.

Names match if their edit distance is at most a fifth of the longer name's length. A name of n
characters is cut into pieces, more of them than its matches can have edits, so that every
match holds one piece unchanged, moved by no more places than there are edits. Joining pieces
with the runs of characters of other names finds all matches without comparing all names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import release_year
from marquee.functions.titles import film_name

# Edits allowed: one for every five characters of the longer name.
CHARACTERS_PER_EDIT = 5


def _runs(starts: Column, width: Column | int) -> Column:
    """The name's runs of `width` characters at the given places, from 0."""
    return F.explode(F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.substring(F.col("name"), at + 1, F.lit(width) if isinstance(width, int) else width).alias("run"))))


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (year, name, other, distance) of different names of the same year that match;
    `names` holds distinct (year, name)."""
    sized = names.withColumn("size", F.char_length("name"))
    # A match has at most n / 4 edits, as it has at most 5 n / 4 characters. Pieces of three
    # characters are enough for n / 4 + 1 of them, but for names under nine characters.
    edits = F.floor(F.col("size") / (CHARACTERS_PER_EDIT - 1)).cast("int")
    width = F.when(F.col("size") < 9, 2).otherwise(3)
    pieces = sized.where(edits > 0).select(
        "year", "name", "size", _runs(F.transform(F.sequence(F.lit(0), edits), lambda i: i * width), width).alias("piece"))
    runs = sized.where(edits > 0).withColumn("width", F.explode(F.array(F.lit(2), F.lit(3)))).where(
        # Short pieces only come from names of up to eight characters, whose matches have up to ten.
        (F.col("width") == 3) | (F.col("size") <= 10)).select(
        "year", F.col("name").alias("other"), F.col("size").alias("other_size"),
        _runs(F.sequence(F.lit(0), F.col("size") - F.col("width")), F.col("width")).alias("found"))
    allowed = F.floor(F.col("other_size") / CHARACTERS_PER_EDIT).cast("int")
    candidates = pieces.select("year", "name", "size", "piece.*").join(
        runs.select("year", "other", "other_size", F.col("found.at").alias("other_at"), "found.run"), ["year", "run"]).where(
        F.col("other_size").between(F.col("size"), F.col("size") + allowed)
        & (F.abs(F.col("at") - F.col("other_at")) <= allowed)
        & ((F.col("size") < F.col("other_size")) | (F.col("name") < F.col("other"))))
    return (
        candidates.select("year", "name", "other", allowed.alias("allowed")).distinct()
        .withColumn("distance", F.levenshtein("name", "other"))
        .where(F.col("distance") <= F.col("allowed")).drop("allowed"))


def same_film_pairs(movies: DataFrame) -> DataFrame:
    """Pairs of ids whose titles have the same year and names that match, with the least
    distance among their listings. Titles without a word, null ones too, match nothing."""
    listings = (
        movies.where(F.col("title").isNotNull())
        .select("movieId", release_year("title").alias("year"), film_name("title").alias("name"))
        .where(F.col("name") != "").distinct())
    names = listings.select("year", "name").distinct()
    matches = near_names(names).unionByName(
        names.select("year", "name", F.col("name").alias("other"), F.lit(0).alias("distance")))
    left = listings.withColumnRenamed("movieId", "a")
    right = listings.select(F.col("movieId").alias("b"), "year", F.col("name").alias("other"))
    return (
        matches.join(left, ["year", "name"]).join(right, ["year", "other"]).where(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("movie_a"), F.greatest("a", "b").alias("movie_b"))
        .agg(F.min("distance").alias("distance")))
