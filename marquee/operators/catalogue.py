"""Catalogue operators: years, genre encodings, duplicates, and catalogue/log mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import genre_flags, genre_tokens, release_year
from marquee.vocab import GENRES


def release_years(movies: DataFrame) -> DataFrame:
    """Every catalogue row with the year of the first `(dddd)` in its title, else 0."""
    return movies.select("movieId", "title", release_year("title").alias("release_year"))


def genre_multi_hot(movies: DataFrame) -> DataFrame:
    """Every catalogue row with a 19-place 0/1 membership vector over the vocabulary."""
    return movies.select("movieId", "genres", genre_tokens("genres").alias("_t")).select(
        "movieId", "genres", F.array(*genre_flags("_t")).alias("genre_vector"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per catalogue row and genre token; NULL genres give one NULL token."""
    return movies.select("movieId", F.explode_outer(genre_tokens("genres")).alias("genre"))


def movie_labels(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) for the vocabulary labels any catalogue row of the movie has."""
    return (
        movies.where(F.col("genres").isNotNull())
        .select("movieId", F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))
        .where(F.col("genre").isin(*GENRES))
        .distinct()
    )


def duplicate_catalogue_ids(movies: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once, with their non-null titles in code-point order."""
    return (
        movies.groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("listings"), F.sort_array(F.collect_list("title")).alias("titles"))
        .where(F.col("listings") > 1)
    )


def rated_movie_ids(ratings: DataFrame) -> DataFrame:
    """Distinct non-null movieIds named by the log (partial aggregation per task first)."""
    return ratings.where(F.col("movieId").isNotNull()).select("movieId").distinct()


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue ids no rating row names, with how many catalogue rows list them."""
    listings = movies.groupBy("movieId").agg(F.count(F.lit(1)).alias("listings"))
    return listings.join(rated_movie_ids(ratings), "movieId", "left_anti")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with volume, raters and time range.

    The anti-join runs first against the catalogue's distinct ids, so only orphan rows
    reach the aggregation.
    """
    known = movies.select("movieId").distinct()
    orphans = ratings.where(F.col("movieId").isNotNull()).join(known, "movieId", "left_anti")
    return orphans.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("userId").alias("n_users"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Movies per unordered pair of vocabulary labels held together.

    Each movie's label set (the union over its catalogue rows) is a 19-bit mask. Movies are
    counted per distinct mask, and only that small table of label combinations is expanded
    into the pairs each combination holds, weighted by its movie count.
    """
    flags = genre_flags(genre_tokens("genres"))
    mask = sum((flag * F.lit(1 << i)) for i, flag in enumerate(flags))
    per_movie = movies.groupBy("movieId").agg(F.bit_or(mask).alias("mask"))
    combos = per_movie.groupBy("mask").agg(F.count(F.lit(1)).alias("movies"))
    held = F.filter(F.sequence(F.lit(0), F.lit(len(GENRES) - 1)),
                    lambda i: F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("bigint")) > 0)
    pairs = F.flatten(F.transform(held, lambda i: F.transform(
        F.filter(held, lambda j: j > i), lambda j: F.struct(i.alias("a"), j.alias("b")))))
    labels = F.array(*[F.lit(g) for g in GENRES])
    return (
        combos.select("movies", F.explode(pairs).alias("pair"))
        .groupBy("pair.a", "pair.b").agg(F.sum("movies").alias("n_movies"))
        .select(F.element_at(labels, F.col("a") + 1).alias("genre_a"),
                F.element_at(labels, F.col("b") + 1).alias("genre_b"), "n_movies")
    )


RELEASE_YEAR_SQL = """
SELECT movieId, title, coalesce(TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS BIGINT), 0) AS release_year
FROM movies
"""
EXPLODE_GENRES_SQL = """
SELECT movieId, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre FROM movies
"""
DUPLICATE_CATALOGUE_IDS_SQL = """
SELECT movieId, count(*) AS listings, coalesce(list_sort(list(title) FILTER (WHERE title IS NOT NULL)), []) AS titles
FROM movies GROUP BY movieId HAVING count(*) > 1
"""
UNRATED_MOVIES_SQL = """
SELECT movieId, count(*) AS listings FROM movies
WHERE movieId NOT IN (SELECT movieId FROM ratings WHERE movieId IS NOT NULL)
GROUP BY movieId
"""
ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n_rows, count(DISTINCT userId) AS n_users, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies)
GROUP BY movieId
"""
_VOCAB_SQL = ", ".join(f"('{g}', {i})" for i, g in enumerate(GENRES))
MOVIE_LABELS_SQL = f"""
SELECT DISTINCT m.movieId, v.genre, v.pos
FROM (SELECT movieId, unnest(string_split(genres, '|')) AS tok FROM movies WHERE genres IS NOT NULL) m
JOIN (VALUES {_VOCAB_SQL}) v(genre, pos) ON m.tok = v.genre
"""
GENRE_COOCCURRENCE_SQL = f"""
WITH l AS ({MOVIE_LABELS_SQL})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM l a JOIN l b ON a.movieId = b.movieId AND a.pos < b.pos
GROUP BY 1, 2
"""
GENRE_MULTI_HOT_SQL = "SELECT movieId, genres, [" + ", ".join(
    f"coalesce(CAST(list_contains(string_split(genres, '|'), '{g}') AS BIGINT), 0)" for g in GENRES
) + "] AS genre_vector FROM movies"
