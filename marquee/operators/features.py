"""Per-user and per-movie feature tables.

`user_features` and `movie_features` are single Spark plans: scan, map-side partial
aggregate, one shuffle on the entity key, final aggregate, then cheap projections. The
log's latest timestamp, which every user's recency is measured from, is a scalar subquery:
a one-column scan with a partial max per task, evaluated once and inlined as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import genre_flags, genre_tokens, release_year, usable_rating, whole_days
from marquee.vocab import FLAG_COLUMNS

USER_FEATURE_COLUMNS = (
    "userId", "avg_rating_given", "rating_std", "total_ratings",
    "days_since_last_rating", "activity_span_days",
)
MOVIE_FEATURE_COLUMNS = (
    "movieId", "avg_rating_received", "rating_std", "total_ratings", "title", "release_year",
    *FLAG_COLUMNS,
)


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per non-null userId: mean, raw sample std (NULL below two), count of usable ratings,
    and the latest and earliest timestamp of all the user's rows."""
    return (
        ratings.where(F.col("userId").isNotNull())
        .select("userId", usable_rating("rating").alias("rating"), "timestamp")
        .groupBy("userId")
        .agg(
            F.avg("rating").alias("avg_rating_given"),
            F.stddev_samp("rating").alias("rating_std"),
            F.count("rating").alias("total_ratings"),
            F.max("timestamp").alias("last_rating_timestamp"),
            F.min("timestamp").alias("first_rating_timestamp"),
        )
    )


def latest_timestamp(ratings: DataFrame) -> DataFrame:
    """The greatest timestamp of the whole log as a one-row table."""
    return ratings.agg(F.max("timestamp").alias("latest_timestamp"))


def recency_and_span(ratings: DataFrame) -> DataFrame:
    """Per user: whole days since the user's last rating (against the log's latest
    timestamp) and between the user's first and last rating."""
    return user_features(ratings).select("userId", "days_since_last_rating", "activity_span_days")


def movie_stats_with_metadata(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie rating statistics with every catalogue column of each listing."""
    return movie_rating_stats(ratings).join(movies, "movieId", "left")


def user_features(ratings: DataFrame) -> DataFrame:
    """One row per non-null userId: rating mean, sample std (0 below two), count, recency, span.

    NaN and NULL ratings are skipped by the rating statistics but their rows still count for
    the time features. Recency is measured from the greatest timestamp of the whole log,
    including rows whose user is NULL, in whole days rounded down.
    """
    latest = ratings.agg(F.max("timestamp")).scalar()
    return user_rating_stats(ratings).select(
        "userId",
        "avg_rating_given",
        F.coalesce("rating_std", F.lit(0.0)).alias("rating_std"),
        "total_ratings",
        whole_days(latest, F.col("last_rating_timestamp")).alias("days_since_last_rating"),
        whole_days("last_rating_timestamp", "first_rating_timestamp").alias("activity_span_days"),
    )


def catalogue_attributes(movies: DataFrame) -> DataFrame:
    """Per catalogue row: movieId, title, release year and the 19 genre flags."""
    return (
        movies.select("movieId", "title", release_year("title").alias("release_year"),
                      genre_tokens("genres").alias("_tokens"))
        .select("movieId", "title", "release_year", *genre_flags("_tokens"))
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per non-null movieId of the log: mean, sample std (0 below two) and count of ratings."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .select("movieId", usable_rating("rating").alias("rating"))
        .groupBy("movieId")
        .agg(
            F.avg("rating").alias("avg_rating_received"),
            F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_std"),
            F.count("rating").alias("total_ratings"),
        )
    )


def movie_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rated movie and catalogue listing: rating stats, title, year, genre flags.

    Aggregation runs before the join, so the join sees one row per movie. A movie listed
    twice in the catalogue gets two rows; a rated movie missing from the catalogue keeps a
    row with NULL title, year 0 and all flags 0. Unrated movies are absent.
    """
    stats = movie_rating_stats(ratings)
    attributes = catalogue_attributes(movies)
    joined = stats.join(attributes, "movieId", "left")
    return joined.select(
        "movieId", "avg_rating_received", "rating_std", "total_ratings", "title",
        F.coalesce("release_year", F.lit(0).cast("bigint")).alias("release_year"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in FLAG_COLUMNS],
    )


def ratings_with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with the raw genre string of each catalogue listing of its movie."""
    return ratings.join(movies.select("movieId", "genres"), "movieId", "left").select(
        "userId", "movieId", "rating", "timestamp", "genres")


def filter_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """All rows of one entity; a NULL key never matches. The predicate reaches the scan."""
    return df.where(F.col(key) == F.lit(value))


def preview(df: DataFrame, keys: list[str] | tuple[str, ...], n: int = 20) -> DataFrame:
    """The first `n` rows by the given sort keys (a per-partition top-k, then a merge)."""
    return df.orderBy(*keys).limit(n)


USER_FEATURES_SQL = """
WITH r AS (
  SELECT userId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, timestamp FROM ratings
), t AS (SELECT max(timestamp) AS latest FROM ratings)
SELECT userId,
       avg(rating) AS avg_rating_given,
       coalesce(stddev_samp(rating), 0.0) AS rating_std,
       count(rating) AS total_ratings,
       CAST(floor((max(t.latest) - max(timestamp)) / 86400) AS BIGINT) AS days_since_last_rating,
       CAST(floor((max(timestamp) - min(timestamp)) / 86400) AS BIGINT) AS activity_span_days
FROM r CROSS JOIN t
WHERE userId IS NOT NULL
GROUP BY userId
"""

MOVIE_FEATURES_SQL = """
WITH s AS (
  SELECT movieId,
         avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating_received,
         coalesce(stddev_samp(CASE WHEN isnan(rating) THEN NULL ELSE rating END), 0.0) AS rating_std,
         count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS total_ratings
  FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
), m AS (
  SELECT movieId, title,
         coalesce(TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS BIGINT), 0) AS release_year,
         string_split(genres, '|') AS tok
  FROM movies
)
SELECT s.movieId, avg_rating_received, rating_std, total_ratings, m.title,
       coalesce(m.release_year, 0) AS release_year,
       coalesce(CAST(list_contains(tok, 'Action') AS BIGINT), 0) AS genre_action,
       coalesce(CAST(list_contains(tok, 'Adventure') AS BIGINT), 0) AS genre_adventure,
       coalesce(CAST(list_contains(tok, 'Animation') AS BIGINT), 0) AS genre_animation,
       coalesce(CAST(list_contains(tok, 'Children') AS BIGINT), 0) AS genre_children,
       coalesce(CAST(list_contains(tok, 'Comedy') AS BIGINT), 0) AS genre_comedy,
       coalesce(CAST(list_contains(tok, 'Crime') AS BIGINT), 0) AS genre_crime,
       coalesce(CAST(list_contains(tok, 'Documentary') AS BIGINT), 0) AS genre_documentary,
       coalesce(CAST(list_contains(tok, 'Drama') AS BIGINT), 0) AS genre_drama,
       coalesce(CAST(list_contains(tok, 'Fantasy') AS BIGINT), 0) AS genre_fantasy,
       coalesce(CAST(list_contains(tok, 'Film-Noir') AS BIGINT), 0) AS genre_film_noir,
       coalesce(CAST(list_contains(tok, 'Horror') AS BIGINT), 0) AS genre_horror,
       coalesce(CAST(list_contains(tok, 'Musical') AS BIGINT), 0) AS genre_musical,
       coalesce(CAST(list_contains(tok, 'Mystery') AS BIGINT), 0) AS genre_mystery,
       coalesce(CAST(list_contains(tok, 'Romance') AS BIGINT), 0) AS genre_romance,
       coalesce(CAST(list_contains(tok, 'Sci-Fi') AS BIGINT), 0) AS genre_sci_fi,
       coalesce(CAST(list_contains(tok, 'Thriller') AS BIGINT), 0) AS genre_thriller,
       coalesce(CAST(list_contains(tok, 'War') AS BIGINT), 0) AS genre_war,
       coalesce(CAST(list_contains(tok, 'Western') AS BIGINT), 0) AS genre_western,
       coalesce(CAST(list_contains(tok, 'IMAX') AS BIGINT), 0) AS genre_imax
FROM s LEFT JOIN m ON s.movieId = m.movieId
"""

RATINGS_WITH_GENRES_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp, m.genres
FROM ratings r LEFT JOIN movies m ON r.movieId = m.movieId
"""

USER_424242_ROWS_SQL = "SELECT userId, movieId, rating, timestamp FROM ratings WHERE userId = 424242"

USER_FEATURES_PREVIEW_SQL = f"SELECT * FROM ({USER_FEATURES_SQL}) ORDER BY userId LIMIT 20"

USER_RATING_STATS_SQL = """
SELECT userId, avg(r) AS avg_rating_given, stddev_samp(r) AS rating_std, count(r) AS total_ratings,
       max(timestamp) AS last_rating_timestamp, min(timestamp) AS first_rating_timestamp
FROM (SELECT userId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS r, timestamp FROM ratings)
WHERE userId IS NOT NULL GROUP BY userId
"""
MOVIE_RATING_STATS_SQL = """
SELECT movieId, avg(r) AS avg_rating_received, coalesce(stddev_samp(r), 0.0) AS rating_std, count(r) AS total_ratings
FROM (SELECT movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS r FROM ratings)
WHERE movieId IS NOT NULL GROUP BY movieId
"""
LATEST_TIMESTAMP_SQL = "SELECT max(timestamp) AS latest_timestamp FROM ratings"
RECENCY_AND_SPAN_SQL = f"""
SELECT userId, days_since_last_rating, activity_span_days FROM ({USER_FEATURES_SQL})
"""
MOVIE_STATS_WITH_METADATA_SQL = f"""
SELECT s.*, m.title, m.genres FROM ({MOVIE_RATING_STATS_SQL}) s LEFT JOIN movies m ON s.movieId = m.movieId
"""
