"""Free-text tags: canonical forms, per-movie and per-user counts, and the tag vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import genre_flags, genre_tokens, normalize_tag
from marquee.vocab import GENRES

TOP_TAGS_PER_MOVIE = 3


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Every tag row with `tag_norm`: NFC, lower case, trimmed, inner white space collapsed."""
    return tags.select("userId", "movieId", "tag", "timestamp", normalize_tag("tag").alias("tag_norm"))


def _named_tags(tags: DataFrame) -> DataFrame:
    normalized = normalize_tags(tags)
    return normalized.where(F.col("tag_norm").isNotNull() & (F.col("tag_norm") != ""))


def tag_counts_per_movie(tags: DataFrame) -> DataFrame:
    """Per movie and normalized tag: rows and distinct users."""
    return _named_tags(tags).groupBy("movieId", "tag_norm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("userId").alias("n_users"))


def movie_top_tags(tags: DataFrame, n: int = TOP_TAGS_PER_MOVIE) -> DataFrame:
    """The `n` most widely used tags of every tagged movie (by users, then rows, then text)."""
    order = Window.partitionBy("movieId").orderBy(F.desc("n_users"), F.desc("n_rows"), F.asc("tag_norm"))
    return (
        tag_counts_per_movie(tags).withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("movieId", "rank", "tag_norm", "n_users", "n_rows")
    )


def user_tag_activity(tags: DataFrame) -> DataFrame:
    """Per user: rows, distinct non-empty normalized tags, distinct movies, time range."""
    normalized = normalize_tags(tags).withColumn(
        "tag_norm", F.when(F.col("tag_norm") != "", F.col("tag_norm")))
    return normalized.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tag_norm").alias("n_distinct_tags"),
        F.count_distinct("movieId").alias("n_movies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def tag_vocabulary(tags: DataFrame) -> DataFrame:
    """Per normalized tag: rows, distinct raw spellings folded into it, distinct movies."""
    return _named_tags(tags).groupBy("tag_norm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tag").alias("n_variants"),
        F.count_distinct("movieId").alias("n_movies"),
    )


_NORM = "nullif(trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')), '') "
def tag_genre_affinity(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Per normalized tag and vocabulary genre found together on a catalogue movie: how many
    movies have both, their share of the tag's movies, and that share over the genre's share
    of the catalogue (above 1: together more often than by chance).

    A movie's genres stay 19 flags in one row, so the join adds no rows and one aggregate
    per tag counts all genres.
    """
    flags = [f"_g{i}" for i in range(len(GENRES))]
    listed = (
        movies.where(F.col("movieId").isNotNull()).select("movieId", genre_tokens("genres").alias("_t"))
        .select("movieId", *[c.alias(n) for c, n in zip(genre_flags("_t"), flags)])
        .groupBy("movieId").agg(*[F.max(n).alias(n) for n in flags])
    )

    def per_genre(counted: DataFrame, *keys: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(g).alias("genre"), F.col(n).alias("n_movies"))
                                    for g, n in zip(GENRES, flags)]))
        return counted.select(*keys, "_all", pairs.alias("_p")).select(*keys, "_all", "_p.*")

    sums = [F.count(F.lit(1)).alias("_all"), *[F.sum(n).cast("bigint").alias(n) for n in flags]]
    tagged = _named_tags(tags).select("movieId", "tag_norm").distinct().join(listed, "movieId")
    together = per_genre(tagged.groupBy("tag_norm").agg(*sums), "tag_norm").where(F.col("n_movies") > 0)
    shares = per_genre(listed.agg(*sums)).select("genre", (F.col("n_movies") / F.col("_all")).alias("_share"))
    return together.withColumn("tag_share", F.col("n_movies") / F.col("_all")).join(shares, "genre").select(
        "tag_norm", "genre", "n_movies", "tag_share", (F.col("tag_share") / F.col("_share")).alias("lift"))


NORMALIZE_TAGS_SQL = """
SELECT userId, movieId, tag, timestamp, trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')) AS tag_norm
FROM tags
"""
TAG_COUNTS_PER_MOVIE_SQL = f"""
SELECT movieId, tag_norm, count(*) AS n_rows, count(DISTINCT userId) AS n_users
FROM (SELECT movieId, userId, {_NORM} AS tag_norm FROM tags) WHERE tag_norm IS NOT NULL
GROUP BY movieId, tag_norm
"""
MOVIE_TOP_TAGS_SQL = f"""
SELECT movieId, CAST(rank AS INTEGER) AS rank, tag_norm, n_users, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY n_users DESC, n_rows DESC, tag_norm) AS rank
  FROM ({TAG_COUNTS_PER_MOVIE_SQL})) WHERE rank <= 3
"""
USER_TAG_ACTIVITY_SQL = f"""
SELECT userId, count(*) AS n_rows, count(DISTINCT tag_norm) AS n_distinct_tags, count(DISTINCT movieId) AS n_movies,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM (SELECT userId, movieId, timestamp, {_NORM} AS tag_norm FROM tags) GROUP BY userId
"""
TAG_GENRE_AFFINITY_SQL = f"""
WITH listed AS (SELECT DISTINCT movieId FROM movies WHERE movieId IS NOT NULL),
labels AS (
  SELECT DISTINCT movieId, genre FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE movieId IS NOT NULL AND genre IN ({", ".join(f"'{g}'" for g in GENRES)})
), tagged AS (
  SELECT DISTINCT movieId, tag_norm FROM ({NORMALIZE_TAGS_SQL})
  WHERE tag_norm <> '' AND movieId IN (SELECT movieId FROM listed)
), per_tag AS (SELECT tag_norm, count(*) AS n FROM tagged GROUP BY 1),
per_genre AS (SELECT genre, count(*) / (SELECT count(*) FROM listed) AS share FROM labels GROUP BY 1)
SELECT tag_norm, genre, count(*) AS n_movies, count(*) / any_value(per_tag.n) AS tag_share,
       count(*) / any_value(per_tag.n) / any_value(per_genre.share) AS lift
FROM tagged JOIN labels USING (movieId) JOIN per_tag USING (tag_norm) JOIN per_genre USING (genre)
GROUP BY tag_norm, genre
"""
TAG_VOCABULARY_SQL = f"""
SELECT tag_norm, count(*) AS n_rows, count(DISTINCT tag) AS n_variants, count(DISTINCT movieId) AS n_movies
FROM (SELECT movieId, tag, {_NORM} AS tag_norm FROM tags) WHERE tag_norm IS NOT NULL GROUP BY tag_norm
"""
