"""Rating analytics joined with the catalogue: genres, years, top lists, activity and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import epoch_day, release_year, usable_rating
from marquee.operators.catalogue import MOVIE_LABELS_SQL, movie_labels
from marquee.operators.profile import user_activity
from marquee.vocab import GENRES

TOP_MOVIES = 100
TOP_PER_GENRE = 10
TOP_USERS = 100


def usable_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys are non-null and whose rating is neither NULL nor NaN."""
    cond = usable_rating("rating").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return ratings.where(cond)


def _vocabulary(spark) -> DataFrame:
    """The 19 labels with their 1-based vocabulary position (a fixed 19-row table)."""
    return spark.createDataFrame([(g, i + 1) for i, g in enumerate(GENRES)], "genre string, pos int")


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per vocabulary label: catalogue movies, usable ratings, distinct raters and mean."""
    labels = movie_labels(movies)
    n_movies = labels.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    rated = (
        usable_ratings(ratings, "movieId").select("movieId", "userId", "rating")
        .join(labels, "movieId")
        .groupBy("genre").agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("userId").alias("n_users"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    return (
        _vocabulary(ratings.sparkSession).join(n_movies, "genre", "left").join(rated, "genre", "left")
        .select(
            "genre",
            F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
            F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
            F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
            "avg_rating",
        )
    )


def year_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year of catalogue movies (least over a movie's rows): movies, ratings, mean."""
    years = movies.groupBy("movieId").agg(F.min(release_year("title")).alias("release_year"))
    per_movie = usable_ratings(ratings, "movieId").groupBy("movieId").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    return (
        years.join(per_movie, "movieId", "left")
        .groupBy("release_year").agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_ratings"),
            (F.sum("s") / F.sum("c")).alias("avg_rating"),
        )
    )


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per movie: usable rating rows and their mean."""
    return usable_ratings(ratings, "movieId").groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def top_movies(ratings: DataFrame, movies: DataFrame, n: int = TOP_MOVIES) -> DataFrame:
    """The `n` most-rated movies (ties by id) with mean rating and least catalogue title.

    The limit is a distributed top-k (per-partition heaps, then a merge); only the `n`
    winners meet the catalogue.
    """
    order = [F.desc("n_ratings"), F.asc("movieId")]
    top = movie_rating_counts(ratings).orderBy(*order).limit(n)
    titles = movies.groupBy("movieId").agg(F.min("title").alias("title"))
    return (
        top.join(titles, "movieId", "left")
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select("rank", "movieId", "n_ratings", "avg_rating", "title")
    )


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, n: int = TOP_PER_GENRE) -> DataFrame:
    """For each vocabulary label, its `n` most-rated movies.

    Spark applies the rank limit per partition before the shuffle (a partial window group
    limit), so a label that covers a third of the catalogue still ships only `n` rows per
    task.
    """
    ranked = movie_rating_counts(ratings).join(movie_labels(movies), "movieId").withColumn(
        "rank", F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("n_ratings"), F.asc("movieId"))))
    return ranked.where(F.col("rank") <= n).select("genre", "rank", "movieId", "n_ratings", "avg_rating")


def most_active_users(ratings: DataFrame, n: int = TOP_USERS) -> DataFrame:
    """The `n` users with the most rows and their share of all rows of the log."""
    total = ratings.agg(F.count(F.lit(1))).scalar()
    order = [F.desc("n_ratings"), F.asc("userId")]
    top = user_activity(ratings).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "userId", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and label: usable ratings of the label's movies, their mean and share.

    Both aggregates are partial before their shuffles, so a user holding a tenth of the
    log is combined map-side; the final join meets one row per user.
    """
    usable = usable_ratings(ratings, "userId", "movieId").select("userId", "movieId", "rating")
    totals = usable.groupBy("userId").agg(F.count(F.lit(1)).alias("_total"))
    per_genre = usable.join(movie_labels(movies), "movieId").groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    return per_genre.join(totals, "userId").select(
        "userId", "genre", "n_ratings", "avg_rating", (F.col("n_ratings") / F.col("_total")).alias("share"))


def daily_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct raters and mean usable rating."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .select(epoch_day("timestamp").alias("day"), "userId", usable_rating("rating").alias("rating"))
        .groupBy("day").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("userId").alias("n_users"),
            F.avg("rating").alias("avg_rating"),
        )
    )


_USABLE = "rating IS NOT NULL AND NOT isnan(rating)"
_YEAR = "coalesce(TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS BIGINT), 0)"
_VOCAB_ROWS = ", ".join(f"('{g}')" for g in GENRES)

GENRE_RATING_STATS_SQL = f"""
WITH l AS ({MOVIE_LABELS_SQL}),
u AS (SELECT movieId, userId, rating FROM ratings WHERE movieId IS NOT NULL AND {_USABLE}),
nm AS (SELECT genre, count(*) AS n_movies FROM l GROUP BY genre),
nr AS (SELECT l.genre, count(*) AS n_ratings, count(DISTINCT u.userId) AS n_users, avg(u.rating) AS avg_rating
       FROM u JOIN l ON u.movieId = l.movieId GROUP BY l.genre)
SELECT v.genre, coalesce(nm.n_movies, 0) AS n_movies, coalesce(nr.n_ratings, 0) AS n_ratings,
       coalesce(nr.n_users, 0) AS n_users, nr.avg_rating
FROM (VALUES {_VOCAB_ROWS}) v(genre) LEFT JOIN nm ON nm.genre = v.genre LEFT JOIN nr ON nr.genre = v.genre
"""
YEAR_RATING_STATS_SQL = f"""
WITH y AS (SELECT movieId, min({_YEAR}) AS release_year FROM movies GROUP BY movieId),
u AS (SELECT movieId, rating FROM ratings WHERE movieId IS NOT NULL AND {_USABLE})
SELECT y.release_year, count(DISTINCT y.movieId) AS n_movies, count(u.rating) AS n_ratings, avg(u.rating) AS avg_rating
FROM y LEFT JOIN u ON u.movieId = y.movieId GROUP BY y.release_year
"""
TOP_MOVIES_SQL = f"""
WITH s AS (SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating
           FROM ratings WHERE movieId IS NOT NULL AND {_USABLE} GROUP BY movieId),
t AS (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, s.movieId) AS INTEGER) AS rank, s.movieId, n_ratings, avg_rating, t.title
FROM s LEFT JOIN t ON s.movieId = t.movieId
ORDER BY n_ratings DESC, s.movieId LIMIT 100
"""
TOP_MOVIES_PER_GENRE_SQL = f"""
WITH s AS (SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating
           FROM ratings WHERE movieId IS NOT NULL AND {_USABLE} GROUP BY movieId),
l AS ({MOVIE_LABELS_SQL}),
r AS (SELECT l.genre, CAST(row_number() OVER (PARTITION BY l.genre ORDER BY n_ratings DESC, s.movieId) AS INTEGER) AS rank,
             s.movieId, n_ratings, avg_rating FROM s JOIN l ON s.movieId = l.movieId)
SELECT * FROM r WHERE rank <= 10
"""
MOST_ACTIVE_USERS_SQL = """
WITH a AS (SELECT userId, count(*) AS n_ratings FROM ratings WHERE userId IS NOT NULL GROUP BY userId)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, userId) AS INTEGER) AS rank, userId, n_ratings,
       n_ratings / (SELECT count(*) FROM ratings) AS share
FROM a ORDER BY n_ratings DESC, userId LIMIT 100
"""
USER_GENRE_AFFINITY_SQL = f"""
WITH u AS (SELECT userId, movieId, rating FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND {_USABLE}),
l AS ({MOVIE_LABELS_SQL}),
t AS (SELECT userId, count(*) AS total FROM u GROUP BY userId),
g AS (SELECT u.userId, l.genre, count(*) AS n_ratings, avg(u.rating) AS avg_rating
      FROM u JOIN l ON u.movieId = l.movieId GROUP BY u.userId, l.genre)
SELECT g.userId, g.genre, g.n_ratings, g.avg_rating, g.n_ratings / t.total AS share
FROM g JOIN t ON g.userId = t.userId
"""
DAILY_RATING_ACTIVITY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
       count(*) AS n_rows, count(DISTINCT userId) AS n_users,
       avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating
FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1
"""
