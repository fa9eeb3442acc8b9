"""Profiles of the raw tables: shapes, value counts, group sizes, summaries and histograms.

Histograms are tables, not charts: `(bin, bin_lo, bin_hi, n)` with equal-width bins from
the observed minimum to the observed maximum after capping, every bin present, the
maximum in the last bin, and a constant column spread over value +- 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import genre_tokens, usable_rating

RATING_BINS = 10
ACTIVITY_BINS = 50
USER_ACTIVITY_CAP = 500
MOVIE_POPULARITY_CAP = 1000


def table_profile(named_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count, column count and the stored Spark SQL type names."""
    parts = []
    for name, df in named_tables.items():
        types = [f.dataType.simpleString() for f in df.schema.fields]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(types)).cast("bigint").alias("column_count"),
            F.array(*[F.lit(t) for t in types]).alias("column_types"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, NULL and NaN left out, nothing rounded."""
    return (
        ratings.select(usable_rating("rating").alias("rating"))
        .where(F.col("rating").isNotNull())
        .groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
        .orderBy("rating")
    )


def group_sizes(df: DataFrame, key: str, name: str = "n_ratings") -> DataFrame:
    """Rows per non-null key, every row counted (NULL ratings and repeats included)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def user_activity(ratings: DataFrame) -> DataFrame:
    return group_sizes(ratings, "userId")


def movie_popularity(ratings: DataFrame) -> DataFrame:
    return group_sizes(ratings, "movieId")


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Mean, exact median and maximum of ratings per user.

    The exact median is a partial aggregate holding one entry per distinct count, so its
    state stays small even for hundreds of millions of users.
    """
    return user_activity(ratings).agg(
        F.avg("n_ratings").cast("double").alias("mean_ratings_per_user"),
        F.median("n_ratings").cast("double").alias("median_ratings_per_user"),
        F.max("n_ratings").alias("max_ratings_per_user"),
    )


def movie_popularity_summary(ratings: DataFrame) -> DataFrame:
    """Mean ratings per movie and the number of movies rated exactly once."""
    return movie_popularity(ratings).agg(
        F.avg("n_ratings").cast("double").alias("mean_ratings_per_movie"),
        F.count_if(F.col("n_ratings") == 1).cast("bigint").alias("movies_with_one_rating"),
    )


def histogram(values: DataFrame, column: str, bins: int, cap: float | None = None) -> DataFrame:
    """Equal-width histogram of a numeric column as a table of `bins` rows.

    Values above `cap` count as `cap`; NULLs are dropped. The values are first reduced to
    one row per distinct value with its frequency, so the bounds and the binning run over
    a small table whatever the input size.
    """
    x = F.col(column).cast("double")
    if cap is not None:
        x = F.when(x > F.lit(float(cap)), F.lit(float(cap))).otherwise(x)
    freq = (
        values.select(x.alias("x")).where(F.col("x").isNotNull())
        .groupBy("x").agg(F.count(F.lit(1)).alias("f"))
    )
    lo_raw, hi_raw = F.col("lo"), F.col("hi")
    bounds = freq.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        F.struct(
            F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw).alias("lo"),
            F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw).alias("hi"),
        )
    ).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    counted = (
        freq.select(
            F.least(F.floor((F.col("x") - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)).cast("int").alias("bin"),
            "f",
        )
        .groupBy("bin").agg(F.sum("f").alias("n"))
    )
    spark = values.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counted, "bin", "left")
        .where(lo.isNotNull())
        .select(
            "bin",
            (lo + F.col("bin") * (hi - lo) / F.lit(bins)).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * (hi - lo) / F.lit(bins)).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def rating_histogram(ratings: DataFrame, bins: int = RATING_BINS) -> DataFrame:
    return histogram(ratings.select(usable_rating("rating").alias("rating")), "rating", bins)


def user_activity_histogram(ratings: DataFrame, bins: int = ACTIVITY_BINS,
                            cap: float = USER_ACTIVITY_CAP) -> DataFrame:
    return histogram(user_activity(ratings), "n_ratings", bins, cap)


def movie_popularity_histogram(ratings: DataFrame, bins: int = ACTIVITY_BINS,
                               cap: float = MOVIE_POPULARITY_CAP) -> DataFrame:
    return histogram(movie_popularity(ratings), "n_ratings", bins, cap)


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count of every genre token over the whole catalogue, known labels or not."""
    return (
        movies.where(F.col("genres").isNotNull())
        .select(F.explode(genre_tokens("genres")).alias("genre"))
        .groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "genre")
    )


def ratings_eda_report(ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """The profile's headline numbers as (metric, value) rows."""
    metrics = []
    for name, df in (("ratings", ratings), ("movies", movies), ("tags", tags)):
        metrics.append(df.agg(F.count(F.lit(1)).cast("double").alias("value"))
                       .select(F.lit(f"{name}_rows").alias("metric"), "value"))
        metrics.append(df.sparkSession.range(1).select(
            F.lit(f"{name}_columns").alias("metric"), F.lit(float(len(df.columns))).alias("value")))
    users = user_activity_summary(ratings)
    for metric, col in (("avg_ratings_per_user", "mean_ratings_per_user"),
                        ("median_ratings_per_user", "median_ratings_per_user"),
                        ("max_ratings_per_user", "max_ratings_per_user")):
        metrics.append(users.select(F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value")))
    movies_summary = movie_popularity_summary(ratings)
    for metric, col in (("avg_ratings_per_movie", "mean_ratings_per_movie"),
                        ("movies_with_one_rating", "movies_with_one_rating")):
        metrics.append(movies_summary.select(F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value")))
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    return out


_USABLE = "CASE WHEN isnan(rating) THEN NULL ELSE rating END"


def _histogram_sql(values_sql: str, bins: int, cap: float | None = None) -> str:
    x = "x" if cap is None else f"CASE WHEN x > {float(cap)} THEN {float(cap)} ELSE x END"
    return f"""
WITH v AS (SELECT CAST({x} AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
r AS (SELECT min(x) AS a, max(x) AS b FROM v),
bd AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r),
c AS (SELECT least(CAST(floor((x - lo) * {bins} / (hi - lo)) AS BIGINT), {bins - 1}) AS bin, count(*) AS n
      FROM v CROSS JOIN bd GROUP BY 1)
SELECT CAST(t.i AS INTEGER) AS bin, lo + t.i * (hi - lo) / {bins} AS bin_lo, lo + (t.i + 1) * (hi - lo) / {bins} AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range({bins}) t(i) CROSS JOIN bd LEFT JOIN c ON c.bin = t.i
WHERE bd.lo IS NOT NULL
"""


USER_ACTIVITY_SQL = "SELECT userId, count(*) AS n_ratings FROM ratings WHERE userId IS NOT NULL GROUP BY userId"
MOVIE_POPULARITY_SQL = "SELECT movieId, count(*) AS n_ratings FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId"
RATING_DISTRIBUTION_SQL = f"""
SELECT r AS rating, count(*) AS count FROM (SELECT {_USABLE} AS r FROM ratings) WHERE r IS NOT NULL GROUP BY r
"""
RATING_HISTOGRAM_SQL = _histogram_sql(f"SELECT {_USABLE} AS x FROM ratings", RATING_BINS)
USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT n_ratings AS x FROM ({USER_ACTIVITY_SQL})", ACTIVITY_BINS, USER_ACTIVITY_CAP)
MOVIE_POPULARITY_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT n_ratings AS x FROM ({MOVIE_POPULARITY_SQL})", ACTIVITY_BINS, MOVIE_POPULARITY_CAP)
USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT CAST(avg(n_ratings) AS DOUBLE) AS mean_ratings_per_user,
       CAST(median(n_ratings) AS DOUBLE) AS median_ratings_per_user,
       max(n_ratings) AS max_ratings_per_user
FROM ({USER_ACTIVITY_SQL})
"""
MOVIE_POPULARITY_SUMMARY_SQL = f"""
SELECT CAST(avg(n_ratings) AS DOUBLE) AS mean_ratings_per_movie,
       CAST(count(*) FILTER (WHERE n_ratings = 1) AS BIGINT) AS movies_with_one_rating
FROM ({MOVIE_POPULARITY_SQL})
"""
GENRE_COUNTS_SQL = """
SELECT g AS genre, count(*) AS count
FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
GROUP BY g
"""
RATINGS_EDA_REPORT_SQL = f"""
SELECT 'ratings_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM ratings
UNION ALL SELECT 'ratings_columns', 4.0
UNION ALL SELECT 'movies_rows', CAST(count(*) AS DOUBLE) FROM movies
UNION ALL SELECT 'movies_columns', 3.0
UNION ALL SELECT 'tags_rows', CAST(count(*) AS DOUBLE) FROM tags
UNION ALL SELECT 'tags_columns', 4.0
UNION ALL SELECT 'avg_ratings_per_user', mean_ratings_per_user FROM ({USER_ACTIVITY_SUMMARY_SQL})
UNION ALL SELECT 'median_ratings_per_user', median_ratings_per_user FROM ({USER_ACTIVITY_SUMMARY_SQL})
UNION ALL SELECT 'max_ratings_per_user', CAST(max_ratings_per_user AS DOUBLE) FROM ({USER_ACTIVITY_SUMMARY_SQL})
UNION ALL SELECT 'avg_ratings_per_movie', mean_ratings_per_movie FROM ({MOVIE_POPULARITY_SUMMARY_SQL})
UNION ALL SELECT 'movies_with_one_rating', CAST(movies_with_one_rating AS DOUBLE) FROM ({MOVIE_POPULARITY_SUMMARY_SQL})
"""
