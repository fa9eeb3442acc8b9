"""Checks over full-size feature tables, returned as (table, check, violations, passed) rows.

Each table's checks are one aggregate pass; column presence is read from the schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import usable_rating
from marquee.store.kv import MOVIE_RECORD_FIELDS, decode_records, parse_entity_keys
from marquee.vocab import FLAG_COLUMNS

USER_RAW_COLUMNS = ("rating", "timestamp", "first_rating_timestamp", "last_rating_timestamp", "genres")
MOVIE_RAW_COLUMNS = ("rating", "timestamp", "genres")
RATING_RANGE = (0.5, 5.0)
MEAN_TOLERANCE = 0.001


def _violations(cond: Column) -> Column:
    """Rows where `cond` is not true; a NULL result counts as a violation."""
    return F.count_if(~F.coalesce(cond, F.lit(False))).cast("bigint")


def _report(table: str, agg_df: DataFrame, checks: list[str]) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"), F.col(c).alias("violations"))
        for c in checks
    ])).alias("r")
    return agg_df.select(rows).select("r.*").withColumn("passed", F.col("violations") == 0)


def _structure(table: str, df: DataFrame, key: str, raw: tuple[str, ...], flags: bool) -> DataFrame:
    present = set(df.columns)
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("one_row_per_key"),
        F.lit(sum(c in present for c in raw)).cast("bigint").alias("raw_columns_absent"),
    ]
    checks = ["one_row_per_key", "raw_columns_absent"]
    if flags:
        aggs.append(F.lit(sum(c not in present for c in FLAG_COLUMNS)).cast("bigint").alias("genre_flags_present"))
        checks.append("genre_flags_present")
    return _report(table, df.agg(*aggs), checks)


def check_feature_structure(user_features: DataFrame, movie_features: DataFrame) -> DataFrame:
    """One row per key, raw columns gone, all 19 genre flags present."""
    return _structure("user_features", user_features, "userId", USER_RAW_COLUMNS, False).unionByName(
        _structure("movie_features", movie_features, "movieId", MOVIE_RAW_COLUMNS, True))


def _no_nulls(df: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns])


def check_feature_values(user_features: DataFrame, movie_features: DataFrame) -> DataFrame:
    """No NULLs, means within the rating scale, recency not negative, flags binary."""
    lo, hi = RATING_RANGE
    users = user_features.agg(
        _violations(_no_nulls(user_features)).alias("no_nulls"),
        _violations(F.col("avg_rating_given").between(lo, hi)).alias("mean_in_range"),
        _violations(F.col("days_since_last_rating") >= 0).alias("recency_non_negative"),
    )
    flags_ok = reduce(lambda a, b: a & b, [F.col(c).isin(0, 1) for c in FLAG_COLUMNS])
    movies = movie_features.agg(
        _violations(_no_nulls(movie_features)).alias("no_nulls"),
        _violations(F.col("avg_rating_received").between(lo, hi)).alias("mean_in_range"),
        _violations(flags_ok).alias("flags_binary"),
    )
    return _report("user_features", users, ["no_nulls", "mean_in_range", "recency_non_negative"]).unionByName(
        _report("movie_features", movies, ["no_nulls", "mean_in_range", "flags_binary"]))


def online_offline_drift(ratings: DataFrame, store: DataFrame, tolerance: float = MEAN_TOLERANCE) -> DataFrame:
    """Per movie: the stored online mean against the mean recomputed from the log."""
    current = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId").agg(F.avg(usable_rating("rating")).alias("current_mean"))
        .withColumn("_rated", F.lit(True))
    )
    # Only keys as the store's writers spell them, so that a padded id is no second record of its movie.
    written = F.col("key") == F.concat(F.lit("movie:"), F.col("id").cast("string"))
    keys = parse_entity_keys(store).where((F.col("kind") == "movie") & written).select("key", F.col("id").alias("movieId"))
    stored = decode_records(store, "movie", MOVIE_RECORD_FIELDS[1:2]).join(keys, "key").select(
        "movieId", F.col("avg_rating_received").alias("stored_mean"), F.lit(True).alias("_keyed"))
    both = current.join(stored, "movieId", "full_outer")
    diff_ok = (F.col("stored_mean").isNull() & F.col("current_mean").isNull()) | (
        F.abs(F.col("stored_mean") - F.col("current_mean")) < tolerance)
    status = (
        F.when(F.col("_keyed").isNull(), "missing_online")
        .when(F.col("_rated").isNull(), "missing_current")
        .when(F.coalesce(diff_ok, F.lit(False)), "match")
        .otherwise("mismatch")
    )
    return both.select("movieId", "stored_mean", "current_mean", status.alias("status"))


def check_reconciliation(drift: DataFrame) -> DataFrame:
    """One pass/fail row: every compared movie's stored mean matches the log."""
    return drift.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("status") != "match").cast("bigint").alias("violations"),
    ).select(F.lit("movie_mean_reconciliation").alias("check_name"), "checked", "violations",
             (F.col("violations") == 0).alias("passed"))


ONLINE_OFFLINE_DRIFT_SQL = """
WITH cur AS (
  SELECT movieId, avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS current_mean
  FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
), st AS (
  SELECT CAST(substr(key, 7) AS BIGINT) AS movieId,
         CASE WHEN json_valid(replace(value, 'NaN', 'null')) AND json_type(replace(value, 'NaN', 'null')) = 'OBJECT'
              THEN TRY_CAST(json_extract_string(replace(value, 'NaN', 'null'), '$.avg_rating_received') AS DOUBLE) END AS stored_mean
  FROM feature_kv WHERE regexp_full_match(key, 'movie:[0-9]+')
)
SELECT coalesce(cur.movieId, st.movieId) AS movieId, st.stored_mean, cur.current_mean,
       CASE WHEN st.movieId IS NULL THEN 'missing_online'
            WHEN cur.movieId IS NULL THEN 'missing_current'
            WHEN (st.stored_mean IS NULL AND cur.current_mean IS NULL) OR abs(st.stored_mean - cur.current_mean) < 0.001 THEN 'match'
            ELSE 'mismatch' END AS status
FROM cur FULL OUTER JOIN st ON cur.movieId = st.movieId
"""
CHECK_RECONCILIATION_SQL = f"""
SELECT 'movie_mean_reconciliation' AS check_name, count(*) AS checked,
       CAST(count(*) FILTER (WHERE status <> 'match') AS BIGINT) AS violations,
       count(*) FILTER (WHERE status <> 'match') = 0 AS passed
FROM ({ONLINE_OFFLINE_DRIFT_SQL})
"""
