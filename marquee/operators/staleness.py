"""How far the online store lags behind the rating log: record ages and shifted distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import whole_days
from marquee.operators.features import movie_rating_stats, user_features
from marquee.store.kv import decode_movies, decode_users

USER_MEASURES = ("avg_rating_given", "rating_std", "total_ratings", "days_since_last_rating", "activity_span_days")
MOVIE_MEASURES = ("avg_rating_received", "rating_std", "total_ratings")


def feature_freshness(ratings: DataFrame, store: DataFrame, writes: DataFrame) -> DataFrame:
    """Per entity kind: stored records, those without a logged write, and the least, median and
    greatest age in whole days against the log's latest timestamp.

    The write log is reduced to one row per key before it meets the store.
    """
    latest = ratings.agg(F.max("timestamp")).scalar()
    records = store.select("key", F.regexp_extract("key", r"^(user|movie):[0-9]+\z", 1).alias("kind")).where(
        F.col("kind") != "")
    written = writes.groupBy("key").agg(F.max("written_at").alias("written_at"))
    age = whole_days(latest, F.col("written_at"))
    return (
        records.join(written, "key", "left")
        .select("kind", "written_at", F.when(age < 0, F.lit(0)).otherwise(age).cast("bigint").alias("age"))
        .groupBy("kind").agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("written_at").isNull()).cast("bigint").alias("n_undated"),
            F.min("age").alias("min_age_days"),
            F.median("age").alias("median_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def _measures(df: DataFrame, entity: str, names: tuple[str, ...], stored: bool) -> DataFrame:
    """One row per present value: entity, feature, value, and which side it comes from."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.round(F.col(n).cast("double"), 6).alias("value")) for n in names]))
    return df.select(pairs.alias("m")).where(F.col("m.value").isNotNull()).select(
        F.lit(entity).alias("entity"), "m.feature", "m.value",
        F.lit(int(stored)).alias("stored"), F.lit(int(not stored)).alias("current"))


def feature_drift(ratings: DataFrame, store: DataFrame) -> DataFrame:
    """Per feature: how many values are stored and current, their means, and the greatest
    distance between their cumulative distributions (Kolmogorov-Smirnov).

    Equal values are counted first. The running shares are then summed within ranges of
    values, to which the totals of all lower ranges are added, so no feature needs one task.
    """
    group = ["entity", "feature"]
    values = reduce(DataFrame.unionByName, [
        _measures(decode_users(store), "user", USER_MEASURES, True),
        _measures(decode_movies(store), "movie", MOVIE_MEASURES, True),
        _measures(user_features(ratings), "user", USER_MEASURES, False),
        _measures(movie_rating_stats(ratings), "movie", MOVIE_MEASURES, False)])
    counted = values.groupBy(*group, "value").agg(F.sum("stored").alias("stored"), F.sum("current").alias("current"))
    # A range is a hundredth wide: means fall into a few hundred, whole numbers into one per value.
    ranged = counted.withColumn("range", F.floor(F.col("value") * 100))
    lower = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    ranges = ranged.groupBy(*group, "range").agg(
        F.sum("stored").alias("s"), F.sum("current").alias("c")).select(
        *group, "range",
        F.coalesce(F.sum("s").over(lower), F.lit(0)).alias("s_below"),
        F.coalesce(F.sum("c").over(lower), F.lit(0)).alias("c_below"),
        F.sum("s").over(whole).alias("s_all"), F.sum("c").over(whole).alias("c_all"))
    upto = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs((F.col("s_below") + F.sum("stored").over(upto)) / F.nullif("s_all", F.lit(0))
                - (F.col("c_below") + F.sum("current").over(upto)) / F.nullif("c_all", F.lit(0)))
    measured = ranged.join(ranges, [*group, "range"]).select(*group, "value", "stored", "current", gap.alias("gap"))
    found = measured.groupBy(*group).agg(
        F.sum("stored").alias("n_stored"), F.sum("current").alias("n_current"),
        F.sum(F.col("value") * F.col("stored")).alias("_s"), F.sum(F.col("value") * F.col("current")).alias("_c"),
        F.max("gap").alias("distance"))
    names = [("user", n) for n in USER_MEASURES] + [("movie", n) for n in MOVIE_MEASURES]
    every = ratings.sparkSession.createDataFrame(names, "entity string, feature string")
    return every.join(found, group, "left").select(
        *group, F.coalesce("n_stored", F.lit(0)).alias("n_stored"), F.coalesce("n_current", F.lit(0)).alias("n_current"),
        (F.col("_s") / F.nullif("n_stored", F.lit(0))).alias("mean_stored"),
        (F.col("_c") / F.nullif("n_current", F.lit(0))).alias("mean_current"), "distance")


FEATURE_FRESHNESS_SQL = r"""
WITH w AS (SELECT key, max(written_at) AS written FROM feature_writes GROUP BY key),
r AS (
  SELECT split_part(k.key, ':', 1) AS kind, w.written,
         greatest(0, CAST(floor(((SELECT max(timestamp) FROM ratings) - w.written) / 86400) AS BIGINT)) AS age
  FROM feature_kv k LEFT JOIN w ON w.key = k.key WHERE regexp_full_match(k.key, '(user|movie):[0-9]+')
)
SELECT kind, count(*) AS n_records, count(*) - count(written) AS n_undated,
       min(age) FILTER (WHERE written IS NOT NULL) AS min_age_days,
       median(age) FILTER (WHERE written IS NOT NULL) AS median_age_days,
       max(age) FILTER (WHERE written IS NOT NULL) AS max_age_days
FROM r GROUP BY kind
"""
