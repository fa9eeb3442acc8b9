"""Plan shape and invariance of the core jobs."""

from pyspark.sql import functions as F

from marquee.operators import analytics, features
from marquee.sources import tables
from tests.conftest import assert_same_rows, spark_rows


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_results_do_not_depend_on_time_zone_or_row_order(spark, odd):
    ratings = tables.ratings(spark, odd)
    base_users = features.user_features(ratings)
    base_days = analytics.daily_rating_activity(ratings)
    expected_users = base_users.collect()
    expected_days = base_days.collect()
    shuffled = ratings.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=4))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        users = features.user_features(shuffled)
        days = analytics.daily_rating_activity(shuffled)
        assert_same_rows(spark_rows(users), map(tuple, expected_users))
        assert_same_rows(spark_rows(days), map(tuple, expected_days))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
