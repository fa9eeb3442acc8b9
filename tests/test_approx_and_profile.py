"""Approximate and profile jobs against exact brute-force answers and their error bounds."""

import os

import pyarrow.parquet as pq
import pytest

from marquee.plans import analytics as jobs
from tests.conftest import duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.table_name: r for r in jobs.table_profile_job(spark, data_dir).collect()}
    names = {"int64": "bigint", "double": "double", "string": "string"}
    for table in ("ratings", "movies", "tags"):
        meta = pq.read_metadata(os.path.join(data_dir, f"{table}.parquet"))
        schema = pq.read_schema(os.path.join(data_dir, f"{table}.parquet"))
        row = got[table]
        assert row.row_count == meta.num_rows and row.column_count == len(schema)
        assert row.column_types == [names[str(f.type).replace("large_", "")] for f in schema]


@pytest.mark.parametrize("folder", FOLDERS)
def test_activity_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = [r[0] for r in duck_rows(data_dir, "SELECT count(*) FROM ratings WHERE userId IS NOT NULL GROUP BY userId")]
    n = len(counts)
    for row in jobs.approx_user_activity_quantiles_job(spark, data_dir).collect():
        assert row.value in counts
        at_most = sum(c <= row.value for c in counts)
        below = sum(c < row.value for c in counts)
        assert at_most >= (row.q - 0.01) * n and below <= (row.q + 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact_movies = dict(duck_rows(data_dir, "SELECT movieId, count(DISTINCT userId) FROM ratings "
                                            "WHERE movieId IS NOT NULL GROUP BY movieId"))
    got = {r.movieId: r.est_users for r in jobs.approx_distinct_raters_per_movie_job(spark, data_dir).collect()}
    assert set(got) == set(exact_movies)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_movies.items())
    exact_days = dict(duck_rows(data_dir, "SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), "
                                          "count(DISTINCT userId) FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1"))
    days = {r.day: r.est_users for r in jobs.approx_daily_distinct_users_job(spark, data_dir).collect()}
    assert set(days) == set(exact_days)
    assert all(abs(days[k] - v) <= 0.05 * v for k, v in exact_days.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_tags_within_error_bound(spark, data_root, folder):
    from marquee.plans import analytics

    data_dir = f"{data_root}/{folder}"
    exact = {r.tag_norm: r.n_rows for r in analytics.tag_vocabulary_job(spark, data_dir).collect()}
    total = sum(exact.values())
    e = 0.001 * total
    got = {r.tag_norm: r.est_rows for r in jobs.approx_top_tags_job(spark, data_dir).collect()}
    assert len(got) <= 20
    assert all(abs(v - exact[t]) <= e for t, v in got.items())
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert all(t in got for t, c in exact.items() if c > twentieth + 2 * e)
