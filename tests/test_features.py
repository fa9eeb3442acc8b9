import pytest

from marquee.operators import features
from marquee.sources.tables import SCHEMAS


def test_statistics_of_a_small_log(spark):
    day = 86400
    ratings = spark.createDataFrame(
        [(7, 21, 3.0, 0), (7, 22, 4.0, 2 * day), (7, 23, 5.0, 5 * day), (8, 21, 1.0, 9 * day)],
        "userId bigint, movieId bigint, rating double, timestamp bigint")
    movies = spark.createDataFrame(
        [(21, "Glass Harbour (1987)", "Drama|Mystery"), (22, "Night Ferry (2011)", "War"), (23, "Untitled", "Comedy")],
        "movieId bigint, title string, genres string")
    uf = {r.userId: tuple(r)[1:] for r in features.user_features(ratings).collect()}
    assert uf == {7: (4.0, 1.0, 3, 4, 5), 8: (1.0, 0.0, 1, 0, 0)}
    table = features.movie_features(ratings, movies)
    mf = {r.movieId: r for r in table.collect()}
    assert (mf[21].avg_rating_received, mf[21].total_ratings) == (2.0, 2)
    assert mf[21].rating_std == pytest.approx(2 ** 0.5)
    assert [mf[m].release_year for m in (21, 22, 23)] == [1987, 2011, 0]
    assert (mf[21].genre_drama, mf[21].genre_mystery, mf[21].genre_war) == (1, 1, 0)
    assert "genres" not in table.columns


def test_edge_fixture(spark):
    ratings = spark.createDataFrame(
        [(10, 1, 4.0, 0), (10, 2, 2.0, 86399), (11, 1, 3.0, 0), (11, 3, None, 86400), (12, 99, 5.0, 172800),
         (None, 1, 0.5, 864000), (12, 99, float("nan"), 172800)],
        "userId bigint, movieId bigint, rating double, timestamp bigint")
    movies = spark.createDataFrame(
        [(1, "Glass Harbour (1987)", "Drama|Mystery"), (2, "Night Ferry (2011)", "War"),
         (3, "Untitled", "Comedy")], "movieId bigint, title string, genres string")
    uf = {r.userId: tuple(r) for r in features.user_features(ratings).collect()}
    assert uf[10][1:] == (3.0, pytest.approx(1.414214, abs=1e-6), 2, 9, 0)
    assert uf[11][1:] == (3.0, 0.0, 1, 9, 1)
    assert uf[12][1:] == (5.0, 0.0, 1, 8, 0)
    mf = {r.movieId: r for r in features.movie_features(ratings, movies).collect()}
    assert mf[3].avg_rating_received is None and mf[3].total_ratings == 0 and mf[3].rating_std == 0.0
    assert mf[99].title is None and mf[99].release_year == 0 and mf[99].genre_action == 0
    assert mf[1].rating_std == pytest.approx(1.802776, abs=1e-6)


def test_titles_and_genres(spark):
    movies = spark.createDataFrame([
        (1, "Two Years (1984) (1999)", "Sci-Fi|Film-Noir"),
        (2, "2001: A Trip (1968)", "IMAX|IMAX"),
        (3, "A Series (2006-2007)", "(no genres listed)"),
        (4, "Five Digits (12345)", "action| Drama"),
        (5, 'Cut, The "Long" (1999)', "Warfare|Western"),
        (6, None, None),
        (7, "Arabic digits (١٩٩٩)", "Drama|"),
    ], "movieId bigint, title string, genres string")
    rows = {r.movieId: r for r in features.catalogue_attributes(movies).collect()}
    assert [rows[i].release_year for i in range(1, 8)] == [1984, 1968, 0, 0, 1999, 0, 0]
    assert (rows[1].genre_film_noir, rows[1].genre_sci_fi) == (1, 1)
    assert rows[2].genre_imax == 1
    assert sum(rows[4][c] for c in features.MOVIE_FEATURE_COLUMNS[6:]) == 0
    assert rows[5].genre_western == 1 and rows[5].genre_war == 0
    assert rows[7].genre_drama == 1
