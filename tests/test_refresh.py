"""Taking in deliveries: each file once, whatever happens in between. All rows are made up."""

import json

import pytest

from marquee.plans.refresh import DeliveryStore
from marquee.session import fresh_dir
from marquee.sources.tables import SCHEMAS
from marquee.store import kv

FIRST = [
    ("landing/ratings/a.csv", 1, "userId,movieId,rating,timestamp"), ("landing/ratings/a.csv", 2, "1,10,5.0,200"),
    ("landing/ratings/a.csv", 3, "1,10,5.0,200"), ("landing/ratings/a.csv", 4, "x,10,5.0,200"),
    ("landing/movies/b.csv", 1, "movieId,title,genres"), ("landing/movies/b.csv", 2, "10,New (2001),Drama"),
    ("landing/movies/b.csv", 3, "10,Newest (2002),Drama"), ("landing/tags/c.csv", 1, "userId,movieId,tag,timestamp"),
]
SECOND = [("landing/ratings/d.csv", 1, "movieId,userId,rating,timestamp"), ("landing/ratings/d.csv", 2, "11,2,1.0,300"),
          ("landing/movies/a.csv", 1, "movieId,title,genres"), ("landing/movies/a.csv", 2, "10,Last (2003),Drama")]


@pytest.fixture
def store(spark):
    ratings = spark.createDataFrame([(1, 10, 2.0, 100), (2, 11, 3.0, 100)], SCHEMAS["ratings"])
    movies = spark.createDataFrame([(10, "Old (1999)", "War"), (10, "Twice (1999)", "War"), (11, "Other (1990)", None)], SCHEMAS["movies"])
    online = spark.createDataFrame([("session:1", "kept"), ("user:77", "{}"), ("user:1", "{}")], SCHEMAS["feature_kv"])
    return DeliveryStore(spark, fresh_dir(spark, "deliveries-test"), ratings, movies, online)


def records(online):
    return {r.key: r.value for r in online.collect()}


def test_deliveries_reach_every_table_once(spark, store):
    first = spark.createDataFrame(FIRST, SCHEMAS["csv_lines"])
    found = records(store.refresh(first))
    movie = json.loads(found["movie:10"])
    assert (movie["title"], movie["release_year"], movie["total_ratings"], movie["avg_rating_received"]) == ("Newest (2002)", 2002, 3, 4.0)
    assert found["session:1"] == "kept" and found["user:77"] == "{}" and json.loads(found["user:1"])["total_ratings"] == 3
    assert [tuple(r) for r in store.quarantine().collect()] == [("landing/ratings/a.csv", 4, "x,10,5.0,200", "bad_userId")]
    version = store.features.online_table.current_path()
    assert records(store.refresh(first)) == found and store.features.online_table.current_path() == version
    later = records(store.refresh(spark.createDataFrame(FIRST + SECOND, SCHEMAS["csv_lines"])))
    assert json.loads(later["movie:10"])["title"] == "Last (2003)" and json.loads(later["movie:11"])["total_ratings"] == 2
    assert store.ratings().count() == 5 and store.movies().count() == 2
    assert kv.rating_summaries(store.features.online()).count() == len(later)


def test_a_stopped_run_is_made_up_for(spark, store, monkeypatch):
    first = spark.createDataFrame(FIRST, SCHEMAS["csv_lines"])

    def stop(*args, **more):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store.features.online_table, "replace", stop)
        with pytest.raises(RuntimeError):
            store.refresh(first)
    # Another run began to write a part and stopped: it has no marker.
    spark.range(1).write.parquet(f"{store.root}/intake/part-00000002")
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = fs.Path(f"{store.root}/intake/part-00000002/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert json.loads(records(store.refresh(first))["movie:10"])["total_ratings"] == 3
    assert store.parts() == ["part-00000001"] and store.ratings().count() == 4
