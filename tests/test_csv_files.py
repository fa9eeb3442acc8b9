import json

import pytest

from marquee.plans.store import materialize_from_csv
from marquee.sources import csv_files


def test_csv_round_trip_with_quotes_and_commas(spark, tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text('movieId,title,genres\n1,"Storm, The ""Cut"" (1990)",Drama|War\n2,Plain (1995),\n3,NA,Comedy\n')
    rows = {r.movieId: r for r in csv_files.read_movies_csv(spark, str(path)).collect()}
    assert rows[1].title == 'Storm, The "Cut" (1990)' and rows[1].genres == "Drama|War"
    assert rows[2].genres is None and rows[3].title == "NA"
    parquet = str(tmp_path / "movies.parquet")
    csv_files.read_movies_csv(spark, str(path)).write.parquet(parquet)
    assert sorted(tuple(r) for r in spark.read.parquet(parquet).collect()) == sorted(tuple(r) for r in rows.values())


def test_reordered_or_malformed_csv_fails(spark, tmp_path):
    swapped = tmp_path / "swapped.csv"
    swapped.write_text("movieId,userId,rating,timestamp\n1,2,3.0,4\n")
    with pytest.raises(Exception):
        csv_files.read_ratings_csv(spark, str(swapped)).collect()
    bad = tmp_path / "bad.csv"
    bad.write_text("userId,movieId,rating,timestamp\n1,2,three,4\n")
    with pytest.raises(Exception):
        csv_files.read_ratings_csv(spark, str(bad)).collect()


def test_materialize_from_csv(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,1,4.0,1000\n2,1,2.0,90000\n")
    (tmp_path / "movies.csv").write_text('movieId,title,genres\n1,"Toy, Story (1995)",Adventure|Animation\n')
    result = materialize_from_csv(spark, str(tmp_path / "ratings.csv"), str(tmp_path / "movies.csv"),
                                  str(tmp_path / "store"))
    online = {r.key: json.loads(r.value) for r in result.online.collect()}
    assert online["movie:1"]["title"] == "Toy, Story (1995)" and online["movie:1"]["genre_animation"] == 1
    assert online["user:1"]["days_since_last_rating"] == 1 and online["user:2"]["days_since_last_rating"] == 0


def test_empty_text_and_null_stay_apart_and_texts_keep_line_breaks(spark, tmp_path):
    path = tmp_path / "tags.csv"
    path.write_bytes(b'userId,movieId,tag,timestamp\n1,2,"",3\n1,2,,4\n,2," a\r\n\\""b ",5\n')
    rows = {r.timestamp: r for r in csv_files.read_tags_csv(spark, str(path), multi_line=True).collect()}
    assert rows[3].tag == "" and rows[4].tag is None
    assert rows[5].userId is None and rows[5].tag == ' a\r\n\\"b '
