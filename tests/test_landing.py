from marquee.sources import landing

SCHEMA = "file string, line_no bigint, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_rating_lines_bind_by_header_and_validate(spark):
    # Made-up delivery files with the dirt the landing folder carries.
    rows = [
        ("landing/ratings/a.csv", 1, "﻿userId,movieId,rating,timestamp"),
        ("landing/ratings/a.csv", 2, "1,10,4.5,100"),
        ("landing/ratings/a.csv", 3, ""),
        ("landing/ratings/a.csv", 4, " 2 ,11,NA,200\r"),
        ("landing/ratings/a.csv", 5, '3,"12",",",300'),
        ("landing/ratings/a.csv", 6, "4,13,3.0,1745000000.0"),
        ("landing/ratings/a.csv", 7, "user5,13,3.0,400"),
        ("landing/ratings/a.csv", 8, "6,14,3.0"),
        ("landing/ratings/a.csv", 9, '7,15,"2.0",500'),
        ("landing/ratings/a.csv", 10, "8,16,,600"),
        ("landing/ratings/a.csv", 11, '9,17,"3.0,700'),
        ("landing/ratings/b.csv", 1, "movieId,userId,rating,timestamp"),
        ("landing/ratings/b.csv", 2, "10,1,2.5,900"),
        ("landing/ratings/c.csv", 1, "userId,movieId,stars,timestamp"),
        ("landing/ratings/c.csv", 2, "1,10,4.5,100"),
        ("landing/tags/t.csv", 1, "userId,movieId,tag,timestamp"),
    ]
    out = {(r.file, r.line_no): r for r in landing.parse_rating_lines(_lines(spark, rows)).collect()}
    assert ("landing/ratings/a.csv", 3) not in out and ("landing/tags/t.csv", 1) not in out
    assert len(out) == 11
    a2 = out[("landing/ratings/a.csv", 2)]
    assert (a2.userId, a2.movieId, a2.rating, a2.timestamp, a2.valid) == (1, 10, 4.5, 100, True)
    a4 = out[("landing/ratings/a.csv", 4)]
    assert (a4.userId, a4.rating, a4.valid) == (2, None, True)
    assert out[("landing/ratings/a.csv", 5)].reason == "bad_rating"
    assert out[("landing/ratings/a.csv", 6)].reason == "bad_timestamp"
    assert out[("landing/ratings/a.csv", 7)].reason == "bad_userId"
    assert out[("landing/ratings/a.csv", 8)].reason == "wrong_field_count"
    assert out[("landing/ratings/a.csv", 9)].rating == 2.0
    assert out[("landing/ratings/a.csv", 10)].valid and out[("landing/ratings/a.csv", 10)].rating is None
    assert out[("landing/ratings/a.csv", 11)].reason == "malformed_line"
    b2 = out[("landing/ratings/b.csv", 2)]
    assert (b2.userId, b2.movieId) == (1, 10)
    c2 = out[("landing/ratings/c.csv", 2)]
    assert c2.valid is False and c2.reason == "bad_header" and c2.userId is None


def test_movie_and_tag_lines_keep_text(spark):
    rows = [
        ("landing/movies/m.csv", 1, "movieId,title,genres"),
        ("landing/movies/m.csv", 2, '1,"Storm, The ""Cut"" (1990)",Drama|War'),
        ("landing/movies/m.csv", 3, "2,NA, Comedy "),
        ("landing/movies/m.csv", 4, '3,"Unclosed, Part 2'),
        ("landing/movies/m.csv", 5, '4,"",'),
        ("landing/tags/t.csv", 1, "userId,tag,movieId,timestamp"),
        ("landing/tags/t.csv", 2, '5,"  naïve hero, twist ",7,100'),
        ("landing/tags/t.csv", 3, "5,,7,100"),
    ]
    movies = {r.line_no: r for r in landing.parse_movie_lines(_lines(spark, rows)).collect()}
    assert (movies[2].title, movies[2].genres) == ('Storm, The "Cut" (1990)', "Drama|War")
    assert (movies[3].title, movies[3].genres, movies[3].valid) == ("NA", " Comedy ", True)
    assert movies[4].valid is False
    assert (movies[5].title, movies[5].genres, movies[5].valid) == ("", None, True)
    tags = {r.line_no: r for r in landing.parse_tag_lines(_lines(spark, rows)).collect()}
    assert (tags[2].tag, tags[2].movieId, tags[2].valid) == ("  naïve hero, twist ", 7, True)
    assert tags[3].tag is None and tags[3].valid


def test_ingest_job_writes_table_and_quarantine(spark, odd):
    import glob
    import os

    from marquee.plans import ingest
    from marquee.session import shared_root

    out = ingest.ingest_rating_csv_job(spark, odd)
    valid = out.where("valid").count()
    root = max(glob.glob(f"{shared_root(spark).removeprefix('file:')}/ingest-ratings-*"), key=os.path.getmtime)
    assert spark.read.parquet(f"{root}/ratings").count() == valid
    quarantine = spark.read.parquet(f"{root}/lines/status=quarantine")
    assert quarantine.count() == out.where("not valid").count()
    assert quarantine.where("reason is null or line is null").count() == 0


def test_empty_first_field_keeps_its_place(spark):
    # Made-up deliveries whose first field is empty.
    rows = [("landing/tags/a.csv", 1, "tag,userId,movieId,timestamp"), ("landing/tags/a.csv", 2, ",1,2,300"),
            ("landing/tags/a.csv", 3, ",9,1,2,300"), ("landing/tags/a.csv", 4, '"",1,2,300')]
    out = {r.line_no: (r.tag, r.userId, r.valid, r.reason) for r in landing.parse_tag_lines(_lines(spark, rows)).collect()}
    assert out == {2: (None, 1, True, None), 3: (None, None, False, "wrong_field_count"), 4: ("", 1, True, None)}


def test_ingestion_without_valid_rows(spark, tmp_path):
    from marquee.plans import ingest

    rows = [("landing/ratings/a.csv", 1, "userId,movieId,rating,timestamp"), ("landing/ratings/a.csv", 2, "x")]
    _lines(spark, rows).write.parquet(str(tmp_path / "csv_lines.parquet"))
    assert [r.valid for r in ingest.ingest_rating_csv_job(spark, str(tmp_path)).collect()] == [False]
    assert ingest.ingest_movie_csv_job(spark, str(tmp_path)).count() == 0
