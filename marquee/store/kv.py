"""The online store as a table of (key, value): encoding, decoding, upsert and lookups.

Keys are `user:<userId>` and `movie:<movieId>`; values are JSON objects holding every
feature column by name. Lookups are joins of a batch of requests against the store, so
serving a million requests is one shuffle (or one broadcast) rather than a round trip
per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import usable_rating, utc_day
from marquee.vocab import FLAG_COLUMNS

EMPTY_RECORD = "{}"

USER_RECORD_FIELDS = (
    ("userId", "bigint"), ("avg_rating_given", "double"), ("rating_std", "double"),
    ("total_ratings", "bigint"), ("days_since_last_rating", "bigint"), ("activity_span_days", "bigint"),
)
MOVIE_RECORD_FIELDS = (
    ("movieId", "bigint"), ("avg_rating_received", "double"), ("rating_std", "double"),
    ("total_ratings", "bigint"), ("title", "string"), ("release_year", "bigint"),
)
_CORRUPT = "_corrupt"


def record_key(prefix: str, id_col: Column | str) -> Column:
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit(prefix + ":"), id_col.cast("string"))


def encode_records(features: DataFrame, prefix: str, id_col: str) -> DataFrame:
    """One (key, value) per row: value is a JSON object of all columns, NULLs as JSON null."""
    return features.where(F.col(id_col).isNotNull()).select(
        record_key(prefix, id_col).alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in features.columns]), {"ignoreNullFields": "false"}).alias("value"),
    )


def upsert(store: DataFrame, records: DataFrame) -> DataFrame:
    """The store after writing `records`: new values win, every other key stays unchanged."""
    return records.select("key", "value").unionByName(
        store.select("key", "value").join(records.select("key"), "key", "left_anti"))


def _whole(text: Column) -> Column:
    """A whole number however it is written; plain digits keep all their places."""
    number = usable_rating(text.try_cast("double"))
    return F.coalesce(F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")),
        F.when(F.pmod(number, F.lit(1.0)) == 0.0, number.try_cast("bigint")))


def _one_object(value: Column) -> Column:
    """Whether the text is one JSON value and nothing after it; a bare NaN counts as a value."""
    plain = F.regexp_replace(value, r"(:\s*)NaN\b", "$1null")
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1, F.lit(False))


def _typed(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return _whole(text)
    if kind == "double":
        return usable_rating(text.try_cast("double"))
    # A bare NaN in place of a text reaches this point with quotes around it.
    return F.when(text != '"NaN"', text)


def decode_records(kv: DataFrame, prefix: str, fields, vector_fields=()) -> DataFrame:
    """Typed columns from the JSON values of the keys that start with `<prefix>:`.

    Every field is first read as text and then converted by value: a whole number fills a
    bigint column whatever its spelling, NaN becomes NULL, and a value that is not a JSON
    object gives `parsed = false` and NULL fields.
    """
    names = [name for name, _ in fields] + list(vector_fields)
    schema = ", ".join(f"`{n}` string" for n in names) + f", {_CORRUPT} string"
    parsed = kv.where(F.col("key").startswith(prefix + ":")).select(
        "key", F.from_json("value", schema, {"columnNameOfCorruptRecord": _CORRUPT}).alias("j"),
        _one_object(F.col("value")).alias("_whole_value"))
    ok = F.col("_whole_value") & F.col("j").isNotNull() & F.col(f"j.{_CORRUPT}").isNull()
    cols = [F.when(ok, _typed(F.col(f"j.`{name}`"), kind)).alias(name) for name, kind in fields]
    if vector_fields:
        cols.append(F.when(ok, F.array(*[_whole(F.col(f"j.`{n}`")) for n in vector_fields])).alias("genre_vector"))
    return parsed.select("key", *cols, ok.alias("parsed"))


def decode_users(kv: DataFrame) -> DataFrame:
    return decode_records(kv, "user", USER_RECORD_FIELDS)


def decode_movies(kv: DataFrame) -> DataFrame:
    return decode_records(kv, "movie", MOVIE_RECORD_FIELDS, FLAG_COLUMNS)


def rating_summaries(store: DataFrame) -> DataFrame:
    """Every key of the store with its mean rating, spread, count, title and year; what a
    record lacks is NULL, and keys of other applications have only NULLs."""
    none = F.lit(None)
    users = decode_users(store).select(
        "key", F.col("avg_rating_given").alias("avg_rating"), "rating_std", "total_ratings",
        none.cast("string").alias("title"), none.cast("bigint").alias("release_year"))
    movies = decode_records(store, "movie", MOVIE_RECORD_FIELDS).select(
        "key", F.col("avg_rating_received").alias("avg_rating"), "rating_std", "total_ratings", "title",
        "release_year")
    others = store.where(~F.coalesce(F.col("key").rlike("^(user|movie):"), F.lit(False))).select("key")
    return users.unionByName(movies).unionByName(others, allowMissingColumns=True)


def lookup(requests: DataFrame, store: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """One row per request with a non-null id: the stored text, or `{}` on a miss."""
    wanted = requests.where(F.col(id_col).isNotNull()).select(
        "request_id", id_col, record_key(prefix, id_col).alias("key"))
    held = store.select("key", F.col("value").alias("_value"), F.lit(True).alias("_hit"))
    return wanted.join(held, "key", "left").select(
        "request_id", id_col, "key",
        F.coalesce("_hit", F.lit(False)).alias("found"),
        F.coalesce("_value", F.lit(EMPTY_RECORD)).alias("value"),
    )


def lookup_users(requests: DataFrame, store: DataFrame) -> DataFrame:
    return lookup(requests, store, "userId", "user")


def lookup_movies(requests: DataFrame, store: DataFrame) -> DataFrame:
    return lookup(requests, store, "movieId", "movie")


def request_keys(requests: DataFrame) -> DataFrame:
    """Requests as (request_id, kind, id, key, requested_at); both ids give two rows."""
    users = requests.where(F.col("userId").isNotNull()).select(
        "request_id", F.lit("user").alias("kind"), F.col("userId").alias("id"),
        record_key("user", "userId").alias("key"), "requested_at")
    movies = requests.where(F.col("movieId").isNotNull()).select(
        "request_id", F.lit("movie").alias("kind"), F.col("movieId").alias("id"),
        record_key("movie", "movieId").alias("key"), "requested_at")
    return users.unionByName(movies)


def lookup_hit_rate(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Per entity kind and UTC day: requests, distinct ids, hits and hit rate."""
    held = store.select("key", F.lit(True).alias("_hit"))
    return (
        request_keys(requests).join(held, "key", "left")
        .groupBy("kind", utc_day("requested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def parse_entity_keys(store: DataFrame) -> DataFrame:
    """(key, kind, id) for keys that are exactly `user:<digits>` or `movie:<digits>`."""
    kind = F.regexp_extract("key", r"^(user|movie):([0-9]+)$", 1)
    digits = F.regexp_extract("key", r"^(user|movie):([0-9]+)$", 2)
    return (
        store.select("key", kind.alias("kind"), digits.alias("_digits"))
        .where((F.col("kind") != "") & (F.concat("kind", F.lit(":"), "_digits") == F.col("key")))
        .select("key", "kind", F.col("_digits").try_cast("bigint").alias("id"))
    )


def stale_online_keys(ratings: DataFrame, store: DataFrame) -> DataFrame:
    """Entity keys whose user or movie no rating row names any more."""
    users = ratings.where(F.col("userId").isNotNull()).select(F.col("userId").alias("id")).distinct() \
        .withColumn("kind", F.lit("user"))
    movies = ratings.where(F.col("movieId").isNotNull()).select(F.col("movieId").alias("id")).distinct() \
        .withColumn("kind", F.lit("movie"))
    live = users.unionByName(movies)
    return parse_entity_keys(store).join(live, ["kind", "id"], "left_anti").select("key", "kind", "id")


LOOKUP_USER_FEATURES_SQL = """
SELECT r.request_id, r.userId, 'user:' || CAST(r.userId AS VARCHAR) AS key, kv.key IS NOT NULL AS found,
       coalesce(kv.value, '{}') AS value
FROM lookup_requests r LEFT JOIN feature_kv kv ON kv.key = 'user:' || CAST(r.userId AS VARCHAR)
WHERE r.userId IS NOT NULL
"""
LOOKUP_MOVIE_FEATURES_SQL = """
SELECT r.request_id, r.movieId, 'movie:' || CAST(r.movieId AS VARCHAR) AS key, kv.key IS NOT NULL AS found,
       coalesce(kv.value, '{}') AS value
FROM lookup_requests r LEFT JOIN feature_kv kv ON kv.key = 'movie:' || CAST(r.movieId AS VARCHAR)
WHERE r.movieId IS NOT NULL
"""
LOOKUP_HIT_RATE_SQL = """
WITH q AS (
  SELECT 'user' AS kind, userId AS id, 'user:' || CAST(userId AS VARCHAR) AS key, requested_at FROM lookup_requests WHERE userId IS NOT NULL
  UNION ALL
  SELECT 'movie', movieId, 'movie:' || CAST(movieId AS VARCHAR), requested_at FROM lookup_requests WHERE movieId IS NOT NULL
)
SELECT kind, DATE '1970-01-01' + CAST(floor(epoch_us(requested_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS requests, count(DISTINCT id) AS distinct_ids, count(kv.key) AS hits, count(kv.key) / count(*) AS hit_rate
FROM q LEFT JOIN feature_kv kv ON kv.key = q.key GROUP BY 1, 2
"""
STALE_ONLINE_KEYS_SQL = """
WITH k AS (
  SELECT key, regexp_extract(key, '^(user|movie):([0-9]+)$', 1) AS kind,
         TRY_CAST(regexp_extract(key, '^(user|movie):([0-9]+)$', 2) AS BIGINT) AS id
  FROM feature_kv WHERE regexp_full_match(key, '(user|movie):[0-9]+')
)
SELECT key, kind, id FROM k
WHERE (kind = 'user' AND id NOT IN (SELECT userId FROM ratings WHERE userId IS NOT NULL))
   OR (kind = 'movie' AND id NOT IN (SELECT movieId FROM ratings WHERE movieId IS NOT NULL))
"""
