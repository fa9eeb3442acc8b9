"""Movies ranked for each genre by a random walk through what the genre's fans like.

A walk starts at a movie of the genre. It goes on to a user who likes the movie and to another
movie this user likes, or, with the remaining probability, starts again. The shares of time it
spends at each movie solve a linear system. Its matrix is known to have eigenvalues between the
probability of starting again and 1, so Chebyshev iteration, which needs only these two bounds,
gets there in about half as many passes over the links as following the walk step by step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.catalogue import movie_labels
from marquee.vocab import GENRES

LIKED = 4.0
# Probability of going on instead of starting again.
ONWARD = 0.5
# Largest error of a score.
TOLERANCE = 1e-10


def liked_links(log: DataFrame, liked: float = LIKED) -> DataFrame:
    """Users and the movies they like, with how likely a walk takes the link from either end."""
    def share(end: str):
        return 1 / F.count(F.lit(1)).over(Window.partitionBy(end))

    links = log.where(F.col("rating") >= liked).select("userId", "movieId")
    movies = links.groupBy("movieId").agg((1 / F.count(F.lit(1))).alias("from_movie"))
    return links.withColumn("from_user", share("userId")).join(movies, "movieId")


def passes(most_links: int, onward: float, tolerance: float) -> int:
    """Passes after which no score is off by more than the tolerance."""
    root = math.sqrt(1 / (1 - onward))
    return math.ceil(math.log(2 * math.sqrt(most_links) / tolerance) / math.log((root + 1) / (root - 1)))


def _walk_on(links: DataFrame, shares: DataFrame, columns: list[str]) -> DataFrame:
    """Where a walk is one step after being at each movie with the given shares."""
    at_users = links.join(shares, "movieId").groupBy("userId").agg(
        *[F.sum(F.col(c) * F.col("from_movie")).alias(c) for c in columns])
    return links.select("userId", "movieId", "from_user").join(at_users, "userId").groupBy("movieId").agg(
        *[F.sum(F.col(c) * F.col("from_user")).alias(f"next_{c}") for c in columns])


def genre_walk_scores(log: DataFrame, movies: DataFrame, work_dir: str, onward: float = ONWARD,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """One row per genre and liked movie with the share of time a walk spends there. `log` holds one
    rating per user and movie. Genres without a liked movie have no rows. The links and every
    pass are written below `work_dir`, so a lost executor costs no more than its own tasks."""
    spark = log.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{name}")

    links = written(liked_links(log), "links")
    flags = movie_labels(movies).groupBy("movieId").agg(F.collect_set("genre").alias("genres"))
    places = range(len(GENRES))
    labelled = links.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")).join(flags, "movieId", "left").select(
        "movieId", "n", *[F.coalesce(F.array_contains("genres", g), F.lit(False)).cast("double").alias(f"is_{i}")
                          for i, g in enumerate(GENRES)])
    sizes = labelled.agg(F.max("n").alias("n"), *[F.sum(f"is_{i}").alias(f"is_{i}") for i in places]).first()
    present = [i for i in places if sizes[f"is_{i}"]]
    middle, radius = 1 - onward / 2, onward / 2
    # score: the solution so far; rest: what it leaves unexplained; move: its next change. The
    # iteration's factor is a column too, so that Spark compiles one pass and reuses it for all.
    start = {i: F.col(f"is_{i}") * ((1 - onward) / sizes[f"is_{i}"]) for i in present}
    state = written(labelled.select(
        "movieId", F.lit(radius / middle).alias("factor"), *[c for i in present for c in (F.lit(0.0).alias(f"score_{i}"), start[i].alias(f"rest_{i}"),
                                                 (start[i] / middle).alias(f"move_{i}"))]), "pass-0")
    moves = [f"move_{i}" for i in present]
    for number in range(1, passes(sizes["n"], onward, tolerance) + 1 if present else 0):
        factor = F.col("factor")
        following = 1 / (2 * middle / radius - factor)
        columns = [following.alias("factor")]
        for i in present:
            move = F.col(f"move_{i}")
            rest = F.col(f"rest_{i}") - move + onward * F.col(f"next_move_{i}")
            columns += [(F.col(f"score_{i}") + move).alias(f"score_{i}"), rest.alias(f"rest_{i}"),
                        (following * factor * move + 2 * following / radius * rest).alias(f"move_{i}")]
        moved = _walk_on(links, state.select("movieId", *moves), moves)
        state = written(state.join(moved, "movieId").select("movieId", *columns), f"pass-{number}")
    scores = [F.struct(F.lit(GENRES[i]).alias("genre"), F.greatest(F.col(f"score_{i}"), F.lit(0.0)).alias("score"))
              for i in present]
    none = F.array().cast("array<struct<genre:string,score:double>>")
    return state.select("movieId", F.inline(F.array(*scores) if scores else none)).select("genre", "movieId", "score")
