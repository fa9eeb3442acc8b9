"""When a movie's ratings moved to another level, as after a re-release or a voting campaign.

A movie's ratings are summed per day in Spark, so what one movie brings to a task is bounded by
the days it was rated on, not by its ratings. Its days are then cut into segments at the least
cost: the squared differences from each segment's mean, plus a price for every segment. Many
movies are cut side by side, as NumPy takes about as long for one as for hundreds of short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.executor import ship_by_value
from marquee.functions.columns import epoch_day

PRICE = 10.0
# Costs closer than this count as equal.
EQUAL = 1e-9
# Days of movies that are cut side by side.
DAYS_AT_ONCE = 1 << 15


def best_cut(counts: np.ndarray, sums: np.ndarray, price: float) -> list[int]:
    """First places of the cheapest segments; of equally cheap cuts, the one with the fewest
    segments, then the one whose segments start earliest."""
    return _cut_together([counts], [sums], price)[0]


def best_cuts(counts: list[np.ndarray], sums: list[np.ndarray], price: float) -> list[list[int]]:
    """`best_cut` for many movies. Those with about as many days are cut together."""
    order = sorted(range(len(counts)), key=lambda i: -len(counts[i]))
    out: list[list[int]] = [[]] * len(counts)
    while order:
        size = max(1, DAYS_AT_ONCE // len(counts[order[0]]))
        chosen, order = order[:size], order[size:]
        for i, cut in zip(chosen, _cut_together([counts[i] for i in chosen], [sums[i] for i in chosen], price)):
            out[i] = cut
    return out


def _cut_together(counts: list[np.ndarray], sums: list[np.ndarray], price: float) -> list[list[int]]:
    """Works from the last day to the first, with a column for each movie. `cost[i]` is the least
    cost of the last `i` days, less the sum of their squares, which no cut changes."""
    longest, movies = max(map(len, counts)), len(counts)
    # Days that a movie lacks come before its first and change nothing after it.
    n, total = np.ones((longest + 1, movies)), np.zeros((longest + 1, movies))
    n[0] = 0
    for k, (own, s) in enumerate(zip(counts, sums)):
        # Differences from a round number near the mean keep the sums exact and small.
        middle = np.round(2 * s.sum() / own.sum()) / 2
        n[1:len(own) + 1, k], total[1:len(own) + 1, k] = own[::-1], (s - middle * own)[::-1]
    n, total = n.cumsum(axis=0), total.cumsum(axis=0)
    cost, segments, following = np.zeros(n.shape), np.zeros(n.shape, int), np.zeros(n.shape, int)
    for day in range(1, longest + 1):
        without_price = total[:day] - total[day]
        without_price *= without_price
        without_price /= n[:day] - n[day]
        without_price += cost[:day]
        least = without_price.min(axis=0)
        starts, columns = np.nonzero(without_price <= least + EQUAL * np.maximum(1.0, np.abs(least)))
        # Fewest segments first, then the earliest start, which is the farthest from the end.
        best = np.full(movies, np.iinfo(int).max)
        np.minimum.at(best, columns, segments[starts, columns] * (longest + 1) + longest - starts)
        following[day], segments[day] = longest - best % (longest + 1), best // (longest + 1) + 1
        cost[day] = least + price
    cuts = []
    for k, days in enumerate(map(len, counts)):
        cut, left = [], days
        while left:
            cut.append(days - left)
            left = int(following[left, k])
        cuts.append(cut)
    return cuts


def _segments(price: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for movies in batches:
            cuts = best_cuts(movies["n"].tolist(), movies["s"].tolist(), price)
            sizes = movies["n"].map(len).to_numpy()
            # Places in the days of all movies of the batch.
            first = np.concatenate([np.array(cut) + start for cut, start in zip(cuts, np.cumsum(sizes) - sizes)])
            days, counts, sums = (np.concatenate(movies[name].tolist()) for name in ("day", "n", "s"))
            n = np.add.reduceat(counts, first)
            yield pd.DataFrame({
                "movieId": np.repeat(movies["movieId"].to_numpy(), [len(cut) for cut in cuts]), "first_day": days[first],
                "last_day": days[np.append(first[1:], len(days)) - 1],
                "n_ratings": n, "avg_rating": np.add.reduceat(sums, first) / n})
    return run


def rating_level_shifts(log: DataFrame, price: float = PRICE) -> DataFrame:
    """Each movie's segments of steady ratings, with their first and last UTC day. `log` is clean:
    no value is null, and a user rates a movie once."""
    daily = log.groupBy("movieId", F.unix_date(epoch_day("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    movies = daily.groupBy("movieId").agg(F.sort_array(F.collect_list(F.struct("day", "n", "s"))).alias("days"))
    return (
        movies.select("movieId", "days.day", "days.n", "days.s").mapInPandas(
            _segments(price), "movieId bigint, first_day int, last_day int, n_ratings bigint, avg_rating double")
        .withColumn("first_day", F.date_from_unix_date("first_day"))
        .withColumn("last_day", F.date_from_unix_date("last_day")))


ship_by_value(__name__)
