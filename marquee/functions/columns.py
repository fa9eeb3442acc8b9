"""Column-level building blocks. All but `normalize_tag` are JVM-side built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions import tagtext as _tagtext
from marquee.vocab import FLAG_COLUMNS, GENRES, RATING_GRID

SECONDS_PER_DAY = 86400

# A release year is four ASCII digits in parentheses; the first such group in a title wins.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_rating(rating: Column | str = "rating") -> Column:
    """The rating with NaN turned into NULL, so that averages and counts skip it."""
    return F.nanvl(_col(rating), F.lit(None).cast("double"))


def on_rating_grid(rating: Column | str = "rating") -> Column:
    """True when the rating is one of 0.5, 1.0, ... 5.0."""
    return _col(rating).isin(*RATING_GRID)


def release_year(title: Column | str = "title") -> Column:
    """Year in the first `(dddd)` of the title, else 0 (also for a NULL title)."""
    digits = F.regexp_extract(_col(title), YEAR_PATTERN, 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def genre_tokens(genres: Column | str = "genres") -> Column:
    """The genre string split on the literal pipe; empty tokens are kept."""
    return F.split(_col(genres), r"\|")


def genre_flags(tokens: Column | str) -> list[Column]:
    """One 0/1 bigint column per vocabulary label: exact, case-sensitive token match."""
    tokens = _col(tokens)
    return [
        F.coalesce(F.array_contains(tokens, F.lit(label)).cast("bigint"), F.lit(0).cast("bigint")).alias(name)
        for label, name in zip(GENRES, FLAG_COLUMNS)
    ]


def genre_index(genre: Column | str) -> Column:
    """1-based position of a label in the vocabulary, 0 for anything else."""
    return F.array_position(F.array(*[F.lit(g) for g in GENRES]), _col(genre))


def floor_div(a: Column, b: int) -> Column:
    """Integer division of a bigint rounded down, exact for any magnitude."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed seconds between two epoch-second columns in whole days, rounded down.

    The quotient goes through a double, which is exact for any span below 2**35 days.
    """
    return F.floor((_col(later) - _col(earlier)) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def epoch_day(ts: Column | str = "timestamp") -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(_col(ts), SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(floor_div(micros, SECONDS_PER_DAY * 1_000_000).cast("int"))


def normalize_tag(tag: Column | str = "tag") -> Column:
    """Canonical form of a free-text tag (see `marquee.functions.tagtext`)."""
    return _tagtext.normalize_tag(_col(tag))
