"""Property tests: column expressions against plain-Python statements of the same rules."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.functions.tagtext import normalize_text
from marquee.operators import catalogue, profile
from marquee.vocab import GENRES

# Titles and genre lists beside their expected year and flagged genres.
TITLES = [(None, 0), ("", 0), ("Film", 0), ("Film (1999)", 1999), ("(1984) (1999)", 1984), ("Run (2006-2007)", 0),
          ("Five (12345)", 0), ("(199) x (2001) é", 2001), ("١٩٩٩ (١٩٩٩)", 0), ('A "B", The (1950) ', 1950), ("((1970))", 1970)]
GENRE_LISTS = [(None, []), ("", []), ("Drama", ["Drama"]), ("Drama|Drama", ["Drama"]), ("drama| Drama", []),
               ("(no genres listed)", []), ("IMAX|Sci-Fi", ["IMAX", "Sci-Fi"]), ("IMAX |Sci-fi|War|", ["War"])]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(TITLES), st.sampled_from(GENRE_LISTS)), min_size=1, max_size=15))
def test_year_and_flags_follow_the_rules(spark, rows):
    movies = spark.createDataFrame([(i, t, g) for i, ((t, _), (g, _)) in enumerate(rows)],
                                   "movieId bigint, title string, genres string")
    years = {r.movieId: r.release_year for r in catalogue.release_years(movies).collect()}
    vectors = {r.movieId: r.genre_vector for r in catalogue.genre_multi_hot(movies).collect()}
    for i, ((_, year), (_, flagged)) in enumerate(rows):
        assert years[i] == year
        assert sorted(g for g, flag in zip(GENRES, vectors[i], strict=True) if flag) == sorted(flagged)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=2000)), min_size=1, max_size=40),
       bins=st.integers(min_value=1, max_value=12), cap=st.one_of(st.none(), st.integers(min_value=1, max_value=600)))
def test_histogram_invariants(spark, values, bins, cap):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    rows = sorted(profile.histogram(df, "x", bins, cap).collect())
    present = [min(v, cap) if cap is not None else v for v in values if v is not None]
    if not present:
        assert rows == []
        return
    assert [r.bin for r in rows] == list(range(bins))
    assert sum(r.n for r in rows) == len(present)
    lo, hi = min(present), max(present)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    assert math.isclose(rows[0].bin_lo, lo) and math.isclose(rows[-1].bin_hi, hi)
    expected = [0] * bins
    for v in present:
        expected[min(math.floor((v - lo) * bins / (hi - lo)), bins - 1)] += 1
    assert [r.n for r in rows] == expected


@given(st.text(alphabet=st.sampled_from(["A", "a", "É", "é", "é", " ", "\t", "x", "😀", ","]), max_size=20))
def test_tag_normalization_is_idempotent_and_folds_variants(text):
    once = normalize_text(text)
    assert normalize_text(once) == once
    assert normalize_text(text.upper()) == normalize_text(text.lower())
    assert normalize_text("  " + text.replace(" ", "  ") + " ") == once
    assert once == once.strip() and "  " not in once
