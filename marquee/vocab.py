"""The fixed genre vocabulary of the catalogue and the names derived from it."""

from __future__ import annotations

# The 19 genre labels, in their canonical order. IMAX is last on purpose; never sort this.
GENRES: tuple[str, ...] = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western", "IMAX",
)

# Separator of the genre labels inside a catalogue row's `genres` string.
GENRE_SEPARATOR = "|"


def flag_name(label: str) -> str:
    """Column name of a genre flag: `genre_` plus the label in lower case, `-` as `_`."""
    return "genre_" + label.lower().replace("-", "_")


FLAG_COLUMNS: tuple[str, ...] = tuple(flag_name(g) for g in GENRES)

# The valid star ratings: 0.5 to 5.0 in steps of 0.5.
RATING_GRID: tuple[float, ...] = tuple(i / 2 for i in range(1, 11))
