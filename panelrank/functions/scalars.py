"""Text cleaning, number parsing, rounding and label functions as native Spark Columns.

Each function takes and returns a ``Column`` so it folds into the surrounding
projection; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed on a sheet: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT_PATTERN = r"^[+-]?[0-9]+$"
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def clean_text_or_null(c: Column | str) -> Column:
    """Collapse every run of Unicode whitespace (no-break space included) to one space and trim; NULL stays NULL."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def clean_text(c: Column | str) -> Column:
    """Like :func:`clean_text_or_null`, with NULL read as the empty string."""
    return clean_text_or_null(F.coalesce(_col(c), F.lit("")))


def normalize_id(c: Column | str) -> Column:
    """An entity id as text: trimmed, with one trailing ``.0`` removed (``101.0`` -> ``101``)."""
    text = trim_ws(c)
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def parse_number(c: Column | str, default: Column | float | None = None) -> Column:
    """Text to double: trimmed, thousands commas removed; ``default`` when it is not a number."""
    text = trim_ws(F.replace(_col(c), F.lit(","), F.lit("")))
    value = F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    if default is None:
        return value
    return F.coalesce(value, default if isinstance(default, Column) else F.lit(float(default)))


def require_number(c: Column | str) -> Column:
    """Like :func:`parse_number`, but text that is neither blank nor a number fails the job, naming the text."""
    value = parse_number(c)
    unreadable = F.raise_error(F.concat(F.lit("not a number: "), _col(c))).cast("double")
    return F.when(value.isNull() & (trim_ws(c) != ""), unreadable).otherwise(value)


def parse_int(c: Column | str) -> Column:
    """Text to int when it is a whole number of that type after trimming, else NULL."""
    text = trim_ws(c)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def round2(c: Column | str) -> Column:
    """Round to two places, half to even on the scaled value (numpy's rule)."""
    return F.rint(_col(c) * 100.0) / 100.0


def season_from_name(c: Column | str) -> Column:
    """The first ``20dd`` in a file name as an int, NULL when there is none."""
    year = F.regexp_extract(_col(c), r"(20[0-9]{2})", 1)
    return F.when(year != "", year.cast("int"))


def trend_label(jump: Column | str) -> Column:
    """``↑ (+3)`` for a rise, ``↓ (-3)`` for a fall, ``↔ (Stable)`` for no change."""
    j = _col(jump)
    return (
        F.when(j > 0, F.concat(F.lit("↑ (+"), j.cast("string"), F.lit(")")))
        .when(j < 0, F.concat(F.lit("↓ (-"), F.abs(j).cast("string"), F.lit(")")))
        .when(j == 0, F.lit("↔ (Stable)"))
    )


def delta_label(change: Column | str) -> Column:
    """A change truncated toward zero to an integer with its sign: ``+5``, ``-5``, ``+0``."""
    d = _col(change)
    return F.when(d.isNotNull(), F.format_string("%+d", d.cast("long")))


def expected_score(ra: Column | str, rb: Column | str, scale: float = 400.0) -> Column:
    """Elo expected score of a player rated ``ra`` against one rated ``rb``."""
    return 1.0 / (1.0 + F.pow(F.lit(10.0), (_col(rb) - _col(ra)) / scale))


def elo_update_winner(ra: Column | str, rb: Column | str, k: float = 32.0) -> Column:
    """New rating of the winner, rounded to two places."""
    return round2(_col(ra) + k * (1.0 - expected_score(ra, rb)))


def elo_update_loser(rb: Column | str, ra: Column | str, k: float = 32.0) -> Column:
    """New rating of the loser, rounded to two places."""
    return round2(_col(rb) - k * expected_score(rb, ra))
