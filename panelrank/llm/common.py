"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from panelrank.session import work_path


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z (and nothing else) in lower case; NULL stays NULL.

    A text of one byte per character is pure ASCII, where the fast ``lower`` does exactly this.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_observed(df: DataFrame, name: str, **totals: Column) -> tuple[DataFrame, dict]:
    """Like :func:`store`, with aggregates of the rows taken while they are written."""
    seen = Observation(name)
    stored = store(df.observe(seen, *[c.alias(k) for k, c in totals.items()]), name)
    return stored, seen.get


#: Spans gathered before they are filed away, so that a text with very many of them costs linear time.
SPANS_AT_ONCE = 256


def running_spans(steps: Column, span_type: str, make: Callable[[Column, Column, Column], Column]) -> Column:
    """Places of consecutive pieces of a text.

    ``steps`` is an array of structs with a ``gap`` (characters before the piece) and a ``size``. The result
    holds ``make(step, start, end)`` for each, in order; ``span_type`` is its SQL type.
    """
    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast(f"array<array<{span_type}>>").alias("done"),
        F.array().cast(f"array<{span_type}>").alias("open"),
    )

    def merge(seen: Column, step: Column) -> Column:
        begin = seen["at"] + step["gap"]
        end = begin + step["size"]
        span, full = make(step, begin, end), F.size(seen["open"]) >= SPANS_AT_ONCE
        return F.struct(
            end.alias("at"),
            F.when(full, F.array_append(seen["done"], seen["open"])).otherwise(seen["done"]).alias("done"),
            F.when(full, F.array(span)).otherwise(F.array_append(seen["open"], span)).alias("open"),
        )

    return F.aggregate(steps, start, merge, lambda seen: F.flatten(F.array_append(seen["done"], seen["open"])))
