"""Scalar Column functions shared by all operators; all run JVM-side inside code generation."""

from panelrank.functions.scalars import (
    NUMBER_PATTERN,
    clean_text,
    clean_text_or_null,
    delta_label,
    elo_update_loser,
    elo_update_winner,
    expected_score,
    normalize_id,
    parse_int,
    parse_number,
    require_number,
    round2,
    season_from_name,
    trend_label,
    trim_ws,
)

__all__ = [
    "NUMBER_PATTERN",
    "clean_text",
    "clean_text_or_null",
    "delta_label",
    "elo_update_loser",
    "elo_update_winner",
    "expected_score",
    "normalize_id",
    "parse_int",
    "parse_number",
    "require_number",
    "round2",
    "season_from_name",
    "trend_label",
    "trim_ws",
]
