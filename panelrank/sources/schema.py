"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

RESULTS_LONG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("ttfi_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("state_institution", T.StringType()),
        T.StructField("total_seasonal_points", T.StringType()),
        T.StructField("final_rank_position", T.StringType()),
        T.StructField("tournament_name", T.StringType()),
        T.StructField("a1_location", T.StringType()),
        T.StructField("a2_date", T.StringType()),
        T.StructField("points_earned", T.StringType()),
        T.StructField("pool", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

FORM_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("ttfi_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("momentum_score", T.DoubleType()),
        T.StructField("volatility_index", T.DoubleType()),
        T.StructField("pressure_score", T.DoubleType()),
        T.StructField("total_pts", T.DoubleType()),
    ]
)

LAG_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("ttfi_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("total_seasonal_points", T.DoubleType()),
        T.StructField("state_institution", T.StringType()),
        T.StructField("career_volatility", T.DoubleType()),
        T.StructField("pts_lag_1", T.DoubleType()),
        T.StructField("pts_lag_2", T.DoubleType()),
        T.StructField("pts_lag_3", T.DoubleType()),
        T.StructField("momentum_yoy", T.DoubleType()),
    ]
)

# The long table produced by sheet ingest, one row per (file, line, event column).
INGESTED_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("affiliation", T.StringType()),
        T.StructField("season_total", T.DoubleType()),
        T.StructField("final_rank", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_location", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("points", T.DoubleType()),
    ]
)

SCHEMAS = {
    "results_long": RESULTS_LONG_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "form_features": FORM_FEATURES_SCHEMA,
    "lag_panel": LAG_PANEL_SCHEMA,
}
