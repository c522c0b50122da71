"""Each table job against its DuckDB statement, on the small tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from panelrank.operators import events
from panelrank.plans import tables as jobs
from tests.conftest import assert_same_rows_exact, data_dir


# Quadratic outputs (one row per pair of players in an event), compared inside DuckDB.
PAIR_CASES = {
    "virtual_match_pairs": (jobs.virtual_match_pairs, events.VIRTUAL_MATCH_PAIRS_SQL),
    "head_to_head_records": (jobs.head_to_head_records, events.HEAD_TO_HEAD_RECORDS_SQL),
}


@pytest.mark.parametrize("copy", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIR_CASES))
def test_pair_job_matches_sql(spark, name, copy):
    job, sql = PAIR_CASES[name]
    folder = data_dir(copy)
    assert_same_rows_exact(job(spark, folder), folder, sql)
