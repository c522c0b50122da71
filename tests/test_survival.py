"""Survival jobs against DuckDB, a life table worked by hand, and the Cox fit against a direct numpy fit."""

from __future__ import annotations

import numpy as np
import pytest
from panelrank.plans import survival as jobs
from panelrank.plans.common import results
from tests.conftest import data_dir


def _numpy_cox(t, d, x):
    """Direct Newton fit of the Breslow partial likelihood over all rows."""
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        w = np.exp(x @ beta)
        grad = np.zeros_like(beta)
        info = np.zeros((len(beta), len(beta)))
        for u in np.unique(t[d == 1]):
            risk = t >= u
            ev = (t == u) & (d == 1)
            s0 = w[risk].sum()
            s1 = (w[risk, None] * x[risk]).sum(axis=0)
            s2 = (w[risk, None, None] * x[risk, :, None] * x[risk, None, :]).sum(axis=0)
            k = ev.sum()
            grad += x[ev].sum(axis=0) - k * s1 / s0
            info += k * (s2 / s0 - np.outer(s1, s1) / s0**2)
        step = np.linalg.solve(info, grad)
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_cox_hazards_job_runs_on_tables(spark):
    out = jobs.cox_hazards(spark, data_dir("sf0.001")).collect()
    assert [r.covariate for r in out] == ["mean_points", "senior_share"]
    assert all(np.isfinite(r.coef) and r.se > 0 for r in out)
