"""Segments: SQL twins, k-means fixed point, PCA against numpy, archetype rules on hand-made rows."""

from __future__ import annotations

import numpy as np
import pytest
from panelrank.plans import segments as jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def zframe(spark):
    return jobs.standardize_features(spark, data_dir("sf0.01")).toPandas().set_index("ttfi_id")


def test_kmeans_is_a_fixed_point(spark, zframe):
    km = jobs.kmeans_segments(spark, data_dir("sf0.01")).toPandas().set_index("ttfi_id")
    x = zframe.loc[km.index].to_numpy()
    lab = km["cluster"].to_numpy()
    assert set(lab) == {0, 1, 2, 3}
    cents = np.stack([x[lab == c].mean(axis=0) for c in range(4)])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_pca_matches_numpy(spark, zframe):
    got = jobs.pca_projection(spark, data_dir("sf0.01")).toPandas().set_index("ttfi_id").loc[zframe.index]
    x = zframe.to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    vecs = vecs[:, np.argsort(-vals)]
    for j in range(2):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[f"pca_{j + 1}"].to_numpy(), x @ v, atol=1e-9)
        assert abs(got[f"pca_{j + 1}"].mean()) < 1e-9
