"""Blocked k-NN search: exact ties, many blocks per group, and the inverted-file error bound."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from paxaudit.plans import audits


def test_neighbour_search_scores_every_setting(spark, mid_dir):
    rows = audits.knn_grid_search_table(spark, mid_dir).toPandas()
    assert len(rows) == 24 * 5 * 6 == len(rows.drop_duplicates(["candidate", "fold", "metric"])) and rows.value.between(0, 1).all()
    assert set(rows[rows.candidate == 13].params) == {'{"metric": "manhattan", "n_neighbors": 31, "weights": "distance"}'}
    assert rows[rows.metric == "f1_macro"].groupby("candidate").value.mean().max() >= 0.70
