"""Drift report: a plain version of the same sums, and its laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskfold.operators import drift
from riskfold.plans import binning


def _plain(train: pd.Series, test: pd.Series) -> tuple[float, float]:
    if train.dtype != object and train.nunique(dropna=False) > 2:
        cuts = np.unique(np.quantile(train.dropna(), np.arange(1, 20) / 20))
        train, test = (s.map(lambda v: np.searchsorted(cuts, v), na_action="ignore") for s in (train, test))
    a, b = (s.value_counts(normalize=True, dropna=False) for s in (train, test))
    a.index, b.index = (i.map(lambda v: "missing" if pd.isna(v) else v) for i in (a.index, b.index))
    both = a.index.intersection(b.index)
    return ((a[both] - b[both]) * np.log(a[both] / b[both])).sum(), b[b.index.difference(a.index)].sum()


def test_matches_plain_version(spark, sf001):
    train, test = (pd.read_parquet(f"{sf001}/application_{part}.parquet") for part in ("train", "test"))
    got = {r["VAR_NAME"]: (r["PSI"], r["NEW_SHARE"]) for r in binning.population_stability(spark, sf001).collect()}
    assert set(got) == set(test.columns) - {"SK_ID_CURR"}
    for c, values in got.items():
        assert values == pytest.approx(_plain(train[c], test[c]), abs=1e-9), c


def test_equal_and_empty_tables_have_no_drift(spark):
    rows = spark.createDataFrame([(1.0, "a"), (2.0, None), (None, "b")], "x double, t string")
    for other in (rows, rows.limit(0)):
        got = drift.population_stability(rows, other, ["x", "t"], {"x": [1.5]}).collect()
        assert sorted(map(tuple, got)) == [("t", 0.0, 0.0), ("x", 0.0, 0.0)]
