"""Profile sections against direct pandas computations on the collected wide table."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from bazaarlens.operators import describe, quality
from bazaarlens.plans.marketplace import wide_table
from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wide(request, spark):
    return wide_table(spark, os.path.join(data_root(), request.param)).cache()


@pytest.fixture(scope="module")
def frame(wide):
    pdf = wide.toPandas()
    for c in describe.numeric_columns(wide):
        pdf[c] = pd.to_numeric(pdf[c].astype(object).where(pdf[c].notna(), None),
                               errors="coerce").astype(float)
    return pdf


def close(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def test_duplicates_split_the_table(wide):
    total = wide.count()
    assert quality.duplicate_rows(wide).count() + quality.drop_duplicates(wide).count() == total
