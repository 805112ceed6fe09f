"""The forecast by location against its expected-result SQL."""

from __future__ import annotations

import os

import pytest

from capspark.plans.trends import CAPACITY_FORECAST_BY_LOCATION_SQL, run_capacity_forecast_by_location
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_by_location(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert assert_same_rows(run_capacity_forecast_by_location(spark, root), CAPACITY_FORECAST_BY_LOCATION_SQL, root) == 15
