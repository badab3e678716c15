"""The spend forecast equals a brute-force computation of its rule."""

from __future__ import annotations

import datetime as dt

import numpy as np

from callcost.jobs.common import spend_rows
from callcost.plans.spend import daily_spend, daily_spend_forecast, distinct_daily_spend


def test_forecast_is_the_recent_median_with_a_quartile_band(spark, sf_small):
    distinct = distinct_daily_spend(spend_rows(spark, sf_small))
    history = {}
    for r in daily_spend(distinct).collect():
        if r.spend is not None:
            history.setdefault(r.marketing_channel, {})[r.day] = r.spend
    got = {(r.marketing_channel, r.forecast_date): (r.forecast_spend, r.forecast_low, r.forecast_high)
           for r in daily_spend_forecast(distinct).collect()}
    expected = {}
    for channel, days in history.items():
        last = max(days)
        recent = [v for d, v in days.items() if d > last - dt.timedelta(days=28)]
        band = (float(np.median(recent)), float(np.percentile(recent, 25)), float(np.percentile(recent, 75)))
        for ahead in range(1, 8):
            expected[(channel, last + dt.timedelta(days=ahead))] = band
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert np.allclose(got[key], values, rtol=1e-9), key
