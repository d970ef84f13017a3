import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.config import Params
from salesmart.operators import forecast, quality

# Monthly revenue of a sample year and the month after it.
MONTHLY = [("2023-01", 35450), ("2023-02", 44060), ("2023-03", 28990), ("2023-04", 33870),
           ("2023-05", 53150), ("2023-06", 36715), ("2023-07", 35465), ("2023-08", 36960),
           ("2023-09", 23620), ("2023-10", 46580), ("2023-11", 34920), ("2023-12", 44690),
           ("2024-01", 1530)]

# Published forecasts of that series (cutoff 2024-01): month, moving average, linear, naive, ensemble.
EXPECTED = [
    ("2024-01", 42063.333333, 38814.318182, 35450, 38775.883838),
    ("2024-02", 40557.777778, 38959.213287, 44060, 41192.330355),
    ("2024-03", 42437.037037, 39104.108392, 28990, 36843.715143),
    ("2024-04", 41686.049383, 39249.003497, 33870, 38268.350960),
    ("2024-05", 41560.288066, 39393.898601, 53150, 44701.395556),
    ("2024-06", 41894.458162, 39538.793706, 36715, 39382.750623),
]


def _monthly(spark, rows=MONTHLY):
    return spark.createDataFrame([(ym, Decimal(v), 1) for ym, v in rows],
                                 "year_month string, total_revenue decimal(28,2), total_orders bigint")


def _series(spark, points):
    return spark.createDataFrame([(dt.date(2023, m, 1), float(v)) for m, v in points],
                                 "date date, total_revenue double")


def _by(df, model):
    return {r.year_month: r for r in df.filter(F.col("model") == model).collect()}


def test_golden_forecasts(spark):
    series = forecast.monthly_series(_monthly(spark), before="2024-01")
    out = forecast.forecast_all_models(series)
    assert out.count() == 24
    ma, lin = _by(out, "Moving Average (3M)"), _by(out, "Linear Regression")
    naive, ens = _by(out, "Seasonal Naive"), _by(out, "Ensemble")
    for ym, m, li, n, e in EXPECTED:
        assert ma[ym].predicted_revenue == pytest.approx(m, abs=1e-6)
        assert lin[ym].predicted_revenue == pytest.approx(li, abs=1e-6)
        assert naive[ym].predicted_revenue == pytest.approx(n, abs=1e-6)
        assert ens[ym].predicted_revenue == pytest.approx(e, abs=1e-6)
        assert ens[ym].lower_ci == pytest.approx(ens[ym].predicted_revenue * 0.9, rel=1e-12)
        assert ens[ym].upper_ci == pytest.approx(ens[ym].predicted_revenue * 1.1, rel=1e-12)
    assert lin["2024-01"].slope == pytest.approx(144.8951048951, abs=1e-9)
    assert lin["2024-01"].intercept == pytest.approx(37075.5769230769, abs=1e-9)
    assert ma["2024-01"].slope is None and ens["2024-01"].slope is None


def test_one_point(spark):
    out = forecast.forecast_all_models(_series(spark, [(1, 10)]))
    assert {r.predicted_revenue for r in out.filter(F.col("model") == "Moving Average (3M)").collect()} == {10.0}
    assert {r.predicted_revenue for r in out.filter(F.col("model") == "Seasonal Naive").collect()} == {10.0}
    assert all(r.predicted_revenue is None for r in out.filter(F.col("model").isin("Linear Regression", "Ensemble")).collect())


def test_short_window_averages_what_exists(spark):
    ma = _by(forecast.forecast_all_models(_series(spark, [(1, 10), (2, 20)])), "Moving Average (3M)")
    assert [round(ma[m].predicted_revenue, 6) for m in ("2023-03", "2023-04", "2023-05")] == [15.0, 15.0, 16.666667]
    naive = _by(forecast.forecast_all_models(_series(spark, [(1, 10), (2, 20)])), "Seasonal Naive")
    assert naive["2023-03"].predicted_revenue == 15.0


def test_gaps_close_up_in_the_linear_fit(spark):
    lin = _by(forecast.forecast_all_models(_series(spark, [(1, 10), (2, 20), (6, 30)])), "Linear Regression")
    assert lin["2023-07"].slope == pytest.approx(10.0)
    assert lin["2023-07"].predicted_revenue == pytest.approx(40.0)


def test_negative_ensemble_inverts_the_band_and_fails_the_check(spark):
    out = forecast.forecast_all_models(_series(spark, [(1, 1000), (2, 10)]))
    april = _by(out, "Ensemble")["2023-04"]
    assert april.predicted_revenue == pytest.approx(-320.0)
    assert (april.lower_ci, april.upper_ci) == (pytest.approx(-288.0), pytest.approx(-352.0))
    index = spark.createDataFrame([(100.0,)], "seasonal_index double")
    checks = {r.check: r.passed for r in quality.check_model_outputs(out, index).collect()}
    assert checks == {"positive_predictions": False, "band_order": False, "positive_seasonal_index": True}


def test_keyed_forecasts_equal_single_series(spark):
    a = _series(spark, [(1, 10), (2, 20), (3, 15), (5, 40)]).withColumn("k", F.lit("a"))
    b = _series(spark, [(2, 7), (3, 9)]).withColumn("k", F.lit("b"))
    keyed = forecast.forecast_all_models(a.unionByName(b), ("k",))
    for key, part in (("a", a), ("b", b)):
        single = {(r.model, r.year_month): r.predicted_revenue
                  for r in forecast.forecast_all_models(part.drop("k")).collect()}
        got = {(r.model, r.year_month): r.predicted_revenue
               for r in keyed.filter(F.col("k") == key).collect()}
        assert got.keys() == single.keys()
        for k, v in single.items():
            assert (v is None and got[k] is None) or math.isclose(v, got[k], rel_tol=1e-12)


def test_window_label_follows_the_parameter(spark):
    out = forecast.forecast_all_models(_series(spark, [(1, 10), (2, 20)]), params=Params(window=2))
    assert "Moving Average (2M)" in {r.model for r in out.collect()}


# Revenue per month of the reference's three regions in 2023, and Goa's published indexes.
REGIONS = {
    "Andhra Pradesh": [13405, 23950, 13475, 11070, 20355, 11470, 16310, 13575, 7910, 23360, 17580, 24250],
    "Goa": [8150, 11770, 6475, 10420, 11415, 6110, 9670, 13835, 6775, 10310, 8655, 8485],
    "Karnataka": [13895, 8340, 9040, 12380, 21380, 19135, 9485, 9550, 8935, 12910, 8685, 11955],
}
GOA_INDEX = [87.27, 126.03, 69.33, 111.57, 122.23, 65.42, 103.54, 148.14, 72.54, 110.40, 92.67, 90.85]


def _star(spark):
    regions = list(REGIONS)
    dim_region = spark.createDataFrame([(i + 1, n, n, "India") for i, n in enumerate(regions)],
                                       "region_id int, region_name string, state string, country string")
    dim_date = spark.createDataFrame([(dt.date(2023, m, 1), 2023, m, dt.date(2023, m, 1).strftime("%B"))
                                      for m in range(1, 13)],
                                     "date_key date, year int, month int, month_name string")
    fact = spark.createDataFrame(
        [(dt.date(2023, m + 1, 1), i + 1, Decimal(v)) for i, n in enumerate(regions) for m, v in enumerate(REGIONS[n])],
        "date_key date, region_id int, total_amount decimal(18,2)")
    return fact, dim_region, dim_date


def _ensemble(values: list[float], steps: int = 6) -> list[float]:
    """The mean of the three forecasts of consecutive months, worked out one by one."""
    n, path, out = len(values), list(values), []
    slope, intercept = np.polyfit(range(n), values, 1)
    for h in range(steps):
        path.append(sum(path[-3:]) / len(path[-3:]))
        same = [v for i, v in enumerate(values) if (n + h - i) % 12 == 0]
        out.append((path[-1] + intercept + slope * (n + h) + (same[-1] if same else sum(values) / n)) / 3)
    return out


def test_bands_come_from_past_errors(spark):
    rng = np.random.default_rng(3)
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(30)]
    series = {"a": [float(v) for v in 100 + rng.normal(size=30) * 15], None: [float(v) for v in 50 + rng.normal(size=30) * 2],
              "short": [10.0, 20.0]}
    rows = [(k, d, f"{d:%Y-%m}", v) for k, values in series.items() for d, v in zip(months, values)]
    got = forecast.forecast_bands(spark.createDataFrame(rows, "k string, date date, year_month string, total_revenue double"), ("k",)).collect()
    assert len(got) == 18
    for r in got:
        values, h = series[r.k], r.months_ahead
        past = [(values[cut + h - 1], _ensemble(values[:cut])[h - 1]) for cut in range(12, len(values)) if cut + h <= len(values)]
        assert abs(r.predicted_revenue - _ensemble(values)[h - 1]) < 1e-6 and r.past_forecasts == len(past)
        if not past:
            assert r.lower is r.upper is r.fixed_band_held_pct is None
            continue
        low, high = np.percentile([a - p for a, p in past], [10, 90])
        assert abs(r.lower - r.predicted_revenue - low) < 1e-6 and abs(r.upper - r.predicted_revenue - high) < 1e-6
        assert abs(r.fixed_band_held_pct - 100 * np.mean([0.9 * p <= a <= 1.1 * p for a, p in past])) < 1e-6
