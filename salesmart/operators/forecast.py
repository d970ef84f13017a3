"""Monthly revenue forecasts, fitted for every series at once.

A series is rows ``(*keys, date, total_revenue)`` with one row per month that has
sales. Each series is gathered into one sorted array of at most one entry per month
(the array grows with the calendar, never with the number of sales), and all four
models are evaluated from that array and a few aggregates in one grouped pass:

* moving average: recursive, each prediction is appended and averaged again;
* linear trend: least squares against position ``0..n-1``, not clamped at zero;
* seasonal naive: the latest value of the same calendar month, else the mean;
* ensemble: the mean of the three, with a fixed +/- ``band`` band (not an interval).

Forecasts start the month after each series' own last month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.config import DEFAULT, Params
from salesmart.functions import month_start

FORECAST_COLUMNS = ("date", "year_month", "predicted_revenue", "model",
                    "slope", "intercept", "lower_ci", "upper_ci")


def monthly_series(monthly: DataFrame, before: str = DEFAULT.before) -> DataFrame:
    """Months of the monthly rollup before ``before`` (``yyyy-MM``, excluded), with a
    month-start date; months without sales are not filled."""
    return monthly.filter(F.col("year_month") < F.lit(before)).select(
        month_start(F.col("year_month")).alias("date"), "year_month",
        F.col("total_revenue").cast("double").alias("total_revenue"), "total_orders")


def keyed_series(rollup: DataFrame, key: str, value: str, before: str = DEFAULT.before) -> DataFrame:
    """One series per ``key`` from a month-by-key rollup, e.g. revenue per region."""
    return (rollup.filter(F.col("year_month") < F.lit(before))
            .select(key, month_start(F.col("year_month")).alias("date"), "year_month",
                    F.col(value).cast("double").alias("total_revenue")))


def _fits(series: DataFrame, keys: list[str]) -> DataFrame:
    w = W.partitionBy(*keys).orderBy("date") if keys else W.orderBy("date")
    xs = series.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
    return xs.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("date", F.col("total_revenue").alias("y")))).alias("_hist"),
        F.regr_slope("total_revenue", "_x").alias("_slope"),
        F.regr_intercept("total_revenue", "_x").alias("_intercept"),
        F.avg("total_revenue").alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
        F.max("date").alias("_last"),
    ).filter(F.col("_n") > 0)


def _moving_average_path(values: Column, window: int, horizon: int) -> Column:
    """``values`` followed by ``horizon`` recursive means of the last ``window`` entries."""
    def step(acc, _h):
        k = F.least(F.lit(window), F.size(acc))
        tail = F.slice(acc, -k, k)
        mean = F.aggregate(tail, F.lit(0.0), lambda s, v: s + v) / k
        return F.concat(acc, F.array(mean))
    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), values, step)


def _predictions(series: DataFrame, keys: list[str], params: Params) -> DataFrame:
    """One row per series and step ``h`` with every model's prediction."""
    if params.horizon < 1:
        raise ValueError("horizon must be at least 1")
    fits = _fits(series, keys)
    values = F.transform("_hist", lambda e: e["y"])
    fits = fits.withColumn("_path", _moving_average_path(values, params.window, params.horizon))
    steps = fits.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(params.horizon))))
    target = F.add_months(F.col("_last"), F.col("_h"))
    same_month = F.filter("_hist", lambda e: F.month(e["date"]) == F.month(target))
    ma = F.element_at("_path", (F.col("_n") + F.col("_h")).cast("int"))
    lin = F.col("_intercept") + F.col("_slope") * (F.col("_n") + F.col("_h") - 1)
    naive = F.coalesce(F.try_element_at(same_month, F.lit(-1))["y"], F.col("_mean"))
    ensemble = (ma + lin + naive) / 3
    return steps.select(
        *keys, target.alias("date"), F.date_format(target, "yyyy-MM").alias("year_month"),
        ma.alias("_ma"), lin.alias("_lin"), naive.alias("_naive"), ensemble.alias("_ens"),
        F.col("_slope"), F.col("_intercept"))


def _model_row(pred: str, model: str, slope=None, intercept=None, lower=None, upper=None) -> Column:
    null = F.lit(None).cast("double")
    return F.struct(
        F.col("date").alias("date"), F.col("year_month").alias("year_month"),
        F.col(pred).alias("predicted_revenue"), F.lit(model).alias("model"),
        (slope if slope is not None else null).alias("slope"),
        (intercept if intercept is not None else null).alias("intercept"),
        (lower if lower is not None else null).alias("lower_ci"),
        (upper if upper is not None else null).alias("upper_ci"))


def forecast_all_models(series: DataFrame, keys: tuple[str, ...] = (), params: Params = DEFAULT) -> DataFrame:
    """All four models stacked: ``*keys`` and the eight forecast columns; model-specific
    columns are null where they do not apply."""
    keys = list(keys)
    ma_name, lin_name, naive_name, ens_name = params.model_names()
    pred = _predictions(series, keys, params)
    rows = F.array(
        _model_row("_ma", ma_name),
        _model_row("_lin", lin_name, F.col("_slope"), F.col("_intercept")),
        _model_row("_naive", naive_name),
        _model_row("_ens", ens_name, lower=F.col("_ens") * (1 - params.band),
                   upper=F.col("_ens") * (1 + params.band)),
    )
    return pred.select(*keys, F.inline(rows))


def _one_model(series: DataFrame, keys: tuple[str, ...], params: Params, index: int,
               cols: tuple[str, ...]) -> DataFrame:
    name = params.model_names()[index]
    return (forecast_all_models(series, keys, params)
            .filter(F.col("model") == F.lit(name)).select(*keys, *cols))


def forecast_moving_average(series: DataFrame, keys: tuple[str, ...] = (), params: Params = DEFAULT) -> DataFrame:
    return _one_model(series, keys, params, 0, ("date", "year_month", "predicted_revenue", "model"))


def forecast_linear(series: DataFrame, keys: tuple[str, ...] = (), params: Params = DEFAULT) -> DataFrame:
    return _one_model(series, keys, params, 1,
                      ("date", "year_month", "predicted_revenue", "model", "slope", "intercept"))


def forecast_seasonal_naive(series: DataFrame, keys: tuple[str, ...] = (), params: Params = DEFAULT) -> DataFrame:
    return _one_model(series, keys, params, 2, ("date", "year_month", "predicted_revenue", "model"))


def forecast_ensemble(series: DataFrame, keys: tuple[str, ...] = (), params: Params = DEFAULT) -> DataFrame:
    return _one_model(series, keys, params, 3,
                      ("date", "year_month", "predicted_revenue", "model", "lower_ci", "upper_ci"))


def forecast_horizon_total(ensemble: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Projected revenue over the horizon with its band; no row for an empty forecast."""
    return (ensemble.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("months"),
                 F.sum("predicted_revenue").alias("total_predicted"),
                 F.sum("lower_ci").alias("total_lower"), F.sum("upper_ci").alias("total_upper"))
            .filter(F.col("months") > 0))


def forecast_by_model(forecasts: DataFrame, models: tuple[str, ...] = (),
                      date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Forecast chart rows for the chosen models within ``[date_from, date_to]``."""
    out = forecasts
    if models:
        out = out.filter(F.col("model").isin(list(models)))
    if date_from:
        out = out.filter(F.col("date") >= F.to_date(F.lit(date_from)))
    if date_to:
        out = out.filter(F.col("date") <= F.to_date(F.lit(date_to)))
    return out.select("year_month", "model", "predicted_revenue", "lower_ci", "upper_ci")


def _past_forecasts(series: DataFrame, keys: list[str], min_history: int, params: Params) -> DataFrame:
    """What each model would have said: ``*keys``, the forecast columns, ``actual`` revenue and
    ``months_ahead``. Every beginning of a series with at least ``min_history`` months is forecast
    as a series of its own; months without sales have nothing to compare."""
    by_date = W.partitionBy(*keys).orderBy("date")
    months = series.withColumns({"_at": F.row_number().over(by_date), "_n": F.count(F.lit(1)).over(W.partitionBy(*keys))})
    first = F.greatest(F.col("_at"), F.lit(min_history))
    begun = months.filter(first < F.col("_n")).select(
        *keys, "date", "total_revenue", F.explode(F.sequence(first.cast("long"), F.col("_n") - 1)).alias("_cut"))
    made = numbered_months(forecast_all_models(begun, (*keys, "_cut"), params), (*keys, "_cut")).alias("f")
    same = F.col("f.date") == F.col("s.date")
    for k in keys:
        same &= F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}"))
    return made.join(series.alias("s"), same).select("f.*", F.col("s.total_revenue").alias("actual"))


def numbered_months(forecasts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Forecasts with ``months_ahead``, the step of each month of a series and model from 1."""
    return forecasts.withColumn("months_ahead", F.row_number().over(W.partitionBy(*keys, "model").orderBy("date")))


def forecast_backtest(series: DataFrame, keys: tuple[str, ...], min_history: int = 12, params: Params = DEFAULT) -> DataFrame:
    """How far each model was off when past months are forecast from earlier ones only.

    ``best`` marks the model with the smallest mean percentage error."""
    keys = list(keys)
    error, actual = F.col("predicted_revenue") - F.col("actual"), F.col("actual")
    errors = _past_forecasts(series, keys, min_history, params).groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("mae"),
        (F.avg(F.abs(error) / actual) * 100).alias("mape_pct"), F.avg(error).alias("bias"))
    one = W.partitionBy(*keys)
    order = F.array_position(F.array(*[F.lit(m) for m in params.model_names()]), F.col("model"))
    close = F.col("mape_pct") <= F.min("mape_pct").over(one) + 1e-6
    return (errors.withColumn("_order", F.when(close, order))
            .select(*errors.columns, F.coalesce(F.col("_order") == F.min("_order").over(one), F.lit(False)).alias("best")))


def forecast_bands(series: DataFrame, keys: tuple[str, ...], low: float = 0.1, high: float = 0.9, min_history: int = 12,
                   params: Params = DEFAULT) -> DataFrame:
    """The ensemble forecast of each series with a band measured from its own past errors.

    ``lower`` and ``upper`` add the ``low`` and ``high`` percentile of the errors (actual less
    predicted) made that many months ahead, and ``fixed_band_held_pct`` is how often the fixed band
    held then. A series too short for a past forecast has no such band; the fixed one stays with
    :func:`forecast_ensemble`."""
    keys, ensemble = list(keys), F.col("model") == params.model_names()[3]
    error = F.col("actual") - F.col("predicted_revenue")
    past = _past_forecasts(series, keys, min_history, params).filter(ensemble).groupBy(*keys, "months_ahead").agg(
        F.count(F.lit(1)).alias("past_forecasts"), F.percentile(error, F.array(F.lit(low), F.lit(high))).alias("errors"),
        (F.avg(F.col("actual").between(F.col("lower_ci"), F.col("upper_ci")).cast("int")) * 100).alias("fixed_band_held_pct")).alias("p")
    made = numbered_months(forecast_all_models(series, tuple(keys), params).filter(ensemble), tuple(keys)).alias("f")
    same = F.col("f.months_ahead") == F.col("p.months_ahead")
    for k in keys:
        same &= F.col(f"f.{k}").eqNullSafe(F.col(f"p.{k}"))
    return made.join(past, same, "left").select(
        *[f"f.{k}" for k in keys], "year_month", "f.months_ahead", "predicted_revenue",
        (F.col("predicted_revenue") + F.get("errors", F.lit(0))).alias("lower"),
        (F.col("predicted_revenue") + F.get("errors", F.lit(1))).alias("upper"),
        F.coalesce("past_forecasts", F.lit(0)).alias("past_forecasts"), "fixed_band_held_pct")
