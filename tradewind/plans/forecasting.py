"""Jobs that score logged next-close forecasts against the keyed daily closes.

Each job takes ``(spark, root)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import forecasts as ops
from tradewind.operators import latest as latest_ops
from tradewind.plans.prices import MERGED_BARS_SQL, merged_bars
from tradewind.plans.reports import CLOSE_REVISIONS_SQL, close_revision_history
from tradewind.sources.tables import read_table

LATEST_FORECASTS_SQL = """
select model_id, ticker as series_id, target_date, predicted_close, made_at, forecast_id
from forecast_log
qualify row_number() over (partition by model_id, ticker, target_date
                           order by made_at desc, forecast_id desc) = 1"""


def effective_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return latest_ops.latest_forecasts(read_table(spark, root, "forecast_log"))


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.forecast_vs_actual(effective_forecasts(spark, root), merged_bars(spark, root))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.label_trends(pairs(spark, root))


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """One forecast per model, ticker and target day: the most recent run's."""
    return effective_forecasts(spark, root)


FORECAST_VS_ACTUAL_SQL = f"""
with m as (select series_id, date, close, lag(close) over (partition by series_id order by date) as last_known
           from ({MERGED_BARS_SQL}) x),
f as ({LATEST_FORECASTS_SQL})
select f.model_id, f.series_id, f.target_date as date, f.predicted_close as predicted,
       m.close as actual, m.last_known
from f join m on m.series_id = f.series_id and m.date = f.target_date
where f.predicted_close is not null and not isnan(f.predicted_close)"""


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Each usable latest forecast with its target day's close and the previous close."""
    return pairs(spark, root)


FORECAST_RMSE_SQL = f"""
select model_id, series_id, count(*) as n, sqrt(avg((actual - predicted) ^ 2)) as rmse
from ({FORECAST_VS_ACTUAL_SQL}) p group by model_id, series_id"""


def forecast_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error per model and series, in price units."""
    return ops.forecast_rmse(pairs(spark, root))


FORECAST_MAE_SQL = f"""
select model_id, series_id, count(*) as n, avg(abs(actual - predicted)) as mae
from ({FORECAST_VS_ACTUAL_SQL}) p group by model_id, series_id"""


def forecast_mae(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error per model and series, in price units."""
    return ops.forecast_mae(pairs(spark, root))


FORECAST_BIAS_SQL = f"""
select model_id, series_id, count(*) as n, avg(predicted - actual) as bias,
       avg(case when predicted > actual then 1.0 else 0.0 end) as over_share
from ({FORECAST_VS_ACTUAL_SQL}) p group by model_id, series_id"""


def forecast_bias(spark: SparkSession, root: str) -> DataFrame:
    """Mean signed error and share of over-forecasts per model and series."""
    return ops.forecast_bias(pairs(spark, root))


TREND_LABEL_SQL = f"""
select model_id, series_id, date,
       case when predicted > last_known then 'Hausse' else 'Baisse' end as trend_pred,
       case when actual > last_known then 'Hausse' else 'Baisse' end as trend_actual
from ({FORECAST_VS_ACTUAL_SQL}) p where last_known is not null"""


def trend_label(spark: SparkSession, root: str) -> DataFrame:
    """'Hausse' / 'Baisse' labels of each forecast and outcome against the last close."""
    return labels(spark, root)


TREND_ACCURACY_SQL = f"""
select model_id, series_id, count(*) as n,
       avg(case when trend_pred = trend_actual then 1.0 else 0.0 end) as accuracy
from ({TREND_LABEL_SQL}) t group by model_id, series_id"""


def trend_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of forecasts whose predicted direction matches the outcome."""
    return ops.trend_accuracy(labels(spark, root))


TREND_PREVIEW_SQL = f"""
select model_id, series_id, day::int as day, date, trend_pred, trend_actual from (
  select *, row_number() over (partition by model_id, series_id order by date) as day
  from ({TREND_LABEL_SQL}) t) s where day <= 10"""


def trend_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten labels per model and series, numbered from 1."""
    return ops.trend_preview(labels(spark, root))


TREND_CONFUSION_SQL = f"""
select model_id, trend_pred, trend_actual, count(*) as n
from ({TREND_LABEL_SQL}) t group by model_id, trend_pred, trend_actual"""


def forecast_trend_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts of predicted against actual labels per model."""
    return ops.trend_confusion(labels(spark, root))


FORECASTS_AS_KNOWN_SQL = f"""
with f as (select distinct forecast_id, model_id, ticker as series_id, target_date, predicted_close as predicted, made_at
           from forecast_log where predicted_close is not null and not isnan(predicted_close)),
r as ({CLOSE_REVISIONS_SQL}),
k as (select f.forecast_id, r.date, r.close from f join r on r.series_id = f.series_id and r.date <= f.target_date
        and r.valid_from <= f.made_at and (r.valid_to is null or r.valid_to > f.made_at))
select f.forecast_id, model_id, series_id, target_date, predicted,
       (select arg_max(k.close, k.date) from k where k.forecast_id = f.forecast_id and k.date < f.target_date) as last_known,
       coalesce((select any_value(k.close) from k where k.forecast_id = f.forecast_id and k.date = f.target_date),
                (select arg_min(r.close, r.valid_from) from r where r.series_id = f.series_id and r.date = f.target_date)) as actual,
       exists (select 1 from k where k.forecast_id = f.forecast_id and k.date = f.target_date) as hindsight
from f"""


def forecasts_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each logged forecast beside the closes known when it was made, flagging those made in hindsight."""
    return ops.forecasts_as_known(read_table(spark, root, "forecast_log"), close_revision_history(spark, root))
