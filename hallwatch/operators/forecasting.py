"""Daily count forecasting for multiple time series.

Operators work on ``ds`` (date) and ``y`` (count) columns, with the ``by`` columns identifying each series. A series
has at most one row per calendar day, regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.joins import join_groups

HORIZON_DAYS = 30
MIN_HISTORY_DAYS = 10
# Z-score for a two-sided 80% interval of the normal distribution.
_Z_80_PERCENT = 1.2816

_DAY = "double(unix_date(ds))"
_ANCHOR = "coalesce(weekdays[weekday(ds)], overall)"
_FITTED = f"{_ANCHOR}.y + slope * ({_DAY} - {_ANCHOR}.day)"


def daily_counts(
    df: DataFrame, date_col: str, by: Sequence[str] = (), fill_gaps: bool = False
) -> DataFrame:
    """Count events per day. Days with no events are omitted, or filled with 0 if ``fill_gaps`` is set.

    Omitting them biases the forecast of a sparse series upward.
    """
    daily_df = (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(*by, F.col(date_col).alias("ds"))
        .agg(F.count("*").alias("y"))
    )
    if not fill_gaps:
        return daily_df
    date_ranges = daily_df.groupBy(*by).agg(
        F.sequence(F.min("ds"), F.max("ds")).alias("days")
    )
    return join_groups(
        date_ranges.select(*by, F.explode("days").alias("ds")), daily_df, [*by, "ds"]
    ).fillna(0, ["y"])


def _fit_linear_trends(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each series by least squares, with a shared slope and a separate intercept per observed weekday."""
    weekday_stats = daily_df.groupBy(*by, F.weekday("ds").alias("weekday")).agg(
        F.count("*").alias("n"),
        F.max("ds").alias("last_day"),
        F.expr(f"avg({_DAY}) AS day"),
        F.avg("y").alias("y"),
        F.expr(f"regr_sxx(y, {_DAY}) AS sxx"),
        F.expr(f"regr_sxy(y, {_DAY}) AS sxy"),
    )
    return weekday_stats.groupBy(*by).agg(
        F.expr("coalesce(sum(n), 0L) AS history_days"),
        F.max("last_day").alias("last_day"),
        F.expr("coalesce(try_divide(sum(sxy), sum(sxx)), 0D) AS slope"),
        F.expr(
            "map_from_entries(collect_list(struct(weekday, struct(day, y)))) AS weekdays"
        ),
        F.expr(
            "named_struct('day', sum(n * day) / sum(n), 'y', sum(n * y) / sum(n)) AS overall"
        ),
    )


def _future_dates_sql(horizon: int) -> str:
    return f"sequence(last_day + 1, last_day + {horizon})"


def linear_forecast(
    daily_df: DataFrame,
    by: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Predict ``yhat`` with an 80% prediction interval for the observed days and the next ``horizon`` days.

    The model is a linear trend plus weekly seasonality. Series with fewer than ``min_days`` observed days are
    dropped. ``daily_df`` is read twice.
    """
    trends = _fit_linear_trends(daily_df, by).filter(F.col("history_days") >= min_days)
    if by:
        history = join_groups(daily_df, trends, by)
    else:
        history = daily_df.withColumn(
            "line", trends.select(F.struct("*")).scalar()
        ).select("ds", "y", "line.*")
    series = (
        history.filter("slope IS NOT NULL")
        .groupBy(*by, "last_day", "slope", "overall")
        .agg(
            F.first("weekdays").alias("weekdays"),
            F.collect_list("ds").alias("days"),
            F.expr(f"sum(pow(y - ({_FITTED}), 2)) AS squared_error"),
        )
    )
    margin_sql = f"{_Z_80_PERCENT}D * sqrt(try_divide(squared_error, greatest(size(days) - size(weekdays) - 1, 0)))"
    return (
        series.selectExpr(
            "*",
            f"{margin_sql} AS margin",
            f"explode(concat(days, {_future_dates_sql(horizon)})) AS ds",
        )
        .selectExpr(*by, "ds", "margin", f"{_FITTED} AS yhat")
        .selectExpr(
            *by,
            "ds",
            "yhat",
            "yhat - margin AS yhat_lower",
            "yhat + margin AS yhat_upper",
        )
    )


def forecast_summary(
    daily_df: DataFrame,
    by: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Return ``history_days``, ``last_day``, ``skipped`` (insufficient history) and ``mean_forecast`` per series."""
    mean_sql = f"aggregate({_future_dates_sql(horizon)}, 0D, (total, ds) -> total + {_FITTED}) / {horizon}"
    return _fit_linear_trends(daily_df, by).selectExpr(
        *by,
        "history_days",
        "last_day",
        f"history_days < {min_days} AS skipped",
        f"if(history_days < {min_days}, NULL, {mean_sql}) AS mean_forecast",
    )
