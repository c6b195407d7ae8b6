"""The linear-trend complaint forecasts in plain SQL."""

from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.distributions_sql import DAILY_COMPLAINTS
from hallwatch.plans.facts_sql import CURRENT_COMPLAINTS


def _forecast(series_sql: str) -> str:
    """Build the forecast SQL for a query with columns ``series, ds, y``. ``y`` is null for future dates."""
    return f"""
        WITH observed AS (SELECT * FROM ({series_sql}) QUALIFY count(*) OVER (PARTITION BY series) >= 10),
        days AS (
            SELECT *, CAST(ds - DATE '2025-01-01' AS DOUBLE) AS t, CASE WHEN y IS NOT NULL THEN t END AS past_t
            FROM (
                SELECT series, ds, y FROM observed
                UNION ALL
                SELECT series, max(ds) + CAST(unnest(generate_series(1, 30)) AS INTEGER), NULL
                FROM observed GROUP BY series
            )
        ),
        centered AS (
            SELECT *, t - coalesce(avg(past_t) OVER same_weekday, avg(past_t) OVER whole) AS dt,
                   coalesce(avg(y) OVER same_weekday, avg(y) OVER whole) AS level
            FROM days WINDOW same_weekday AS (PARTITION BY series, isodow(ds)), whole AS (PARTITION BY series)
        ),
        fitted AS (
            SELECT *, level + dt * sum(dt * (y - level)) OVER whole
                               / sum(dt * dt) FILTER (y IS NOT NULL) OVER whole AS yhat
            FROM centered WINDOW whole AS (PARTITION BY series)
        ),
        margins AS (
            SELECT series, 1.2816 * sqrt(sum((y - yhat) ^ 2) / (count(*) - count(DISTINCT isodow(ds)) - 1)) AS margin
            FROM fitted WHERE y IS NOT NULL GROUP BY series
        )
        SELECT series, y, ds, yhat, yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
        FROM fitted JOIN margins USING (series)
    """


_NATIONAL_SERIES = f"SELECT 0 AS series, complaint_date AS ds, complaints AS y FROM ({DAILY_COMPLAINTS})"

_CENTER_SERIES = f"""
    SELECT exam_center_id AS series, complaint_date AS ds, count(*) AS y
    FROM ({CURRENT_COMPLAINTS}) WHERE complaint_date IS NOT NULL GROUP BY ALL
"""

_STATE_SERIES = f"""
    WITH counted AS (
        SELECT state_name, ds, sum(y) AS complaints
        FROM ({_CENTER_SERIES}) JOIN ({CENTER_DIMENSION}) ON center_id = series
        WHERE state_name IS NOT NULL GROUP BY ALL
    )
    SELECT state_name AS series, ds, coalesce(complaints, 0) AS y
    FROM (
        SELECT state_name, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
        FROM counted GROUP BY state_name
    )
    LEFT JOIN counted USING (state_name, ds)
"""

NATIONAL_FORECAST = f"SELECT * EXCLUDE (series, y) FROM ({_forecast(_NATIONAL_SERIES)})"

STATE_FORECASTS = f"SELECT series AS state_name, * EXCLUDE (series, y) FROM ({_forecast(_STATE_SERIES)})"

CENTER_FORECAST_SUMMARY = f"""
    SELECT series AS center_id, count(ds) AS history_days, max(ds) AS last_day, count(ds) < 10 AS skipped, mean_forecast
    FROM (SELECT exam_center_id AS series FROM exam_center)
    LEFT JOIN ({_CENTER_SERIES}) USING (series)
    LEFT JOIN (
        SELECT series, avg(yhat) AS mean_forecast FROM ({_forecast(_CENTER_SERIES)}) WHERE y IS NULL GROUP BY series
    ) USING (series)
    GROUP BY series, mean_forecast
"""
