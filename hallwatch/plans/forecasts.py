"""Complaint volume forecasts for staff planning."""

from pyspark.sql import DataFrame, SparkSession

from hallwatch.operators.changepoints import changepoint_forecast
from hallwatch.operators.forecasting import forecast_summary, linear_forecast
from hallwatch.plans.distributions import complaint_series
from hallwatch.plans.star import open_star, with_center_details
from hallwatch.runtime import materialize


def complaint_forecast(
    spark: SparkSession, data_dir: str, fill_gaps: bool = False
) -> DataFrame:
    """Forecast national daily complaints 30 days ahead, with a linear trend, weekly seasonality and an 80% interval."""
    return linear_forecast(
        complaint_series(
            open_star(spark, data_dir)["fact_complaint"], fill_gaps=fill_gaps
        )
    )


def complaint_forecast_changepoints(
    spark: SparkSession, data_dir: str, fill_gaps: bool = False
) -> DataFrame:
    """Forecast national daily complaints 30 days ahead, with trend changepoints and a simulated 80% interval."""
    return changepoint_forecast(
        complaint_series(
            open_star(spark, data_dir)["fact_complaint"], fill_gaps=fill_gaps
        )
    )


def state_complaint_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's daily complaints 30 days ahead. State series are sparse, so gaps are filled with 0."""
    star = open_star(spark, data_dir)
    complaints = with_center_details(star["fact_complaint"], star, "state_name").filter(
        "state_name IS NOT NULL"
    )
    return linear_forecast(
        materialize(complaint_series(complaints, ["state_name"], fill_gaps=True)),
        ["state_name"],
    )


def center_forecast_summary(
    spark: SparkSession, data_dir: str, fill_gaps: bool = False
) -> DataFrame:
    """Forecast each center's mean daily complaints over its next 30 days. Series with under 10 days are skipped."""
    star = open_star(spark, data_dir)
    summaries = forecast_summary(
        complaint_series(star["fact_complaint"], ["center_id"], fill_gaps),
        ["center_id"],
    )
    all_centers = star.centers.select("center_id").join(summaries, "center_id", "left")
    return all_centers.fillna({"history_days": 0, "skipped": True})
