"""Score, attendance and complaint distributions in plain SQL."""

from hallwatch.functions.numbers_sql import round_one_decimal
from hallwatch.plans.facts_sql import CURRENT_COMPLAINTS
from hallwatch.plans.sittings_sql import PRESENT_SCORES, SITTINGS


def _histogram_sql(query: str, bins: int) -> str:
    """Build histogram SQL over a query's ``class, value`` rows. Uses integer hundredths so that bin edges are exact."""
    return f"""
        WITH hundredths AS (SELECT class, CAST(round(value * 100) AS BIGINT) AS value FROM ({query})),
        ranges AS (
            SELECT class, count(*) AS total, CASE WHEN min(value) = max(value) THEN 50 ELSE 0 END AS margin,
                   min(value) - margin AS low, max(value) + margin - low AS span
            FROM hundredths GROUP BY class
        ),
        filled AS (
            SELECT class, least((value - low) * {bins} // span + 1, {bins}) AS bin, count(*) AS hits
            FROM hundredths JOIN ranges USING (class) GROUP BY ALL
        )
        SELECT class, CAST(bin AS INTEGER) AS bin, (low + span * (bin - 1) / {bins}) / 100 AS bin_low,
               (low + span * bin / {bins}) / 100 AS bin_high, coalesce(hits, 0) AS n,
               n / total / (span / 100 / {bins}) AS density
        FROM (SELECT *, unnest(generate_series(1, {bins})) AS bin FROM ranges) LEFT JOIN filled USING (class, bin)
    """


SCORE_SUMMARY = f"""
    SELECT count(*) AS n, avg(total_score) AS score_mean, median(CAST(total_score AS DOUBLE)) AS score_median,
           stddev_samp(total_score) AS score_stddev
    FROM ({PRESENT_SCORES})
"""

STATE_SUMMARY = f"""
    SELECT state_name, avg(total_score) AS score_mean, stddev_samp(total_score) AS score_stddev, count(total_score) AS n
    FROM ({SITTINGS}) WHERE present AND state_name IS NOT NULL GROUP BY state_name
"""

_ALL_SCORES = f"SELECT 0 AS class, total_score AS value FROM ({PRESENT_SCORES})"
_LABELLED_SCORES = f"SELECT is_anomalous AS class, total_score AS value FROM ({PRESENT_SCORES}) WHERE class IS NOT NULL"
_ATTENDANCE_PERCENTS = f"""
    SELECT 0 AS class, {round_one_decimal("100 * avg(CAST(present AS INTEGER))")} AS value
    FROM ({SITTINGS}) GROUP BY center_id
"""

SCORE_HISTOGRAM = (
    f"SELECT bin, bin_low, bin_high, n FROM ({_histogram_sql(_ALL_SCORES, 40)})"
)

SCORE_DENSITIES = f"SELECT class AS is_anomalous, * EXCLUDE (class) FROM ({_histogram_sql(_LABELLED_SCORES, 30)})"

ATTENDANCE_HISTOGRAM = f"SELECT bin, bin_low, bin_high, n AS centers FROM ({_histogram_sql(_ATTENDANCE_PERCENTS, 25)})"

DAILY_COMPLAINTS = f"""
    SELECT complaint_date, count(*) AS complaints
    FROM ({CURRENT_COMPLAINTS}) WHERE complaint_date IS NOT NULL GROUP BY complaint_date
"""

SCORE_CUTOFFS = f"""
    SELECT state_name, exam_session_id, "percent", n, min(total_score) AS total_score
    FROM (
        SELECT *, unnest([1, 25, 50, 75, 95, 99]) AS "percent"
        FROM (
            SELECT state_name, exam_session_id, total_score,
                   count(*) OVER (PARTITION BY state_name, exam_session_id) AS n,
                   count(*) OVER (PARTITION BY state_name, exam_session_id ORDER BY total_score) AS at_or_below
            FROM ({PRESENT_SCORES}) WHERE state_name IS NOT NULL
        )
    )
    WHERE 100 * at_or_below >= "percent" * n GROUP BY ALL
"""
