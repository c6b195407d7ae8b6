"""Center rankings and performance summaries in plain SQL."""

from hallwatch.functions.numbers_sql import round_one_decimal
from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.facts_sql import CURRENT_COMPLAINTS
from hallwatch.plans.sittings_sql import PRESENT_SCORES, SITTINGS

CENTERS_WITH_EVENT_COUNTS = f"""
    SELECT *,
           (SELECT count(*) FROM ({CURRENT_COMPLAINTS}) WHERE exam_center_id = center_id) AS complaint_count,
           (
               SELECT count(DISTINCT center_event_id) FROM center_event
               WHERE exam_center_id = center_id AND event_kind = 'incident'
           ) AS incident_count
    FROM ({CENTER_DIMENSION})
"""

CENTER_MEANS = f"""
    SELECT center_id, center_name, state_name, is_anomalous, sum(total_score * 100) / (100 * count(*)) AS mean
    FROM ({PRESENT_SCORES}) GROUP BY ALL
"""

TOP_CENTERS_BY_SCORE = f"""
    SELECT center_id, center_name, state_name, {round_one_decimal("mean")} AS avg_score,
           rank() OVER (ORDER BY mean DESC) AS national_rank,
           rank() OVER (PARTITION BY state_name ORDER BY mean DESC) AS state_rank,
           percent_rank() OVER (ORDER BY mean DESC) AS national_percentile
    FROM ({CENTER_MEANS}) ORDER BY national_rank, center_id LIMIT 20
"""

TOP_CENTERS_BY_COMPLAINTS = f"""
    SELECT center_id, center_name, complaint_count,
           percent_rank() OVER (ORDER BY complaint_count) AS complaint_percentile
    FROM ({CENTERS_WITH_EVENT_COUNTS}) ORDER BY complaint_count DESC, center_id LIMIT 20
"""

PERFORMANCE_SUMMARY = f"""
    SELECT center_id, center.center_name, center.state_name, center.district_name,
           count(allocation_id) AS candidates_allocated, count(*) FILTER (present) AS candidates_present,
           {round_one_decimal("100 * avg(CAST(present AS INTEGER))")} AS attendance_rate_pct,
           {round_one_decimal("avg(total_score)")} AS avg_total_score,
           {round_one_decimal("stddev_samp(total_score)")} AS score_stddev,
           complaint_count, incident_count, center.is_anomalous
    FROM ({CENTERS_WITH_EVENT_COUNTS}) AS center LEFT JOIN ({SITTINGS}) USING (center_id)
    GROUP BY ALL
"""
