"""Plain SQL equivalent of the row order in the exported reports."""

from hallwatch.plans.distributions_sql import STATE_SUMMARY
from hallwatch.plans.risk_sql import WATCH_LIST

RANKED_RECORDS = f"""
    SELECT 'watch_list' AS report, row_number() OVER (ORDER BY quick_risk_score DESC, center_id) AS position,
           center_id, state_name, quick_risk_score AS score
    FROM ({WATCH_LIST})
    UNION ALL
    SELECT 'state_summary', row_number() OVER (ORDER BY score_mean DESC NULLS LAST, state_name), NULL, state_name,
           score_mean
    FROM ({STATE_SUMMARY})
"""
