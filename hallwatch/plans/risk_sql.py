"""The risk index in plain SQL."""

from hallwatch.functions.numbers_sql import round_one_decimal
from hallwatch.plans.centers_sql import CENTERS_WITH_EVENT_COUNTS
from hallwatch.plans.dimensions_sql import CENTER_DIMENSION
from hallwatch.plans.facts_sql import AUDIT_FINDINGS
from hallwatch.plans.sittings_sql import SITTINGS

SCORE_ANOMALY_INDEX = f"""
    SELECT center_id, v AS avg_rt_variance, c AS avg_changed_correct_rate,
           50 * (1 - (v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0))
           + 50 * (c - min(c) OVER ()) / nullif(max(c) OVER () - min(c) OVER (), 0) AS score_anomaly_index
    FROM (
        SELECT center_id, avg(response_time_variance) AS v, avg(changed_answer_correct_rate) AS c
        FROM ({SITTINGS}) WHERE present GROUP BY center_id
    )
"""

COMPLAINT_INDEX = f"""
    SELECT center_id, complaint_count, 100 * percent_rank() OVER (ORDER BY complaint_count) AS complaint_index
    FROM ({CENTERS_WITH_EVENT_COUNTS})
"""

ATTENDANCE_INDEX = f"""
    SELECT center_id, count(*) AS sittings, avg(CAST(present AS INTEGER)) AS attendance_rate,
           100 * (1 - abs(attendance_rate - 0.955) / 0.955) AS attendance_index
    FROM ({SITTINGS}) GROUP BY center_id
"""

INFRASTRUCTURE_INDEXES = """
    SELECT exam_center_id AS center_id, 100 - CAST(internet_reliability_score AS DOUBLE) AS capacity_index,
           100 * (1 - equipment / nullif(max(equipment) OVER (), 0)) AS infra_risk_index
    FROM (
        SELECT *, CAST(cctv_camera_count AS DOUBLE) + biometric_device_count + perimeter_security_rating AS equipment
        FROM exam_center
    )
"""

HISTORICAL_RISK_INDEX = f"""
    SELECT center_id, count(*) AS finding_count,
           100 * percent_rank() OVER (ORDER BY count(*) DESC) AS historical_risk_index
    FROM ({AUDIT_FINDINGS}) WHERE center_id IN (SELECT exam_center_id FROM exam_center) GROUP BY center_id
"""

_UNROUNDED_COMPONENTS = f"""
    SELECT center_id, center_name, state_name, building_type, is_anomalous,
           coalesce(score_anomaly_index, 0) AS anomaly, complaint_index AS complaints,
           coalesce(attendance_index, 0) AS attendance, coalesce(100 - attendance_index, 0) AS unusual_attendance,
           coalesce(capacity_index, 0) AS capacity, coalesce(infra_risk_index, 0) AS equipment,
           coalesce(historical_risk_index, 0) AS history, coalesce(ascending, 0) AS many_findings,
           0.30 * anomaly + 0.25 * complaints + 0.10 * capacity + 0.10 * equipment AS undisputed
    FROM ({CENTER_DIMENSION})
    LEFT JOIN ({SCORE_ANOMALY_INDEX}) USING (center_id)
    LEFT JOIN ({COMPLAINT_INDEX}) USING (center_id)
    LEFT JOIN ({ATTENDANCE_INDEX}) USING (center_id)
    LEFT JOIN ({INFRASTRUCTURE_INDEXES}) USING (center_id)
    LEFT JOIN (
        SELECT *, 100 * percent_rank() OVER (ORDER BY finding_count) AS ascending FROM ({HISTORICAL_RISK_INDEX})
    ) USING (center_id)
"""

RISK_SCORES = f"""
    SELECT center_id, center_name, state_name, building_type, is_anomalous,
           {round_one_decimal("anomaly")} AS score_anomaly_index, {round_one_decimal("complaints")} AS complaint_index,
           {round_one_decimal("attendance")} AS attendance_index, {round_one_decimal("capacity")} AS capacity_index,
           {round_one_decimal("equipment")} AS infra_risk_index, {round_one_decimal("history")} AS historical_risk_index,
           {round_one_decimal("undisputed + 0.15 * attendance + 0.10 * history")} AS composite_integrity_risk_score
    FROM ({_UNROUNDED_COMPONENTS})
"""

UNROUNDED_COMPOSITES = f"""
    SELECT center_id, undisputed + 0.15 * attendance + 0.10 * history AS composite FROM ({_UNROUNDED_COMPONENTS})
"""

RISKIEST_CENTERS = f"""
    SELECT * EXCLUDE (building_type) FROM ({RISK_SCORES})
    ORDER BY composite_integrity_risk_score DESC, center_id LIMIT 20
"""

WATCH_LIST = f"""
    SELECT center_id, center_name, state_name, is_anomalous,
           {round_one_decimal("anomaly")} AS score_anomaly_index, {round_one_decimal("complaints")} AS complaint_index,
           {round_one_decimal("0.55 * anomaly + 0.45 * complaints")} AS quick_risk_score
    FROM ({_UNROUNDED_COMPONENTS}) WHERE round(anomaly, 10) > 60 OR round(complaints, 10) > 80
"""

POLICY_COMPARISON = f"""
    SELECT *, rank() OVER (ORDER BY default_score DESC) AS default_rank,
           rank() OVER (ORDER BY corrected_score DESC) AS corrected_rank, default_rank - corrected_rank AS rank_gain
    FROM (
        SELECT center_id, {round_one_decimal("undisputed + 0.15 * attendance + 0.10 * history")} AS default_score,
               {round_one_decimal("undisputed + 0.15 * unusual_attendance + 0.10 * many_findings")} AS corrected_score
        FROM ({_UNROUNDED_COMPONENTS})
    )
"""
