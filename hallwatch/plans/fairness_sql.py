"""The risk index fairness check in plain SQL, using explicit 0/1 indicator variables."""

from hallwatch.plans.risk_sql import RISK_SCORES

RISK_INDEX_GROUP_CORRELATIONS = f"WITH scores AS MATERIALIZED ({RISK_SCORES})" + " UNION ALL ".join(
    f"""
    SELECT '{attribute}' AS attribute, group_value, count(*) FILTER (inside) AS centers,
           avg(composite) FILTER (inside) AS mean_score,
           CASE WHEN count(DISTINCT composite) > 1 AND count(DISTINCT inside) > 1
                THEN corr(composite, CAST(inside AS INTEGER)) END AS correlation,
           coalesce(abs(correlation) > 0.3, false) AS flagged
    FROM (
        SELECT *, coalesce({attribute} = group_value, false) AS inside
        FROM (
            SELECT {attribute}, composite_integrity_risk_score AS composite,
                   unnest((SELECT list(DISTINCT {attribute}) FROM scores)) AS group_value
            FROM scores
        )
    )
    WHERE group_value IS NOT NULL GROUP BY group_value
    """ for attribute in ("state_name", "building_type")
)
