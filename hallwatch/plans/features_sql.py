"""The center features in plain SQL."""

from hallwatch.plans.centers_sql import CENTERS_WITH_EVENT_COUNTS
from hallwatch.plans.features import FEATURES
from hallwatch.plans.sittings_sql import SITTINGS

_IMPUTED_FEATURES_SQL = ", ".join(
    f"CAST(coalesce({feature}, 0) AS DOUBLE) AS {feature}" for feature in FEATURES
)

CENTER_FEATURES = f"""
    SELECT center_id, n_present, {_IMPUTED_FEATURES_SQL}, is_anomalous
    FROM (
        SELECT center_id, count(*) AS n_present, avg(total_score) AS avg_score, stddev_samp(total_score) AS score_std,
               avg(response_time_variance) AS avg_response_time_variance,
               avg(changed_answer_correct_rate) AS avg_changed_answer_rate
        FROM ({SITTINGS}) WHERE present GROUP BY center_id
    )
    JOIN ({CENTERS_WITH_EVENT_COUNTS}) USING (center_id)
"""

_SCALED_FEATURES_SQL = ", ".join(f"""
    CASE WHEN min({feature}) OVER () < max({feature}) OVER ()
         THEN ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER () ELSE 0 END AS {feature}
    """ for feature in FEATURES)

STANDARDIZED_FEATURES = (
    f"SELECT center_id, {_SCALED_FEATURES_SQL} FROM ({CENTER_FEATURES})"
)
