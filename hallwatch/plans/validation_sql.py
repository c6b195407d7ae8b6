"""Plain SQL implementations of the extract validation checks."""

from hallwatch.plans.results_sql import LATEST_SCORES
from hallwatch.sources.schemas import EXTRACTS

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce(CAST({column} AS VARCHAR), '') = '') AS violations
    FROM {name}
    """ for name, table in EXTRACTS.items() for column in table.required)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{",".join(key)}' AS key_columns, count(*) AS row_count,
           count(*) FILTER (occurrence > 1) AS violations, count(*) FILTER (occurrence = 2) AS repeated_keys
    FROM (SELECT row_number() OVER (PARTITION BY {", ".join(key)}) AS occurrence FROM {name})
    """ for name, table in EXTRACTS.items() for key in ((table.key,), *table.other_keys)
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
           count(DISTINCT {column}) AS violations, count({column}) AS orphan_rows
    FROM {name} WHERE {column} NOT IN (SELECT {EXTRACTS[parent].key} FROM {parent})
    """ for name, table in EXTRACTS.items() for column, parent in table.parents.items())

_VALUE_RULES = [
    *(
        (name, column, "max_length", f"length({column}) > {max_length}")
        for name, table in EXTRACTS.items()
        for column, max_length in table.max_lengths.items()
    ),
    *(
        (
            name,
            column,
            "range",
            f"{column} < {low} OR {column} > {'NULL' if high is None else high}",
        )
        for name, table in EXTRACTS.items()
        for column, (low, high) in table.ranges.items()
    ),
]

INVALID_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
           count({column}) AS checked, count(*) FILTER ({violation_condition}) AS violations
    FROM {name}
    """ for name, column, check, violation_condition in _VALUE_RULES)

CONSISTENCY_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT allocation_id,
               unnest([
                   CASE WHEN score_id IS NOT NULL AND NOT present THEN 'score_without_presence' END,
                   CASE WHEN score_id IS NULL AND present THEN 'present_without_score' END,
                   CASE WHEN present AND NOT identified THEN 'present_without_match' END,
                   CASE WHEN total_score <> physics_score + chemistry_score + biology_score THEN 'total_mismatch' END,
                   CASE WHEN exit_timestamp <= entry_timestamp THEN 'exit_not_after_entry' END,
                   CASE WHEN room_id IS NOT NULL AND seat_no IS NOT NULL AND occupants > 1 THEN 'seat_shared' END
               ]) AS issue,
               candidate_id, exam_session_id
        FROM (
            SELECT *, coalesce(attendance_status = 'present', false) AS present,
                   count(*) OVER (PARTITION BY exam_session_id, room_id, seat_no) AS occupants,
                   EXISTS (
                       SELECT 1 FROM biometric_log AS attempt
                       WHERE attempt.candidate_id = sitting.candidate_id
                         AND attempt.exam_session_id = sitting.exam_session_id AND match_status = 'match'
                   ) AS identified
            FROM (SELECT DISTINCT * FROM allocation) AS sitting
        )
        LEFT JOIN ({LATEST_SCORES}) USING (candidate_id, exam_session_id)
    )
    WHERE issue IS NOT NULL
"""
