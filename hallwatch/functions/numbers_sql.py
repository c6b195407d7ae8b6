"""Rounding in plain SQL."""


def round_one_decimal(expr: str) -> str:
    """Return SQL that rounds ``expr`` to one decimal place, half away from zero."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28, 10)), 1) AS DOUBLE)"
