"""Bucket scores, votes and counts into labeled bands."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum score for each risk band, and minimum detector votes for each confidence tier.
RISK_BANDS = {"Critical": 70, "High": 50, "Medium": 30}
CONFIDENCE_TIERS = {"High Confidence": 2, "Medium Confidence": 1}


def _label_by_threshold(
    value: Column, thresholds: dict[str, int], default: str
) -> Column:
    return F.coalesce(
        *(F.when(value >= threshold, label) for label, threshold in thresholds.items()),
        F.lit(default)
    )


def risk_band(score: Column) -> Column:
    """Map a 0-100 risk score to its band. Null maps to ``Low``."""
    return _label_by_threshold(score, RISK_BANDS, "Low")


def confidence_tier(votes: Column) -> Column:
    """How far the anomaly detectors agree. Missing votes are ``Low Confidence``."""
    return _label_by_threshold(votes, CONFIDENCE_TIERS, "Low Confidence")


def tier(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the ``(low, high]`` bin containing ``value``, or null if no bin matches."""
    bins = zip(pairwise(edges), labels, strict=True)
    return F.coalesce(
        *(F.when((value > low) & (value <= high), label) for (low, high), label in bins)
    )
