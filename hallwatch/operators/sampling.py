"""Deterministic sampling by seeded key hash, independent of row order, partitioning and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.ranking import with_row_position

SEED = 42


def lottery(*key: str, seed: int = SEED, purpose: str = "") -> Column:
    """Hash the key to a deterministic, uniform value in [0, 1). Each ``purpose`` gives independent values."""
    key_sql = ", ".join(f"`{column}`" for column in key)
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}, '{purpose}', {key_sql}), 11) / {2**53}D"
    )


def oversampling_fraction(size: int, count: int) -> float:
    """Return a fraction that samples at least ``size`` of ``count`` rows, with failure probability below 1e-25."""
    return (2 * size + 64) / max(count, 1)


def sample_rows(
    df: DataFrame, key: str, size: int, count: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` of the ``count`` rows uniformly without replacement, or return all rows if there are fewer.

    High hash values are filtered out first. Otherwise every task would send ``size`` rows to the final top-k task.
    """
    hashed_df = df.withColumn("_lot", lottery(key, seed=seed, purpose="sample"))
    return (
        hashed_df.filter(F.col("_lot") < oversampling_fraction(size, count))
        .orderBy("_lot", key)
        .limit(size)
        .drop("_lot")
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin in random order within each class."""
    shuffled_df = with_row_position(
        df, [lottery(key, seed=seed, purpose="fold"), key], by=[label_col]
    )
    return shuffled_df.withColumn("fold", F.expr(f"int(position % {num_folds})")).drop(
        "position", "group_size"
    )


def split_by_class(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified train/test ``split`` column.

    Exactly ``test_fraction`` of each class, rounded half up, is ``test`` and the rest is ``train``. Rows with a null
    label are ``unlabelled``.
    """
    shuffled_df = with_row_position(
        df, [lottery(key, seed=seed, purpose="split"), key], by=[label_col]
    )
    is_test = f"position < round(group_size * {test_fraction})"
    split = F.expr(
        f"CASE WHEN `{label_col}` IS NULL THEN 'unlabelled' WHEN {is_test} THEN 'test' ELSE 'train' END"
    )
    return shuffled_df.withColumn("split", split).drop("position", "group_size")
