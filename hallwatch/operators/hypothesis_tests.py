"""Statistical tests of association. Each runs as a distributed aggregation and computes a p-value on the result."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.moments import Moments
from hallwatch.functions.statistics import chi_square_tail, correlation, f_tail
from hallwatch.operators.joins import create_single_row_df, union_all, with_totals
from hallwatch.runtime import materialize

ALPHA = 0.05
_LEVELS_PER_BUCKET = 1000


def cross_tabulate(rows: DataFrame, row: str, column: str) -> DataFrame:
    """Materialize a sparse contingency table with the ``observed`` count of each pair of non-null levels."""
    return materialize(
        rows.dropna(subset=[row, column])
        .groupBy(row, column)
        .agg(F.count("*").alias("observed"))
    )


def _marginal_totals(crosstab: DataFrame, group_col: str, output_col: str) -> DataFrame:
    return crosstab.groupBy(group_col).agg(F.sum("observed").alias(output_col))


def complete_contingency_table(crosstab: DataFrame, row: str, column: str) -> DataFrame:
    """Add zero-count cells and the ``expected`` counts under independence to a contingency table.

    The result has one row per pair of levels. The levels of ``row`` are hashed into buckets of about
    ``_LEVELS_PER_BUCKET``, then every bucket is joined to each level of ``column`` and exploded.
    """
    row_totals = _marginal_totals(crosstab, row, "row_total")
    num_buckets = row_totals.count() // _LEVELS_PER_BUCKET + 1
    buckets = row_totals.groupBy(
        F.pmod(F.hash(row), F.lit(num_buckets)).alias("bundle")
    ).agg(F.collect_list(F.struct(row, "row_total")).alias("levels"))
    level_pairs = (
        _marginal_totals(crosstab, column, "column_total")
        .withColumn("bundle", F.expr(f"explode(sequence(0, {num_buckets - 1}))"))
        .join(buckets, "bundle")
        .select(column, "column_total", F.inline("levels"))
    )
    grand_total = crosstab.agg(F.sum("observed")).scalar()
    return level_pairs.join(crosstab, [row, column], "left").select(
        row,
        column,
        F.coalesce("observed", F.lit(0)).alias("observed"),
        (F.col("row_total").cast("double") * F.col("column_total") / grand_total).alias(
            "expected"
        ),
    )


def _with_significance(result: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    is_significant = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    return result.withColumn("p_value", p_value).withColumn(
        "significant", is_significant
    )


def chi_square_test(
    crosstab: DataFrame, row: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Test a contingency table for independence, returning one row of ``n, statistic, dof, p_value, significant``.

    Empty cells are never materialized. Each contributes its expected count to the statistic, so together they add
    the grand total minus the expected counts of the non-empty cells. With one degree of freedom, all four cells have
    the same absolute deviation, which Yates' correction reduces by 0.5.
    """
    with_marginals = (
        with_totals(crosstab, n=F.sum("observed"))
        .join(_marginal_totals(crosstab, row, "row_total"), row)
        .join(_marginal_totals(crosstab, column, "column_total"), column)
        .withColumn(
            "product", F.col("row_total").cast("decimal(18,0)") * F.col("column_total")
        )
        .withColumn("expected", F.col("product").cast("double") / F.col("n"))
    )
    totals = with_marginals.selectExpr(
        "coalesce(max(n), 0L) AS n",
        "sum(pow(observed - expected, 2) / expected)"
        " + double(CAST(max(n) AS decimal(18,0)) * max(n) - sum(product)) / max(n) AS plain",
        "max(abs(observed - expected)) AS deviation",
        # Proportions within each level sum to 1, so their total is the number of distinct levels.
        "bigint(round(sum(observed / row_total))) AS row_levels",
        "bigint(round(sum(observed / column_total))) AS column_levels",
    ).withColumn("dof", F.expr("coalesce((row_levels - 1) * (column_levels - 1), 0L)"))
    yates_sql = "if(deviation > 0.5, plain * pow((deviation - 0.5) / deviation, 2), 0D)"
    statistic = F.expr(
        f"CASE WHEN dof = 1 THEN {yates_sql} WHEN dof > 1 THEN plain END"
    )
    result = totals.select("n", statistic.alias("statistic"), "dof")
    return _with_significance(
        result, chi_square_tail(F.col("statistic"), F.col("dof")), alpha
    )


def one_way_anova(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    weight: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether group means differ, returning ``n, groups, f_statistic, p_value, significant``.

    Rows with a null group are excluded. The test is undefined with fewer than two groups or no within-group variance.
    """
    moments = Moments(value_col, weight)
    group_stats = (
        rows.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            moments.count.alias("size"),
            moments.mean.alias("mean"),
            moments.squared_deviations.alias("within"),
        )
        .filter("size > 0")
    )
    # The unpartitioned window processes only one row per group.
    totals = group_stats.withColumn(
        "grand_mean", F.expr("sum(size * mean) OVER () / sum(size) OVER ()")
    ).selectExpr(
        "coalesce(sum(size), 0L) AS n",
        "int(count(*)) AS groups",
        "sum(size * pow(mean - grand_mean, 2)) AS `between`",
        "sum(`within`) AS `within`",
    )
    statistic = F.expr(
        "if(groups > 1 AND `within` > 0, (`between` / (groups - 1)) / (`within` / (n - groups)), NULL)"
    )
    result = totals.select("n", "groups", statistic.alias("f_statistic"))
    return _with_significance(
        result,
        f_tail(F.col("f_statistic"), F.expr("groups - 1"), F.expr("n - groups")),
        alpha,
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered column pair in one pass, using the ``n`` rows where both are non-null."""
    pairs_sql = ", ".join(
        f"named_struct('a', '{a}', 'b', '{b}', 'x', double(`{a}`), 'y', double(`{b}`))"
        for a, b in combinations_with_replacement(columns, 2)
    )
    # Append an all-null row so every pair appears even when the input is empty. The aggregates ignore it.
    return (
        union_all([rows.select(*columns), create_single_row_df(rows.sparkSession)])
        .selectExpr(f"inline(array({pairs_sql}))")
        .groupBy("a", "b")
        .agg(F.regr_count("x", "y").alias("n"), correlation("x", "y").alias("r"))
        .withColumn(
            "names", F.expr("explode(array_distinct(array(array(a, b), array(b, a))))")
        )
        .selectExpr(
            "names[0] AS variable_a",
            "names[1] AS variable_b",
            "n",
            "if(a = b, sign(r), r) AS correlation",
        )
    )
