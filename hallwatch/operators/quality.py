"""Data quality checks. Each returns one row per rule with its ``violations`` count, even when that is 0."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.operators.joins import create_single_row_df, union_all


def _evaluate_rules(df: DataFrame, rules: Iterable[Mapping[str, str]]) -> DataFrame:
    """Evaluate all rules in one pass. Each rule maps output column names to SQL expressions."""
    struct_fields = (
        ", ".join(f"{expr} AS {name}" for name, expr in rule.items()) for rule in rules
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs_sql}) AS rules").selectExpr("inline(rules)")


def check_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and empty strings. If a column is missing from the schema, every row is a violation."""
    value_exprs = {
        name: f"nullif(`{name}`, '')" if dtype == "string" else f"`{name}`"
        for name, dtype in df.dtypes
    }
    rules = (
        {
            "column_name": f"'{column}'",
            "row_count": "count(*)",
            "violations": f"count_if({value_exprs.get(column, 'NULL')} IS NULL)",
        }
        for column in columns
    )
    return _evaluate_rules(df, rules)


def check_values(
    df: DataFrame,
    max_lengths: Mapping[str, int],
    ranges: Mapping[str, tuple[int, int | None]],
) -> DataFrame:
    """Count strings over their maximum length, in code points, and numbers outside their inclusive range."""
    constraints = [
        (column, "max_length", f"length(`{column}`) <= {limit}")
        for column, limit in max_lengths.items()
    ]
    for column, (low, high) in ranges.items():
        bounds = f">= {low}" if high is None else f"BETWEEN {low} AND {high}"
        constraints.append((column, "range", f"`{column}` {bounds}"))
    rules = (
        {
            "column_name": f"'{column}'",
            "check_name": f"'{check}'",
            "checked": f"count(`{column}`)",
            "violations": f"count_if(NOT ({condition}))",
        }
        for column, check, condition in constraints
    )
    return _evaluate_rules(df, rules)


def _sum_per_rule(
    counts_df: DataFrame, labels: Mapping[str, Sequence[str]], **measures: str
) -> DataFrame:
    """Sum the SQL expressions in ``measures`` per ``rule`` index, returning zeros for rules with no rows."""
    num_rules = len(next(iter(labels.values())))
    rules_df = create_single_row_df(counts_df.sparkSession).selectExpr(
        f"explode(sequence(0, {num_rules - 1})) AS rule"
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({measure}), 0L) AS {name}")
        for name, measure in measures.items()
    ]
    label_exprs = [
        f"array({', '.join(map(repr, values))})[rule] AS {name}"
        for name, values in labels.items()
    ]
    return (
        union_all([counts_df, rules_df])
        .groupBy("rule")
        .agg(*sum_exprs)
        .selectExpr(*label_exprs, *measures)
    )


def check_unique(
    tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Count duplicates beyond the first occurrence for each (table, key) pair. Nulls compare as equal."""
    key_counts_df = union_all(
        tables[table].groupBy(*key).count().selectExpr(f"{rule} AS rule", "count")
        for rule, (table, key) in enumerate(keys)
    )
    labels = {
        "table_name": [table for table, _ in keys],
        "key_columns": [",".join(key) for _, key in keys],
    }
    return _sum_per_rule(
        key_counts_df,
        labels,
        row_count="count",
        violations="count - 1",
        repeated_keys="int(count > 1)",
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """For each (table, column, parent table), count the non-null values missing from the parent's first column.

    ``violations`` counts distinct values and ``orphan_rows`` counts the rows containing them. Each parent's keys and
    all foreign keys referencing them are counted in one aggregation, avoiding a join that a hot key could skew.
    """
    children, columns, parents = zip(*foreign_keys)

    def count_orphans(parent: str) -> DataFrame:
        rules = [rule for rule, name in enumerate(parents) if name == parent]
        parent_df = tables[parent].selectExpr(
            "-1 AS rule", f"`{tables[parent].columns[0]}` AS value"
        )
        child_dfs = [
            tables[children[rule]].selectExpr(
                f"{rule} AS rule", f"`{columns[rule]}` AS value"
            )
            for rule in rules
        ]
        counts_sql = ", ".join(f"{rule}, count_if(rule = {rule})" for rule in rules)
        return (
            union_all([parent_df, *child_dfs])
            .groupBy("value")
            .agg(
                F.expr("min(rule) < 0 AS is_key"),
                F.expr(f"map({counts_sql}) AS counts"),
            )
            .filter("value IS NOT NULL AND NOT is_key")
            .selectExpr("explode(counts) AS (rule, count)")
        )

    labels = {"table_name": children, "column_name": columns, "parent_table": parents}
    orphan_counts_df = union_all(map(count_orphans, dict.fromkeys(parents)))
    return _sum_per_rule(
        orphan_counts_df, labels, violations="int(count > 0)", orphan_rows="count"
    )
