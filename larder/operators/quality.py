"""Named quality rules ("expectations") over DataFrames.

A rule is a boolean column; a row passes it only when it is true, so a NULL
result counts as a failure.  ``expect_all_or_drop`` keeps the rows passing
every rule and, through ``DataFrame.observe``, publishes per-rule failure
counts for each batch or micro-batch without an extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, functions as F


def passes(rule: Column) -> Column:
    """True when the rule holds; NULL is a failure."""
    return F.coalesce(rule, F.lit(False))


def all_pass(rules: Mapping[str, Column]) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & passes(rule)
    return cond


def expect_all_or_drop(
    df: DataFrame,
    rules: Mapping[str, Column],
    observation: Observation | str | None = None,
) -> DataFrame:
    """Keep rows passing all rules; optionally observe one failure count per rule."""
    if observation is not None:
        df = df.observe(
            observation,
            *[F.count_if(~passes(rule)).alias(name) for name, rule in rules.items()],
        )
    return df.filter(all_pass(rules))


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Sorted array of the names of the rules a row fails (empty when it passes all)."""
    names = [F.when(~passes(rule), F.lit(name)) for name, rule in sorted(rules.items())]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rule_failure_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with the number of rows failing it, in one aggregation pass."""
    return rule_counts(df, rules).drop("checked")


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: (rule, checked, failed), where every row of ``df`` is checked by every rule."""
    counts = df.agg(F.count(F.lit(1)).alias("_checked"), *[F.count_if(~passes(rule)).alias(name) for name, rule in rules.items()])
    stack = ", ".join(f"'{name}', _checked, `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, checked, failed)")
