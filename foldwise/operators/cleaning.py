"""Named validation rules for filtering valid rows and auditing rejected ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A SQL predicate that valid rows must satisfy; a null result counts as a failure."""

    name: str
    condition: str


def _combine_conditions(rules: Sequence[Rule]) -> str:
    return " AND ".join(f"({rule.condition})" for rule in rules)


def passes(*rules: Rule) -> Column:
    """Return a non-null boolean column indicating whether the row satisfies every rule."""
    return F.expr(f"({_combine_conditions(rules)}) IS TRUE")


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that satisfy every rule, using plain conditions for predicate pushdown."""
    return df.filter(_combine_conditions(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules that the row fails, in rule order."""
    return F.concat_ws(",", *(F.when(~passes(rule), rule.name) for rule in rules))


def filter_rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `filter_valid` drops, with all failed rules listed in `reasons`."""
    return df.filter(~passes(*rules)).withColumn("reasons", failed_rules(rules))


def audit_rules(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows before and after cleaning, those failing each rule and those failing all."""
    fails_all = " AND ".join(f"({rule.condition}) IS NOT TRUE" for rule in rules)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_before"),
        *(F.count_if(~passes(rule)).alias(f"fail_{rule.name}") for rule in rules),
        F.count_if(F.expr(fails_all)).alias("fail_all"),
        F.count_if(passes(*rules)).alias("n_after"),
    )
