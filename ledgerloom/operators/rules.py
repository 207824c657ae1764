"""Posting rules: the bank and member multipliers of each transaction type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import DEFAULT_POSTING_RULES

RULES_DDL = ("transaction_type string, label string, bank_multiplier int, member_multiplier int, "
             "needs_members boolean")


def default_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_POSTING_RULES), RULES_DDL)


def small_rules(rules: DataFrame) -> DataFrame:
    """The columns of the rules table; Spark broadcasts it by its own check of its size."""
    return rules.select("transaction_type", "label", "bank_multiplier", "member_multiplier", "needs_members")


def with_rules(df: DataFrame, rules: DataFrame, how: str = "left") -> DataFrame:
    """Attach each row's rule by its (trimmed) ``transaction_type``."""
    return df.join(small_rules(rules), "transaction_type", how)
