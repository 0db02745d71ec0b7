"""Governance jobs over a folder of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.operators import governance as gov
from eventscope.sources.sinks import rewrite_table
from eventscope.sources.tables import read_table


def normalize_firm_keys(spark: SparkSession, base: str) -> DataFrame:
    return gov.normalize_firm_keys(read_table(
        spark, base, "exec_pay", ["row_ord", "stock_code", "report_date"]))


def head_mean_pay(spark: SparkSession, base: str) -> DataFrame:
    return gov.head_mean_pay(read_table(
        spark, base, "exec_pay", ["row_ord", "stock_code", "report_date", "pay"]))


def first_audit_opinion(spark: SparkSession, base: str) -> DataFrame:
    return gov.first_audit_opinion(read_table(spark, base, "audit_opinions"))


def pay_by_firm_year(spark: SparkSession, base: str) -> DataFrame:
    return gov.pay_by_firm_year(read_table(
        spark, base, "exec_pay", ["stock_code", "report_date", "pay"]))


def governance_panel(spark: SparkSession, base: str) -> DataFrame:
    """Enriched governance table, written as the new version of the table."""
    panel = gov.governance_panel(
        read_table(spark, base, "governance_base"),
        read_table(spark, base, "exec_pay",
                   ["row_ord", "stock_code", "report_date", "pay"]),
        read_table(spark, base, "audit_opinions"))
    return rewrite_table(spark, panel, "governance_base")


def recode_deficiency(spark: SparkSession, base: str) -> DataFrame:
    return gov.recode_deficiency(read_table(spark, base, "governance_base"))


def approx_describe_pay(spark: SparkSession, base: str) -> DataFrame:
    return gov.approx_describe_pay(read_table(
        spark, base, "exec_pay", ["report_date", "pay"]))


def trim_footer(spark: SparkSession, base: str) -> DataFrame:
    """The executive-pay sheet without a trailing attribution footer."""
    return gov.trim_footer(read_table(spark, base, "exec_pay"), "exec_name")


def related_party_total(spark: SparkSession, base: str) -> DataFrame:
    """Governance rows with their firm-period's related-party total."""
    return gov.related_party_total(
        read_table(spark, base, "governance_base"),
        read_table(spark, base, "related_party"))
