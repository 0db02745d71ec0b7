"""Ownership jobs over a folder of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.operators import ownership as own
from eventscope.operators import registry as reg
from eventscope.sources import workbooks as wb
from eventscope.sources.sinks import save_table, write_tables
from eventscope.sources.tables import read_table

# The sheet of an investor workbook that lists the investors, the row with its
# headers, the note that may end it, and its columns.
INVESTOR_SHEET = "股东"
INVESTOR_HEADER_ROW = 4
INVESTOR_FOOTER = "数据来源：示例数据库"
INVESTOR_COLUMNS = {"股东": "holder string", "类型": "investor_type string",
                    "性质": "nature string", "成立日期": "founded date",
                    "注册资本": "capital double"}


def _registry(spark, base):
    return read_table(spark, base, "investor_registry",
                      ["row_ord", "holder", "investor_type", "nature"])


def pe_registry(spark: SparkSession, base: str) -> DataFrame:
    return own.pe_registry(_registry(spark, base))


def matched_holder_slots(spark: SparkSession, base: str) -> DataFrame:
    return own.matched_holder_slots(read_table(spark, base, "top_holders"),
                                    _registry(spark, base))


def ownership_metrics(spark: SparkSession, base: str) -> DataFrame:
    return own.ownership_metrics(read_table(spark, base, "top_holders"),
                                 _registry(spark, base))


def top_holder_totals(spark: SparkSession, base: str) -> DataFrame:
    return own.top_holder_totals(read_table(spark, base, "top_holders"))


def ownership_panel(spark: SparkSession, base: str) -> DataFrame:
    """Per-event PE panel at offsets 0..3, written as a table."""
    panel = own.ownership_panel(
        read_table(spark, base, "deal_events", ["event_id"]),
        read_table(spark, base, "top_holders"), _registry(spark, base))
    return save_table(spark, panel, "ownership_panel")


def build_investor_registry(spark: SparkSession, base: str) -> DataFrame:
    """Stacked registry tagged by each list's file name, written as a table.

    Every list's rows carry their source file name, so one scan reads all
    lists at once.
    """
    lists = read_table(spark, base, "investor_registry",
                       ["row_ord", "holder", "investor_type", "nature",
                        "source_file"])
    return save_table(spark, reg.build_registry(lists), "investor_registry")


def scan_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the investor workbooks, and the files that can't be read."""
    return wb.scan_workbooks(
        read_table(spark, base, "investor_workbooks"), INVESTOR_COLUMNS,
        INVESTOR_SHEET, INVESTOR_HEADER_ROW, INVESTOR_FOOTER)


def import_investor_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """The typed investor registry of the workbooks tagged by their names.

    Publishes it as ``investor_workbook_registry``, and the files that can't be
    read with their reasons as ``unreadable_workbooks``.
    """
    rows = save_table(spark, reg.tag_by_filename(scan_workbooks(spark, base)),
                      "investor_workbook_rows")
    return write_tables(spark, {
        "unreadable_workbooks": rows.filter("problem IS NOT NULL").select(
            "source_file", "problem"),
        "investor_workbook_registry": rows.filter("problem IS NULL").drop(
            "problem")})["investor_workbook_registry"]
