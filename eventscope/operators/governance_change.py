"""How governance measures of a firm change after a deal.

Facts are summed up per firm-period before they meet the periods around deals,
so no join sees more than one row per firm-period on the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.distributions import T_TWO_SIDED_P_SQL
from eventscope.operators import governance as gov
from eventscope.operators.describe import ttest_two_sample

# Text of an unqualified audit opinion.
CLEAN_OPINION = "标准无保留意见"
MEASURES = ("top3_pay", "clean_opinion", "related_total")
# Years after the report date that are compared with the year before it.
OFFSETS = (0, 1, 2, 3)


def deal_periods(sample: DataFrame, events: DataFrame) -> DataFrame:
    """``(event_id, pe_yes, t, stock_code, report_date)`` from the year before
    each sample event to three years after; events without a date are left out.
    """
    dated = sample.select("event_id", "pe_yes").join(events.select(
        "event_id", "stock_code", F.col("report_date").alias("day")).filter(
        "day IS NOT NULL"), "event_id")
    return dated.withColumn("t", F.explode(F.array(*map(
        F.lit, (-1, *OFFSETS))))).select(
        "event_id", "pe_yes", "t", "stock_code",
        F.add_months("day", F.col("t") * 12).alias("report_date"))


def firm_period_measures(periods: DataFrame, pay: DataFrame, audits: DataFrame,
                         related: DataFrame) -> DataFrame:
    """The three measures of each distinct firm-period in ``periods``.

    Mean pay of the first three executives and whether the first audit opinion
    is clean are null where unknown; without related-party dealings their total
    is 0.
    """
    firms = periods.select(*gov.KEYS).distinct()
    top = gov.head_mean(gov.keyed(pay.select(
        "row_ord", "stock_code", "report_date", "pay")).join(
        firms, gov.KEYS, "left_semi"), gov.KEYS, "pay", "row_ord")
    opinions = gov.first_audit_opinion(audits)
    totals = gov.group_sum(gov.keyed(related.select(
        "stock_code", "report_date", "amount")), gov.KEYS, "amount")
    return firms.join(top, gov.KEYS, "left").join(
        opinions, gov.KEYS, "left").join(totals, gov.KEYS, "left").select(
        *gov.KEYS, F.col("head_pay").alias("top3_pay"),
        (F.col("opinion") == CLEAN_OPINION).cast("double")
        .alias("clean_opinion"),
        F.coalesce("amount", F.lit(0.0)).alias("related_total"))


def compare_changes(periods: DataFrame, measures: DataFrame) -> DataFrame:
    """Changes since the year before the deal, PE-backed events against others.

    One row per measure and offset, with a pooled-variance t-test.
    """
    names = {f"{m}:{t}": (m, t) for m in MEASURES for t in OFFSETS}

    def at(measure, t):
        return F.max(F.when(F.col("t") == t, F.col(measure)))

    changes = periods.join(measures, gov.KEYS).groupBy(
        "event_id", "pe_yes").agg(*[
            (at(m, t) - at(m, -1)).alias(name)
            for name, (m, t) in names.items()])
    part = F.split("variable", ":")
    return ttest_two_sample(changes, list(names)).select(
        part[0].alias("measure"), part[1].cast("int").alias("t"),
        "n1", "mean1", "n0", "mean0", F.col("t").alias("statistic"), "p_value")


GOVERNANCE_CHANGE_SQL = f"""
WITH pay AS ({gov.HEAD_MEAN_PAY_SQL}),
opinions AS ({gov.FIRST_AUDIT_OPINION_SQL}),
totals AS (SELECT {gov.pad_code_sql('stock_code')} AS stock_code,
                  {gov.parse_date_sql('report_date')} AS report_date,
                  sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount
           FROM related_party GROUP BY ALL),
periods AS (
    SELECT event_id, pe_yes, unnest([-1, 0, 1, 2, 3]) AS t, stock_code,
           report_date AS day
    FROM study_sample JOIN deal_events USING (event_id)
    WHERE report_date IS NOT NULL),
dated AS (SELECT * EXCLUDE (day), (day + to_years(t::INTEGER))::DATE
                 AS report_date FROM periods),
measured AS (
    SELECT event_id, pe_yes, t, unnest([
        {{'measure': 'top3_pay', 'value': top3_pay}},
        {{'measure': 'clean_opinion',
          'value': (opinion = '{CLEAN_OPINION}')::INT::DOUBLE}},
        {{'measure': 'related_total', 'value': coalesce(amount, 0)}}],
        recursive := true)
    FROM dated LEFT JOIN pay USING (stock_code, report_date)
    LEFT JOIN opinions USING (stock_code, report_date)
    LEFT JOIN totals USING (stock_code, report_date)),
changes AS (SELECT a.measure, a.t, a.pe_yes, a.value - b.value AS change
            FROM measured a JOIN measured b USING (event_id, measure)
            WHERE a.t >= 0 AND b.t = -1),
s AS (SELECT measure, t, count(change) FILTER (WHERE pe_yes = 1) AS n1,
             avg(change) FILTER (WHERE pe_yes = 1) AS mean1,
             var_samp(change) FILTER (WHERE pe_yes = 1) AS var1,
             count(change) FILTER (WHERE pe_yes = 0) AS n0,
             avg(change) FILTER (WHERE pe_yes = 0) AS mean0,
             var_samp(change) FILTER (WHERE pe_yes = 0) AS var0
      FROM changes GROUP BY measure, t),
tests AS (SELECT *, ((n1 - 1) * var1 + (n0 - 1) * var0)
                    / nullif(n1 + n0 - 2, 0) AS s2 FROM s),
result AS (SELECT *, CASE WHEN n1 >= 2 AND n0 >= 2 AND s2 > 0 THEN
             (mean1 - mean0) / sqrt(s2 * (1 / n1 + 1 / n0)) END AS statistic
           FROM tests)
SELECT measure, t, n1, mean1, n0, mean0, statistic,
       {T_TWO_SIDED_P_SQL.format(t='statistic', dof='n1 + n0 - 2')} AS p_value
FROM result
"""
