"""What PE investors do across firms: exits, joint holdings, missed names and
the performance of their deals."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventscope.functions.columns import split_holders
from eventscope.functions.distributions import (T_TWO_SIDED_P_SQL,
                                                t_two_sided_p)
from eventscope.operators.describe import to_long
from eventscope.operators.ownership import pe_registry, unpivot_slots
from eventscope.operators.spells import pe_appearances


def _quarter(date: str):
    return F.year(date) * 4 + F.quarter(date)


def stakes(events: DataFrame, snapshots: DataFrame, registry: DataFrame
           ) -> DataFrame:
    """How long each PE investor of an event's report date stayed.

    One row per event and PE name in the firm's list at the report date:
    ``quarters`` from there to the newest list with the name, whatever gaps lie
    between, and ``ended``, whether the firm has a still newer list.
    """
    seen = pe_appearances(snapshots, registry).select(
        "stock_code", "holder", "snapshot_date").distinct()
    last = seen.groupBy("stock_code", "holder").agg(
        F.max("snapshot_date").alias("last_seen"))
    newest = snapshots.filter("holder_names IS NOT NULL").groupBy(
        "stock_code").agg(F.max("snapshot_date").alias("newest"))
    held = events.select("event_id", "stock_code", F.col("report_date").alias(
        "snapshot_date")).join(seen, ["stock_code", "snapshot_date"])
    return held.join(last, ["stock_code", "holder"]).join(
        newest, "stock_code").join(
        pe_registry(registry).select("holder", "state"), "holder").select(
        "event_id", "holder", "state",
        (_quarter("last_seen") - _quarter("snapshot_date")).alias("quarters"),
        (F.col("newest") > F.col("last_seen")).alias("ended"))


def product_limit(spans: DataFrame, by: str, length: str, ended: str
                  ) -> DataFrame:
    """Share of spans that outlast each length, by the product-limit estimate.

    Spans still open count as at risk up to their length, but never as exits.
    Spans are first counted by length, so what is ordered and multiplied has a
    row for each length, however many spans there are.  One row per length at
    which a span ended.
    """
    counts = spans.groupBy(by, length).agg(
        F.count("*").alias("spans_"), F.count_if(ended).alias("exits"))
    longer = Window.partitionBy(by).orderBy(F.desc(length))
    so_far = Window.partitionBy(by).orderBy(length)
    return counts.withColumn("at_risk", F.sum("spans_").over(longer)).filter(
        "exits > 0").select(
        by, length, "at_risk", "exits",
        F.product(1 - F.col("exits") / F.col("at_risk")).over(so_far).alias(
            "survival"))


EXIT_SURVIVAL_SQL = """
WITH pe AS (SELECT holder, coalesce(arg_min(coalesce(nature, ''), row_ord)
                                    = '国有', false) AS state
            FROM investor_registry
            WHERE investor_type IN ('PE', 'VC', '战略投资者')
              AND holder IS NOT NULL GROUP BY holder),
lists AS (SELECT DISTINCT stock_code, snapshot_date,
                 unnest(string_split(holder_names, ';')) AS holder
          FROM holder_snapshots WHERE holder_names IS NOT NULL),
stakes AS (
    SELECT event_id, state, holder, report_date,
           (SELECT max(snapshot_date) FROM lists l WHERE l.holder = s.holder
              AND l.stock_code = e.stock_code) AS last_seen,
           (SELECT max(snapshot_date) FROM lists l
            WHERE l.stock_code = e.stock_code) AS newest
    FROM deal_events e JOIN lists s ON s.stock_code = e.stock_code
         AND s.snapshot_date = e.report_date JOIN pe USING (holder)),
lengths AS (SELECT state, newest > last_seen AS ended,
                   datediff('quarter', report_date, last_seen) AS quarters
            FROM stakes),
risk AS (SELECT state, quarters, count(*) FILTER (ended) AS exits,
                (SELECT count(*) FROM lengths o WHERE o.state = l.state
                   AND o.quarters >= l.quarters) AS at_risk
         FROM lengths l GROUP BY state, quarters)
SELECT state, CAST(quarters AS INT) AS quarters, at_risk, exits,
       product(1 - exits / at_risk) OVER (PARTITION BY state ORDER BY quarters)
         AS survival
FROM risk WHERE exits > 0
"""


def joint_holdings(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Pairs of PE investors that stand in the same list.

    A list names at most a few holders, so its pairs are few.  They are counted
    per firm first, which spreads even the most popular pair over the firms.
    """
    lists = pe_appearances(snapshots, registry).groupBy(
        "stock_code", "snapshot_date").agg(
        F.array_sort(F.collect_set("holder")).alias("names")).filter(
        F.size("names") > 1)
    first = lists.select("stock_code", "snapshot_date", "names",
                         F.posexplode("names").alias("at", "holder_a"))
    pairs = first.select(
        "stock_code", "snapshot_date", "holder_a", F.explode(F.expr(
            "slice(names, at + 2, size(names))")).alias("holder_b"))
    per_firm = pairs.groupBy("holder_a", "holder_b", "stock_code").agg(
        F.count("*").alias("quarters"), F.min("snapshot_date").alias("first"),
        F.max("snapshot_date").alias("last"))
    return per_firm.groupBy("holder_a", "holder_b").agg(
        F.count("*").alias("n_firms"),
        F.sum("quarters").alias("n_firm_quarters"),
        F.min("first").alias("first_together"),
        F.max("last").alias("last_together"))


JOINT_HOLDINGS_SQL = """
WITH pe AS (SELECT DISTINCT holder FROM investor_registry
            WHERE investor_type IN ('PE', 'VC', '战略投资者')),
seen AS (SELECT DISTINCT stock_code, snapshot_date, holder
         FROM (SELECT stock_code, snapshot_date,
                      unnest(string_split(holder_names, ';')) AS holder
               FROM holder_snapshots) JOIN pe USING (holder))
SELECT a.holder AS holder_a, b.holder AS holder_b,
       count(DISTINCT stock_code) AS n_firms, count(*) AS n_firm_quarters,
       min(snapshot_date) AS first_together, max(snapshot_date) AS last_together
FROM seen a JOIN seen b USING (stock_code, snapshot_date)
WHERE a.holder < b.holder GROUP BY a.holder, b.holder
"""


def spelling_form(name: str) -> str:
    """The name in one character width and case, without white space."""
    return "".join(unicodedata.normalize("NFKC", name).lower().split())


@F.pandas_udf(StringType())
def spelling_forms(names: pd.Series) -> pd.Series:
    return names.map(spelling_form, na_action="ignore")


def missed_names(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Holders that equal a PE investor's name except for their spelling.

    Only names that no registry entry has exactly are normalised, each once.
    ``registered`` is the PE name with the same form, the first in file order
    if there are several.
    """
    seen = snapshots.filter("holder_names IS NOT NULL").select(
        "stock_code", "snapshot_date",
        F.explode(split_holders("holder_names")).alias("holder"))
    unknown = seen.select("holder").distinct().join(
        registry.select("holder"), "holder", "left_anti")
    forms = pe_registry(registry).select(
        spelling_forms("holder").alias("form"), "row_ord", "holder").filter(
        "form <> ''").groupBy("form").agg(
        F.min_by("holder", "row_ord").alias("registered"))
    missed = unknown.withColumn("form", spelling_forms("holder")).join(
        forms, "form").select("holder", "registered")
    per_firm = seen.join(missed, "holder").groupBy(
        "holder", "registered", "stock_code").agg(
        F.count_distinct("snapshot_date").alias("quarters"))
    return per_firm.groupBy("holder", "registered").agg(
        F.count("*").alias("n_firms"),
        F.sum("quarters").alias("n_firm_quarters"))


def track_record(top: DataFrame, registry: DataFrame, sample: DataFrame,
                 outcomes: list[str]) -> DataFrame:
    """Mean outcome of the events that each PE investor backs, tested against 0.

    An investor backs an event if it is among the top ten holders at the report
    date, in however many slots and whatever its stake.
    """
    backed = unpivot_slots(top.filter("t = 0"), ["event_id"]).select(
        "event_id", "holder").join(
        pe_registry(registry).select("holder"), "holder").distinct()
    n, sd = F.count("value"), F.stddev_samp("value")
    # Equal values have no spread, whatever rounding leaves in their deviation.
    varies = F.min("value") < F.max("value")
    record = backed.join(to_long(sample, outcomes, ["event_id"]), "event_id"
                         ).groupBy("holder", F.col("variable").alias("outcome")
                                   ).agg(
        n.alias("n"), F.avg("value").alias("mean"),
        F.when(varies, F.avg("value") / (sd / F.sqrt(n))).alias("statistic"))
    return record.withColumn(
        "p_value", t_two_sided_p("statistic", F.col("n") - 1))


TRACK_RECORD_SQL = f"""
WITH pe AS (SELECT DISTINCT holder FROM investor_registry
            WHERE investor_type IN ('PE', 'VC', '战略投资者')),
slots AS (UNPIVOT (SELECT * FROM top_holders WHERE t = 0)
          ON COLUMNS('holder_.*') INTO NAME slot VALUE holder),
backed AS (SELECT DISTINCT event_id, holder FROM slots JOIN pe USING (holder)),
results AS (UNPIVOT (SELECT event_id, lr_t0, lr_t1, lr_t2, lr_t3
                     FROM study_sample)
            ON lr_t0, lr_t1, lr_t2, lr_t3 INTO NAME outcome VALUE result),
record AS (
    SELECT holder, outcome, count(*) AS n, avg(result) AS mean,
           CASE WHEN min(result) < max(result)
                THEN avg(result) / (stddev_samp(result) / sqrt(count(*)))
           END AS statistic
    FROM backed JOIN results USING (event_id) WHERE NOT isnan(result)
    GROUP BY holder, outcome)
SELECT holder, outcome, n, mean, statistic,
       {T_TWO_SIDED_P_SQL.format(t='statistic', dof='n - 1')} AS p_value
FROM record
"""
