"""Ownership matching: top-ten shareholders against the investor registry.

A "PE" investor is a registry entry whose type is PE, VC or strategic
investor.  A name listed several times in the registry keeps its first entry
in file order; NULL names never match, and names compare exactly (case,
blanks and bracket width all matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.columns import row_sum, safe_ratio

# Registry types that count as a PE investor: PE, VC and strategic investor.
PE_TYPES = ("PE", "VC", "战略投资者")
# Registry nature meaning state-owned.
STATE_NATURE = "国有"
# Number of shareholder slots in a top-ten row.
SLOTS = 10


def pe_registry(registry: DataFrame, types=PE_TYPES) -> DataFrame:
    """One row per PE investor name: its first registry entry in file order.

    Output: holder, row_ord, investor_type, nature, state (nature is
    state-owned; false when nature is NULL).
    """
    first = (registry
             .filter(F.col("investor_type").isin(list(types))
                     & F.col("holder").isNotNull())
             .groupBy("holder")
             .agg(F.min(F.struct("row_ord", "investor_type", "nature"))
                  .alias("e")))
    return first.select(
        "holder", F.col("e.row_ord").alias("row_ord"),
        F.col("e.investor_type").alias("investor_type"),
        F.col("e.nature").alias("nature"),
        F.coalesce(F.col("e.nature") == STATE_NATURE, F.lit(False))
        .alias("state"))


def unpivot_slots(top: DataFrame, keys=("event_id", "t"), n: int = SLOTS,
                  holder="holder_{}", stake="stake_{}") -> DataFrame:
    """Ten (holder, stake) column pairs -> one row per slot (1-based)."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(holder.format(i)).alias("holder"),
                 F.col(stake.format(i)).cast("double").alias("stake"))
        for i in range(1, n + 1)])
    return (top.select(*keys, F.explode(pairs).alias("s"))
            .select(*keys, "s.slot", "s.holder", "s.stake"))


def distinct_top_rows(top: DataFrame) -> DataFrame:
    """Top-ten rows, one per (event_id, t).

    Rows equal in (event_id, t) are copies.  Partitioning by event_id first
    lets every later aggregate by (event_id, t) or event_id reuse the
    partitioning instead of shuffling again.
    """
    return top.repartition("event_id").dropDuplicates(["event_id", "t"])


def _tag_slots(top: DataFrame, registry: DataFrame) -> DataFrame:
    pe = pe_registry(registry).select(
        "holder", "investor_type", "nature", "state")
    slots = unpivot_slots(distinct_top_rows(top))
    return slots.join(pe, "holder", "left").withColumn(
        "is_pe", F.col("investor_type").isNotNull())


def matched_holder_slots(top: DataFrame, registry: DataFrame) -> DataFrame:
    """Top-ten slots held by PE investors, with the investor's type/nature."""
    pe = pe_registry(registry).select(
        "holder", "investor_type", "nature")
    slots = unpivot_slots(distinct_top_rows(top))
    return slots.join(pe, "holder", "inner").select(
        "event_id", "t", "slot", "holder", "stake", "investor_type", "nature")


def ownership_metrics(top: DataFrame, registry: DataFrame) -> DataFrame:
    """Seven PE / state-owned PE ownership measures per (event_id, t).

    pe_num counts matched slots with a stake, state_num counts matched
    state-owned slots whatever the stake; ratios give 0 for 0/0 and NULL for
    x/0; pe_over_ten_ratio divides by the sum of all ten stakes.
    """
    s = _tag_slots(top, registry)
    pe, st = F.col("is_pe"), F.col("is_pe") & F.col("state")
    agg = s.groupBy("event_id", "t").agg(
        F.count_if(pe & F.col("stake").isNotNull()).alias("pe_num"),
        F.coalesce(F.sum(F.when(pe, F.col("stake"))), F.lit(0.0))
        .alias("pe_ratio"),
        F.count_if(st).alias("state_num"),
        F.coalesce(F.sum(F.when(st, F.col("stake"))), F.lit(0.0))
        .alias("state_ratio"),
        F.coalesce(F.sum("stake"), F.lit(0.0)).alias("ten"))
    return agg.select(
        "event_id", "t", "pe_num", "pe_ratio", "state_num", "state_ratio",
        safe_ratio("state_num", "pe_num").alias("state_over_pe_num"),
        safe_ratio("state_ratio", "pe_ratio").alias("state_over_pe_ratio"),
        F.try_divide(F.col("pe_ratio"), F.col("ten")).alias("pe_over_ten_ratio"))


def top_holder_totals(top: DataFrame, n: int = SLOTS) -> DataFrame:
    """Summed stake and counts of named / staked slots per (event_id, t)."""
    holders = [F.col(f"holder_{i}") for i in range(1, n + 1)]
    stakes = [F.col(f"stake_{i}") for i in range(1, n + 1)]
    named = sum((F.when(h.isNotNull(), 1).otherwise(0) for h in holders),
                F.lit(0))
    staked = sum((F.when(s.isNotNull(), 1).otherwise(0) for s in stakes),
                 F.lit(0))
    return distinct_top_rows(top).select(
        "event_id", "t", row_sum(stakes).alias("top_ten_stake"),
        named.cast("int").alias("n_named"), staked.cast("int").alias("n_staked"))


def pivot_periods(df: DataFrame, key: str, values: list[str],
                  offsets, fill=0) -> DataFrame:
    """Long (key, t, values...) -> wide ``<value>_<t>`` columns.

    Conditional aggregation instead of ``pivot`` keeps column names under our
    control and needs no pass to discover the offsets.  Absent periods are
    filled with ``fill``.
    """
    aggs = []
    for t in offsets:
        for v in values:
            aggs.append(F.coalesce(F.max(F.when(F.col("t") == t, F.col(v))),
                                   F.lit(fill)).alias(f"{v}_{t}"))
    return df.groupBy(key).agg(*aggs)


def ownership_panel(events: DataFrame, top: DataFrame, registry: DataFrame,
                    offsets=(0, 1, 2, 3)) -> DataFrame:
    """Per deal event: PE count and summed PE stake at each offset.

    Every event appears; an absent (event, t) row or no match gives 0.
    """
    s = _tag_slots(top.filter(F.col("t").isin(list(offsets))), registry)
    per_t = s.groupBy("event_id", "t").agg(
        F.count_if(F.col("is_pe") & F.col("stake").isNotNull()).alias("pe_num"),
        F.coalesce(F.sum(F.when(F.col("is_pe"), F.col("stake"))), F.lit(0.0))
        .alias("pe_ratio"))
    wide = pivot_periods(per_t, "event_id", ["pe_num", "pe_ratio"], offsets)
    cols = ["event_id"]
    for t in offsets:
        cols += [F.coalesce(F.col(f"pe_num_{t}"), F.lit(0)).cast("long")
                 .alias(f"pe_num_{t}"),
                 F.coalesce(F.col(f"pe_ratio_{t}"), F.lit(0.0))
                 .alias(f"pe_ratio_{t}")]
    return (events.select("event_id").distinct()
            .join(wide, "event_id", "left").select(*cols))


# Reference SQL (DuckDB) stating the same results over the raw tables.
PE_REGISTRY_SQL = """
SELECT holder, row_ord, investor_type, nature,
       coalesce(nature = '国有', false) AS state
FROM (SELECT *, row_number() OVER (PARTITION BY holder ORDER BY row_ord) AS rn
      FROM investor_registry
      WHERE investor_type IN ('PE', 'VC', '战略投资者') AND holder IS NOT NULL)
WHERE rn = 1
"""

_SLOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT event_id, t, {i} AS slot, holder_{i} AS holder, "
    f"stake_{i} AS stake FROM top" for i in range(1, SLOTS + 1))

_TOP_SQL = """top AS (SELECT * FROM (SELECT *, row_number() OVER
    (PARTITION BY event_id, t ORDER BY event_id) AS rn_ FROM top_holders)
    WHERE rn_ = 1)"""

MATCHED_HOLDER_SLOTS_SQL = f"""
WITH {_TOP_SQL},
pe AS ({PE_REGISTRY_SQL}),
slots AS ({_SLOTS_SQL})
SELECT s.event_id, s.t, s.slot, s.holder, s.stake, pe.investor_type, pe.nature
FROM slots s JOIN pe ON s.holder = pe.holder
"""

OWNERSHIP_METRICS_SQL = f"""
WITH {_TOP_SQL},
pe AS ({PE_REGISTRY_SQL}),
slots AS ({_SLOTS_SQL}),
m AS (
  SELECT s.event_id, s.t,
    count(*) FILTER (WHERE pe.holder IS NOT NULL AND s.stake IS NOT NULL) AS pe_num,
    coalesce(sum(s.stake) FILTER (WHERE pe.holder IS NOT NULL), 0) AS pe_ratio,
    count(*) FILTER (WHERE pe.holder IS NOT NULL AND pe.state) AS state_num,
    coalesce(sum(s.stake) FILTER (WHERE pe.holder IS NOT NULL AND pe.state), 0)
      AS state_ratio,
    coalesce(sum(s.stake), 0) AS ten
  FROM slots s LEFT JOIN pe ON s.holder = pe.holder
  GROUP BY s.event_id, s.t)
SELECT event_id, t, pe_num::BIGINT AS pe_num, pe_ratio::DOUBLE AS pe_ratio,
  state_num::BIGINT AS state_num, state_ratio::DOUBLE AS state_ratio,
  CASE WHEN state_num = 0 AND pe_num = 0 THEN 0.0
       ELSE state_num::DOUBLE / nullif(pe_num, 0) END AS state_over_pe_num,
  CASE WHEN state_ratio = 0 AND pe_ratio = 0 THEN 0.0
       ELSE state_ratio / nullif(pe_ratio, 0) END AS state_over_pe_ratio,
  pe_ratio / nullif(ten, 0) AS pe_over_ten_ratio
FROM m
"""

TOP_HOLDER_TOTALS_SQL = f"""
WITH {_TOP_SQL}
SELECT event_id, t,
  ({' + '.join(f'coalesce(stake_{i}, 0)' for i in range(1, SLOTS + 1))})::DOUBLE
    AS top_ten_stake,
  ({' + '.join(f'(holder_{i} IS NOT NULL)::INT' for i in range(1, SLOTS + 1))})
    ::INT AS n_named,
  ({' + '.join(f'(stake_{i} IS NOT NULL)::INT' for i in range(1, SLOTS + 1))})
    ::INT AS n_staked
FROM top
"""

OWNERSHIP_PANEL_SQL = f"""
WITH {_TOP_SQL},
pe AS ({PE_REGISTRY_SQL}),
slots AS ({_SLOTS_SQL}),
m AS (
  SELECT s.event_id, s.t,
    count(*) FILTER (WHERE pe.holder IS NOT NULL AND s.stake IS NOT NULL) AS n,
    coalesce(sum(s.stake) FILTER (WHERE pe.holder IS NOT NULL), 0) AS r
  FROM slots s LEFT JOIN pe ON s.holder = pe.holder
  WHERE s.t BETWEEN 0 AND 3
  GROUP BY s.event_id, s.t)
SELECT e.event_id,
{', '.join(f"coalesce(max(m.n) FILTER (WHERE m.t = {t}), 0)::BIGINT AS pe_num_{t}, coalesce(max(m.r) FILTER (WHERE m.t = {t}), 0)::DOUBLE AS pe_ratio_{t}" for t in range(4))}
FROM (SELECT DISTINCT event_id FROM deal_events) e
LEFT JOIN m ON e.event_id = m.event_id
GROUP BY e.event_id
"""
