"""Holding spells: when PE investors held a firm, reconstructed from the
firm's quarterly top-ten holder lists.

The plan works on *appearances*: one row per (firm, quarter end, position,
holder) obtained by splitting each quarterly list.  PE appearances are found
with a broadcast semi-join against the PE names, so the large snapshot table
is split and filtered map-side and only the (much smaller) PE rows shuffle.

Rules kept from the study design:

* A spell runs from the first to the last quarter a PE appears; gaps do not
  split it.
* The listing date is replaced by the end of its quarter.
* Only events whose report-date list names a PE get a history at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.columns import (
    quarter_end, quarter_ends_between, split_holders, years_between)
from eventscope.operators.ownership import (
    distinct_top_rows, pe_registry, unpivot_slots)


def listing_quarters(listings: DataFrame) -> DataFrame:
    """Per listed firm the quarter end of its listing date."""
    return listings.select(
        "stock_code", quarter_end("ipo_date").alias("ipo_quarter_end"))


def snapshot_holders(snapshots: DataFrame) -> DataFrame:
    """One row per firm, quarter end and list position (1-based).

    Lists split on ';' without trimming; empty pieces are dropped before
    positions are counted; repeated snapshot rows count once.
    """
    return (snapshots.dropDuplicates()
            .filter(F.col("holder_names").isNotNull())
            .select("stock_code", "snapshot_date",
                    F.posexplode(split_holders("holder_names"))
                    .alias("pos", "holder"))
            .select("stock_code", "snapshot_date",
                    (F.col("pos") + 1).cast("int").alias("position"), "holder"))


def _pe_names(registry: DataFrame) -> DataFrame:
    return pe_registry(registry).select("holder")


def pe_appearances(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Appearances of PE names: (stock_code, snapshot_date, position, holder).

    Snapshot copies are removed after the split and the PE filter, where
    the rows are few, instead of hashing the long raw lists.
    """
    split = (snapshots.filter(F.col("holder_names").isNotNull())
             .select("stock_code", "snapshot_date",
                     F.posexplode(split_holders("holder_names"))
                     .alias("pos", "holder")))
    return (split.join(_pe_names(registry), "holder", "left_semi")
            .select("stock_code", "snapshot_date",
                    (F.col("pos") + 1).cast("int").alias("position"), "holder")
            .dropDuplicates())


def events_with_investor(events: DataFrame, snapshots: DataFrame,
                         registry: DataFrame,
                         appearances: DataFrame | None = None) -> DataFrame:
    """Events whose report-date holder list names a PE (semi-join)."""
    app = appearances if appearances is not None else pe_appearances(
        snapshots, registry)
    hits = app.select("stock_code", F.col("snapshot_date").alias("report_date"))
    return (events.filter(F.col("report_date").isNotNull())
            .join(hits, ["stock_code", "report_date"], "left_semi")
            .select("event_id", "stock_code", "report_date"))


def quarter_calendar(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Every quarter end from the listing quarter to the report date."""
    lst = listings.select("stock_code", "ipo_date")
    return (events.join(lst, "stock_code", "inner")
            .filter(F.col("ipo_date").isNotNull()
                    & F.col("report_date").isNotNull())
            .select("event_id", F.explode(quarter_ends_between(
                "ipo_date", "report_date")).alias("quarter_end")))


def _gated_events(events, snapshots, listings, registry, appearances):
    """Gated events with their listing quarter end (events w/o listing drop)."""
    gated = events_with_investor(events, snapshots, registry, appearances)
    lst = listing_quarters(listings)
    return (gated.join(lst, "stock_code", "inner")
            .filter(F.col("ipo_quarter_end").isNotNull()))


def holder_history(events: DataFrame, snapshots: DataFrame,
                   listings: DataFrame, registry: DataFrame) -> DataFrame:
    """All top-ten holders of gated events' snapshots since listing.

    One row per event, snapshot date and position, with ``is_pe``.
    """
    app = pe_appearances(snapshots, registry)
    gated = _gated_events(events, snapshots, listings, registry, app)
    snaps = (snapshots.filter(F.col("holder_names").isNotNull())
             .dropDuplicates(["stock_code", "snapshot_date"]))
    hist = (gated.join(snaps, "stock_code", "inner")
            .filter(F.col("snapshot_date").between(F.col("ipo_quarter_end"),
                                                   F.col("report_date")))
            .select("event_id", "snapshot_date",
                    F.posexplode(split_holders("holder_names"))
                    .alias("pos", "holder")))
    pe = _pe_names(registry).withColumn("is_pe", F.lit(True))
    return (hist.join(pe, "holder", "left")
            .select("event_id", "snapshot_date",
                    (F.col("pos") + 1).cast("int").alias("position"), "holder",
                    F.coalesce(F.col("is_pe"), F.lit(False)).alias("is_pe")))


def holding_spells(events: DataFrame, snapshots: DataFrame,
                   listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per gated event and PE name: its sorted quarter ends, first and last.

    Output: event_id, holder, start, end, dates, n_quarters, b_ipo,
    end_position (its list position at ``end``), ipo_quarter_end,
    report_date.  ``b_ipo`` is 1 when the spell starts in the listing
    quarter and ends at the report date.
    """
    app = pe_appearances(snapshots, registry)
    gated = _gated_events(events, snapshots, listings, registry, app)
    hist = (gated.join(app, "stock_code", "inner")
            .filter(F.col("snapshot_date").between(F.col("ipo_quarter_end"),
                                                   F.col("report_date"))))
    spells = hist.groupBy("event_id", "holder").agg(
        F.min("snapshot_date").alias("start"),
        F.max(F.struct(F.col("snapshot_date"), (-F.col("position"))
                       .alias("neg_pos"))).alias("last"),
        F.array_sort(F.collect_set("snapshot_date")).alias("dates"),
        F.first("ipo_quarter_end").alias("ipo_quarter_end"),
        F.first("report_date").alias("report_date"))
    return spells.select(
        "event_id", "holder", "start", F.col("last.snapshot_date").alias("end"),
        "dates", F.size("dates").cast("int").alias("n_quarters"),
        ((F.col("start") == F.col("ipo_quarter_end"))
         & (F.col("last.snapshot_date") == F.col("report_date")))
        .cast("int").alias("b_ipo"),
        (-F.col("last.neg_pos")).cast("int").alias("end_position"),
        "ipo_quarter_end", "report_date")


def rank_spells(spells: DataFrame) -> DataFrame:
    """Rank spells per event: newest end first, then list position there.

    The window is partitioned by event; an event's spells are bounded by the
    PE names seen in its own history.
    """
    w = Window.partitionBy("event_id").orderBy(
        F.col("end").desc(), F.col("end_position").asc())
    return spells.withColumn("rank", F.row_number().over(w).cast("int"))


def pivot_spells(ranked: DataFrame, n: int = 10) -> DataFrame:
    """Ranked spells -> pe_j, start_j, end_j, b_ipo_j for j = 1..n."""
    aggs = []
    for j in range(1, n + 1):
        hit = F.col("rank") == j
        aggs += [F.max(F.when(hit, F.col("holder"))).alias(f"pe_{j}"),
                 F.max(F.when(hit, F.col("start"))).alias(f"start_{j}"),
                 F.max(F.when(hit, F.col("end"))).alias(f"end_{j}"),
                 F.max(F.when(hit, F.col("b_ipo"))).cast("int")
                 .alias(f"b_ipo_{j}")]
    return ranked.filter(F.col("rank") <= n).groupBy("event_id").agg(*aggs)


def current_spells(events: DataFrame, top: DataFrame,
                   spells: DataFrame) -> DataFrame:
    """Spells of PEs named in the event's t = 0 top ten that started on or
    before first disclosure; ``years`` runs to the latest disclosure."""
    own = (unpivot_slots(distinct_top_rows(top.filter(F.col("t") == 0)))
           .filter(F.col("holder").isNotNull())
           .select("event_id", "holder").distinct())
    ev = events.select("event_id", "first_disclosure", "latest_disclosure")
    return (spells.join(own, ["event_id", "holder"], "left_semi")
            .join(ev, "event_id", "inner")
            .filter(F.col("start") <= F.col("first_disclosure"))
            .select("event_id", "holder", "start", "end",
                    years_between("latest_disclosure", "start")
                    .alias("years")))


def tenure_table(events: DataFrame, listings: DataFrame, spells: DataFrame,
                 current: DataFrame) -> DataFrame:
    """Per deal event: spell counts and the tenure of current PE holders."""
    counts = spells.groupBy("event_id").agg(
        F.count("*").alias("hist_pe_num"),
        F.sum("b_ipo").cast("long").alias("b_ipo_num"))
    cur = current.groupBy("event_id").agg(
        F.min("start").alias("first_entry"), F.avg("years").alias("mean_years"))
    lst = listing_quarters(listings)
    return (events.select("event_id", "stock_code", "latest_disclosure")
            .join(lst, "stock_code", "left")
            .join(counts, "event_id", "left")
            .join(cur, "event_id", "left")
            .select("event_id", F.col("ipo_quarter_end").alias("ipo_date"),
                    F.coalesce("hist_pe_num", F.lit(0)).cast("long")
                    .alias("hist_pe_num"),
                    F.coalesce("b_ipo_num", F.lit(0)).cast("long")
                    .alias("b_ipo_num"),
                    "first_entry", "mean_years",
                    years_between("latest_disclosure", "first_entry")
                    .alias("pe_time")))


def drop_empty_columns(df: DataFrame, keep=("event_id",)) -> DataFrame:
    """Drop columns that are NULL in every row (one aggregate pass).

    Only one row of per-column counts reaches the driver.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns
                       if c in keep or counts[c] > 0])


def validate_events(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Attach the first failing check (or NULL) and ``valid`` to each event."""
    lst = listings.select(
        "stock_code", "ipo_date", F.lit(True).alias("listed"))
    j = events.join(lst, "stock_code", "left")
    reason = (F.when(F.col("listed").isNull(), "no_listing")
              .when(F.col("report_date").isNull(), "no_report_date")
              .when(F.col("ipo_date").isNotNull()
                    & (F.col("report_date") < F.col("ipo_date")),
                    "report_before_listing")
              .when(F.col("latest_disclosure") < F.col("first_disclosure"),
                    "disclosure_order"))
    return j.select(*events.columns, reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull())


def investor_footprint(snapshots: DataFrame, registry: DataFrame
                       ) -> DataFrame:
    """Per PE name: firms and firm-quarters listing it, first and last date.

    Two partial aggregations (per holder and firm, then per holder) spread a
    heavily listed investor over many tasks before its final merge.
    """
    app = pe_appearances(snapshots, registry).select(
        "holder", "stock_code", "snapshot_date").distinct()
    per_firm = app.groupBy("holder", "stock_code").agg(
        F.count("*").alias("q"), F.min("snapshot_date").alias("lo"),
        F.max("snapshot_date").alias("hi"))
    return per_firm.groupBy("holder").agg(
        F.count("*").alias("n_firms"), F.sum("q").cast("long")
        .alias("n_firm_quarters"), F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"))


def history_map(spells: DataFrame) -> DataFrame:
    """Nested form of the spells: one row per event with a map from investor
    name to its sorted quarter ends (the persisted stage boundary)."""
    return spells.groupBy("event_id").agg(
        F.first("ipo_quarter_end").alias("ipo_quarter_end"),
        F.first("report_date").alias("report_date"),
        F.map_from_entries(F.collect_list(F.struct(
            "holder", F.struct("dates", "end_position").alias("v"))))
        .alias("history"))


def spells_from_history(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`history_map`: back to one row per (event, PE)."""
    flat = nested.select("event_id", "ipo_quarter_end", "report_date",
                         F.explode("history").alias("holder", "v"))
    dates = F.col("v.dates")
    return flat.select(
        "event_id", "holder", F.element_at(dates, 1).alias("start"),
        F.element_at(dates, -1).alias("end"), dates.alias("dates"),
        F.size(dates).cast("int").alias("n_quarters"),
        ((F.element_at(dates, 1) == F.col("ipo_quarter_end"))
         & (F.element_at(dates, -1) == F.col("report_date")))
        .cast("int").alias("b_ipo"),
        F.col("v.end_position").alias("end_position"),
        "ipo_quarter_end", "report_date")


# Reference SQL (DuckDB) stating the same results over the raw tables.
_CTE_SQL = """
pe AS (SELECT DISTINCT holder FROM investor_registry
       WHERE investor_type IN ('PE', 'VC', '战略投资者') AND holder IS NOT NULL),
snaps AS (SELECT DISTINCT stock_code, snapshot_date, holder_names
          FROM holder_snapshots WHERE holder_names IS NOT NULL),
app AS (SELECT stock_code, snapshot_date,
               generate_subscripts(parts, 1)::INT AS position,
               unnest(parts) AS holder
        FROM (SELECT *, list_filter(string_split(holder_names, ';'),
                                    lambda x: x <> '') AS parts FROM snaps)),
gated AS (SELECT e.event_id, e.stock_code, e.report_date FROM deal_events e
          WHERE e.report_date IS NOT NULL AND EXISTS (
            SELECT 1 FROM app a JOIN pe ON a.holder = pe.holder
            WHERE a.stock_code = e.stock_code
              AND a.snapshot_date = e.report_date)),
gl AS (SELECT g.*, last_day(date_trunc('quarter', l.ipo_date)
                            + INTERVAL 2 MONTH)::DATE AS ipo_qe
       FROM gated g JOIN listings l ON g.stock_code = l.stock_code
       WHERE l.ipo_date IS NOT NULL),
hist AS (SELECT gl.event_id, gl.ipo_qe, gl.report_date, a.snapshot_date,
                a.position, a.holder
         FROM gl JOIN app a ON a.stock_code = gl.stock_code
         WHERE a.snapshot_date BETWEEN gl.ipo_qe AND gl.report_date),
hist_pe AS (SELECT h.* FROM hist h WHERE h.holder IN (SELECT holder FROM pe)),
spells AS (
  SELECT event_id, holder, min(snapshot_date) AS start,
         max(snapshot_date) AS "end",
         list_sort(list(DISTINCT snapshot_date)) AS dates,
         count(DISTINCT snapshot_date)::INT AS n_quarters,
         (min(snapshot_date) = any_value(ipo_qe)
          AND max(snapshot_date) = any_value(report_date))::INT AS b_ipo,
         any_value(ipo_qe) AS ipo_qe, any_value(report_date) AS report_date
  FROM hist_pe GROUP BY event_id, holder),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.event_id ORDER BY s."end" DESC,
           (SELECT min(h.position) FROM hist_pe h WHERE h.event_id = s.event_id
              AND h.holder = s.holder AND h.snapshot_date = s."end"))::INT
           AS rank
  FROM spells s),
top0 AS (SELECT DISTINCT * FROM top_holders WHERE t = 0),
own AS ({own}),
cur AS (SELECT s.event_id, s.holder, s.start, s."end",
               datediff('day', s.start, e.latest_disclosure) / 365.0 AS years
        FROM spells s JOIN deal_events e ON s.event_id = e.event_id
        WHERE (s.event_id, s.holder) IN (SELECT event_id, holder FROM own)
          AND s.start <= e.first_disclosure)
""".format(own="\nUNION\n".join(
    f"SELECT event_id, holder_{i} AS holder FROM top0 "
    f"WHERE holder_{i} IS NOT NULL" for i in range(1, 11)))

LISTING_QUARTERS_SQL = """
SELECT stock_code,
       last_day(date_trunc('quarter', ipo_date) + INTERVAL 2 MONTH)::DATE
         AS ipo_quarter_end
FROM listings
"""

SNAPSHOT_HOLDERS_SQL = f"""
WITH {_CTE_SQL}
SELECT stock_code, snapshot_date, position, holder FROM app
"""

EVENTS_WITH_INVESTOR_SQL = f"""
WITH {_CTE_SQL}
SELECT event_id, stock_code, report_date FROM gated
"""

QUARTER_CALENDAR_SQL = """
WITH base AS (
  SELECT e.event_id, e.report_date,
         unnest(generate_series(date_trunc('quarter', l.ipo_date)::TIMESTAMP,
                                date_trunc('quarter', e.report_date)::TIMESTAMP,
                                INTERVAL 3 MONTH)) AS qs
  FROM deal_events e JOIN listings l ON e.stock_code = l.stock_code
  WHERE l.ipo_date IS NOT NULL AND e.report_date IS NOT NULL
    AND date_trunc('quarter', l.ipo_date) <= date_trunc('quarter', e.report_date))
SELECT event_id, quarter_end FROM (
  SELECT event_id, report_date,
         last_day(qs + INTERVAL 2 MONTH)::DATE AS quarter_end FROM base)
WHERE quarter_end <= report_date
"""

HOLDER_HISTORY_SQL = f"""
WITH {_CTE_SQL}
SELECT event_id, snapshot_date, position, holder,
       holder IN (SELECT holder FROM pe) AS is_pe
FROM hist
"""

HOLDING_SPELLS_SQL = f"""
WITH {_CTE_SQL}
SELECT event_id, holder, start, "end", dates, n_quarters, b_ipo FROM spells
"""

RANK_SPELLS_SQL = f"""
WITH {_CTE_SQL}
SELECT event_id, holder, rank, start, "end" FROM ranked
"""

PIVOT_SPELLS_SQL = f"""
WITH {_CTE_SQL}
SELECT event_id,
{', '.join(f'max(holder) FILTER (WHERE rank = {j}) AS pe_{j}, max(start) FILTER (WHERE rank = {j}) AS start_{j}, max("end") FILTER (WHERE rank = {j}) AS end_{j}, max(b_ipo) FILTER (WHERE rank = {j})::INT AS b_ipo_{j}' for j in range(1, 11))}
FROM ranked GROUP BY event_id
"""

CURRENT_SPELLS_SQL = f"""
WITH {_CTE_SQL}
SELECT event_id, holder, start, "end", years FROM cur
"""

TENURE_TABLE_SQL = f"""
WITH {_CTE_SQL},
cnt AS (SELECT event_id, count(*) AS n, sum(b_ipo) AS b FROM spells
        GROUP BY event_id),
cc AS (SELECT event_id, min(start) AS first_entry, avg(years) AS mean_years
       FROM cur GROUP BY event_id)
SELECT e.event_id,
       last_day(date_trunc('quarter', l.ipo_date) + INTERVAL 2 MONTH)::DATE
         AS ipo_date,
       coalesce(cnt.n, 0)::BIGINT AS hist_pe_num,
       coalesce(cnt.b, 0)::BIGINT AS b_ipo_num,
       cc.first_entry, cc.mean_years,
       datediff('day', cc.first_entry, e.latest_disclosure) / 365.0 AS pe_time
FROM deal_events e
LEFT JOIN listings l ON e.stock_code = l.stock_code
LEFT JOIN cnt ON e.event_id = cnt.event_id
LEFT JOIN cc ON e.event_id = cc.event_id
"""

VALIDATE_EVENTS_SQL = """
SELECT e.event_id,
  CASE WHEN l.stock_code IS NULL THEN 'no_listing'
       WHEN e.report_date IS NULL THEN 'no_report_date'
       WHEN l.ipo_date IS NOT NULL AND e.report_date < l.ipo_date
         THEN 'report_before_listing'
       WHEN e.latest_disclosure < e.first_disclosure THEN 'disclosure_order'
  END AS reason
FROM deal_events e LEFT JOIN listings l ON e.stock_code = l.stock_code
"""

VALIDATE_EVENTS_RESULT_SQL = f"""
SELECT event_id, reason IS NULL AS valid, reason FROM ({VALIDATE_EVENTS_SQL})
"""

INVESTOR_FOOTPRINT_SQL = f"""
WITH {_CTE_SQL}
SELECT a.holder, count(DISTINCT a.stock_code) AS n_firms,
       count(DISTINCT (a.stock_code, a.snapshot_date)) AS n_firm_quarters,
       min(a.snapshot_date) AS first_seen, max(a.snapshot_date) AS last_seen
FROM app a JOIN pe ON a.holder = pe.holder
GROUP BY a.holder
"""
