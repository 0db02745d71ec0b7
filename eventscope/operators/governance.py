"""Governance enrichment of a firm-period table.

Firm-period keys arrive as a numeric stock code (leading zeros lost) and a
report date written in one of three text formats.  Every table is keyed the
same way, ``(stock_code text, report_date date)``, and facts are aggregated
*before* they are joined to the base table, so each join is one-to-one on
the fact side no matter how many rows a firm files.

The executive-pay table is the largest input and one code (a group filing
for all subsidiaries) holds about a tenth of its rows.  Every aggregate here
is therefore either a partial (map-side combined) aggregate or a row_number
filter that Spark evaluates with a partial group limit before the shuffle,
so the hot key never sends more than a few rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.columns import pad_code, parse_date

KEYS = ["stock_code", "report_date"]

# Data-attribution footer text that the data vendor's spreadsheet export
# appends as the last row of a sheet.
FOOTER_MARKER = "数据来源：Wind"

# Internal-control deficiency labels: general, important and material
# deficiency, and the label meaning "no deficiency".
GENERAL_DEFICIENCY = "一般缺陷"
IMPORTANT_DEFICIENCY = "重要缺陷"
MATERIAL_DEFICIENCY = "重大缺陷"
NO_DEFICIENCY = "无"


def keyed(df: DataFrame, code="stock_code", date="report_date") -> DataFrame:
    """Replace the raw code/date columns by the normalised key."""
    others = [c for c in df.columns if c not in (code, date)]
    return df.select(pad_code(code).alias("stock_code"),
                     parse_date(date).alias("report_date"), *others)


def normalize_firm_keys(pay: DataFrame) -> DataFrame:
    return pay.select("row_ord", pad_code("stock_code").alias("stock_code_text"),
                      parse_date("report_date").alias("report_date_parsed"))


def _complete_keys(df: DataFrame) -> DataFrame:
    return keyed(df).filter(F.col("stock_code").isNotNull()
                            & F.col("report_date").isNotNull())


def head_mean(df: DataFrame, keys, col: str, order: str, n: int = 3
              ) -> DataFrame:
    """Mean of ``col`` over each group's first ``n`` rows by ``order``.

    A NULL value still takes one of the n places but is left out of the mean.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    head = (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n))
    return head.groupBy(*keys).agg(F.avg(col).alias(f"head_{col}"))


def head_mean_pay(pay: DataFrame, n: int = 3) -> DataFrame:
    """Per firm-period: mean pay of the first three executive rows."""
    k = _complete_keys(pay.select("row_ord", "stock_code", "report_date",
                                  "pay"))
    top = head_mean(k, KEYS, "pay", "row_ord", n)
    counts = k.groupBy(*KEYS).agg(F.count("*").alias("n_rows"))
    return counts.join(top, KEYS, "inner").select(
        *KEYS, F.col("head_pay").alias("top3_pay"), "n_rows")


def first_in_group(df: DataFrame, keys, col: str, order: str) -> DataFrame:
    """Value of ``col`` on each group's first row by ``order`` (NULL kept)."""
    return df.groupBy(*keys).agg(F.min_by(col, order).alias(col),
                                 F.count("*").alias("n_records"))


def first_audit_opinion(audits: DataFrame) -> DataFrame:
    k = keyed(audits.select("row_ord", "stock_code", "report_date", "opinion"))
    return first_in_group(k, KEYS, "opinion", "row_ord")


def pay_by_firm_year(pay: DataFrame) -> DataFrame:
    """Per firm-period pay summary over all executives (partial aggregate)."""
    k = _complete_keys(pay.select("stock_code", "report_date", "pay"))
    return k.groupBy(*KEYS).agg(
        F.count("*").alias("n_execs"), F.count("pay").alias("n_paid"),
        F.sum("pay").alias("total_pay"), F.avg("pay").alias("mean_pay"),
        F.max("pay").alias("max_pay"))


def enrich(base: DataFrame, facts: DataFrame, keys, values: dict
           ) -> DataFrame:
    """Left-join fact columns by key.

    ``values`` maps a fact column to the default used when the key has *no*
    fact row; a fact row whose value is NULL keeps the NULL (which is why
    this is not a ``coalesce``).
    """
    f = facts.select(*keys, *values, F.lit(True).alias("_matched"))
    j = base.join(f, keys, "left")
    out = [c for c in base.columns]
    for col, default in values.items():
        if default is None:
            out.append(F.col(col))
        else:
            out.append(F.when(F.col("_matched"), F.col(col))
                       .otherwise(F.lit(default)).alias(col))
    return j.select(*out)


def governance_panel(base: DataFrame, pay: DataFrame, audits: DataFrame
                     ) -> DataFrame:
    """Enrich each governance row with head pay and first audit opinion.

    Repeated base keys stay; the defect-type column is dropped; a key with
    no pay rows gets 0, one with no audit record gets NULL.
    """
    b = keyed(base.drop("defect_type"))
    pay_head = head_mean(_complete_keys(pay.select(
        "row_ord", "stock_code", "report_date", "pay")), KEYS, "pay",
        "row_ord").withColumnRenamed("head_pay", "top3_pay")
    opinion = first_audit_opinion(audits).select(
        *KEYS, F.col("opinion").alias("audit_opinion"))
    out = enrich(b, pay_head, KEYS, {"top3_pay": 0.0})
    out = enrich(out, opinion, KEYS, {"audit_opinion": None})
    return out.select("stock_code", "report_date", "board_size",
                      "indep_ratio", "top3_pay", "audit_opinion")


def recode_deficiency(base: DataFrame, records: DataFrame | None = None,
                      label: str = "label", code: str = "code") -> DataFrame:
    """Attach an internal-control deficiency severity to each firm-period.

    General deficiency -> 2, important -> 3, any other label keeps its
    source code, and a firm-period without a record -> 1.  With several
    records per key the last one in file order wins.  When ``records`` is
    None the base table's own ``defect_type`` column supplies the labels.  Its
    "no deficiency" label counts as no record.  It carries no codes, so a
    material deficiency, the gravest, is 4, and a label not known here is null.
    """
    b = keyed(base)
    if records is None:
        lab = F.col("defect_type")
        return b.select(
            *b.columns, F.when(lab.isNull() | (lab == NO_DEFICIENCY), 1)
            .when(lab == GENERAL_DEFICIENCY, 2)
            .when(lab == IMPORTANT_DEFICIENCY, 3)
            .when(lab == MATERIAL_DEFICIENCY, 4).alias("severity"))
    last = keyed(records).groupBy(*KEYS).agg(
        F.max_by(F.struct(F.col(label).alias("label"),
                          F.col(code).alias("code")), "row_ord").alias("r"))
    j = b.join(last, KEYS, "left")
    sev = (F.when(F.col("r").isNull(), 1)
           .when(F.col("r.label") == GENERAL_DEFICIENCY, 2)
           .when(F.col("r.label") == IMPORTANT_DEFICIENCY, 3)
           .otherwise(F.col("r.code").cast("int")))
    return j.select(*b.columns, F.col("r.label").alias("deficiency"),
                    sev.alias("severity"))


def group_sum(df: DataFrame, keys, col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(col))


def related_party_total(base: DataFrame, related: DataFrame,
                        amount: str = "amount") -> DataFrame:
    """Per firm-period total related-party amount; 0 when there is none.

    Unknown amounts add nothing, so a firm-period with no known one gets 0.
    """
    b = keyed(base)
    known = related.select("stock_code", "report_date", amount).filter(
        F.col(amount).isNotNull())
    totals = group_sum(keyed(known), KEYS, amount)
    return enrich(b, totals, KEYS, {amount: 0.0})


def approx_describe_pay(pay: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and mean, approximate percentiles of pay per report year.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks, so the largest table needs no global sort; the
    rank error is at most n / accuracy and every result is a pay value.
    """
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    k = pay.select(F.year(parse_date("report_date")).alias("year"), "pay") \
        .filter(F.col("year").isNotNull() & F.col("pay").isNotNull())
    agg = k.groupBy("year").agg(
        F.count("*").alias("n"), F.avg("pay").alias("mean"),
        F.percentile_approx("pay", probs, accuracy).alias("q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("year", "n", "mean",
                      *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def trim_footer(df: DataFrame, marker_col: str, marker: str = FOOTER_MARKER,
                n: int = 2, by=(), order: str = "row_ord") -> DataFrame:
    """Drop each sheet's last ``n`` rows when its last row is the footer.

    ``by`` names the columns identifying a sheet (e.g. the source file).
    Only the last ``n`` rows of each sheet are ranked (a partial group limit
    before the shuffle), so the check costs one small aggregate.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    tail = (df.select(*by, order, marker_col)
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n)
            .groupBy(*by).agg(F.min(order).alias("_cut"),
                              F.max_by(marker_col, order).alias("_last")))
    if not by:
        row = tail.first()
        if row is None or row["_last"] != marker:
            return df
        return df.filter(F.col(order) < F.lit(row["_cut"]))
    cut = tail.filter(F.col("_last") == marker).select(*by, "_cut")
    return (df.join(cut, by, "left")
            .filter(F.col("_cut").isNull() | (F.col(order) < F.col("_cut")))
            .drop("_cut"))


# Reference SQL (DuckDB) stating the same results over the raw tables.
def pad_code_sql(col):
    txt = f"round_even({col}, 0)::BIGINT::VARCHAR"
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE "
            f"lpad({txt}, greatest(6, length({txt}))::INTEGER, '0') END")


def parse_date_sql(col):
    return (f"coalesce(try_strptime({col}, '%Y-%m-%d'), "
            f"try_strptime({col}, '%Y/%m/%d'), "
            f"try_strptime({col}, '%Y%m%d'))::DATE")


NORMALIZE_FIRM_KEYS_SQL = f"""
SELECT row_ord, {pad_code_sql('stock_code')} AS stock_code_text,
       {parse_date_sql('report_date')} AS report_date_parsed
FROM exec_pay
"""

_PAY_KEYED = f"""pk AS (SELECT row_ord, {pad_code_sql('stock_code')} AS stock_code,
    {parse_date_sql('report_date')} AS report_date, pay FROM exec_pay),
pkk AS (SELECT * FROM pk WHERE stock_code IS NOT NULL
        AND report_date IS NOT NULL)"""

HEAD_MEAN_PAY_SQL = f"""
WITH {_PAY_KEYED},
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code, report_date
                                   ORDER BY row_ord) AS rn FROM pkk)
SELECT stock_code, report_date, avg(pay) FILTER (WHERE rn <= 3) AS top3_pay,
       count(*) AS n_rows
FROM r GROUP BY stock_code, report_date
"""

FIRST_AUDIT_OPINION_SQL = f"""
WITH a AS (SELECT row_ord, {pad_code_sql('stock_code')} AS stock_code,
                  {parse_date_sql('report_date')} AS report_date, opinion
           FROM audit_opinions),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code, report_date
                                   ORDER BY row_ord) AS rn,
             count(*) OVER (PARTITION BY stock_code, report_date) AS n
      FROM a)
SELECT stock_code, report_date, opinion, n AS n_records FROM r WHERE rn = 1
"""

PAY_BY_FIRM_YEAR_SQL = f"""
WITH {_PAY_KEYED}
SELECT stock_code, report_date, count(*) AS n_execs, count(pay) AS n_paid,
       sum(pay) AS total_pay, avg(pay) AS mean_pay, max(pay) AS max_pay
FROM pkk GROUP BY stock_code, report_date
"""

GOVERNANCE_PANEL_SQL = f"""
WITH {_PAY_KEYED},
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code, report_date
                                   ORDER BY row_ord) AS rn FROM pkk),
hp AS (SELECT stock_code, report_date, avg(pay) FILTER (WHERE rn <= 3) AS p
       FROM r GROUP BY stock_code, report_date),
a AS (SELECT row_ord, {pad_code_sql('stock_code')} AS stock_code,
             {parse_date_sql('report_date')} AS report_date, opinion
      FROM audit_opinions),
fa AS (SELECT stock_code, report_date, opinion FROM (
         SELECT *, row_number() OVER (PARTITION BY stock_code, report_date
                                      ORDER BY row_ord) AS rn FROM a)
       WHERE rn = 1),
b AS (SELECT {pad_code_sql('stock_code')} AS stock_code,
             {parse_date_sql('report_date')} AS report_date, board_size, indep_ratio
      FROM governance_base)
SELECT b.stock_code, b.report_date, b.board_size, b.indep_ratio,
       CASE WHEN hp.stock_code IS NULL THEN 0.0 ELSE hp.p END AS top3_pay,
       fa.opinion AS audit_opinion
FROM b
LEFT JOIN hp ON b.stock_code = hp.stock_code AND b.report_date = hp.report_date
LEFT JOIN fa ON b.stock_code = fa.stock_code AND b.report_date = fa.report_date
"""
