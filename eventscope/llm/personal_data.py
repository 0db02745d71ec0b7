"""Personal data found by fixed patterns, then by the contexts they occur in.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed form
are the seeds.  The words that precede seeds are lexical patterns ("call me
at"), and every pattern also precedes other strings that look like identifiers
but have another form.  Patterns and strings form a graph, which is scored in
turns: a pattern is worth the share of its strings that are personal data of a
kind, a string the mean worth of its patterns.  Strings that only well-supported
patterns introduce are reported with the seeds.

Everything is built-in SQL functions; the graph holds one weighted edge per
pattern and string, so a frequent pattern is combined before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.sources.sinks import save_table
from eventscope.sources.tables import table_path

# In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep each search linear in the text;
# \G lets a match begin where the one before it ended.
_MAIL_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)"
SEEDS = {
    "email": _MAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                           r"(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # a whole run of digits and single separators, if it has 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+"
            r"(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Strings that may be identifiers: six characters or more, with a digit or @.
CANDIDATE = r"(?<!\S)(?=\S*[0-9@])[^\s\"',;]{6,}+"
# Positions are summed within blocks of so many matches.
BLOCK = 64

TURNS = 3
# A pattern needs so many distinct strings, and a string so high a score.
MIN_SUPPORT = 5
MIN_SCORE = 0.8


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part)


def _running_sums(lengths: Column) -> Column:
    """Sum of the lengths up to and including each one.

    Whole blocks are summed first, so that a length is added within its block
    only and not for every match after it.
    """
    first = F.lit(0)

    def within(lengths):
        last = F.floor((F.size(lengths) - 1) / BLOCK).cast("int")
        totals = F.transform(F.sequence(first, last), lambda k: _sum(
            F.slice(lengths, k * BLOCK + 1, F.lit(BLOCK))))
        starts = _bind(totals, lambda totals: F.transform(
            totals, lambda _, k: _sum(F.slice(totals, F.lit(1), k))))
        return _bind(starts, lambda starts: F.transform(
            lengths, lambda _, i: F.get(starts, F.floor(i / BLOCK).cast("int"))
            + _sum(F.slice(lengths, i - i % BLOCK + 1, i % BLOCK + 1))))

    return _bind(lengths, lambda lengths: F.when(
        F.size(lengths) > 0, within(lengths)).otherwise(lengths))


def _last_words(before: Column) -> Column:
    """The last two words of a text, without case, digits and signs."""
    def words(text):
        return F.split(F.trim(F.regexp_replace(
            F.lower(text), r"[^\p{L}]+", " ")), " ")

    def last(words):
        return F.array_join(F.slice(
            words, -F.least(F.size(words), F.lit(2)), 2), " ")

    # Three words in the end of a text show that its last two are whole.
    return _bind(words(F.right(before, F.lit(60))), lambda near: F.when(
        F.size(near) > 2, last(near)).otherwise(_bind(words(before), last)))


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of start, end, value and the words before.

    Positions follow from the lengths of the matches and of the text between.
    """
    def locate(parts):
        lengths = F.transform(parts["found"], lambda value, i: F.char_length(
            value) + F.char_length(F.get(parts["between"], i)))
        return _bind(_running_sums(lengths), lambda ends: F.transform(
            parts["found"], lambda value, i: F.struct(
                (F.get(ends, i) - F.char_length(value)).alias("start"),
                F.get(ends, i).alias("end"), value.alias("value"),
                _last_words(F.get(parts["between"], i)).alias("pattern"))))

    return _bind(F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.split(text, pattern).alias("between")), locate)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn check."""
    digits = F.split(F.reverse(_digits(value)), "")

    def add(total, i):
        digit = F.element_at(digits, i + 1).cast("int") * (i % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(_digits(value)) - 1),
                       F.lit(0), add) % 10 == 0


def _octets(value: Column) -> Column:
    """Whether all four parts of a value are at most 255."""
    def small(part):
        part = F.regexp_replace(part, "^0+", "")
        return (F.char_length(part) <= 3) & (
            F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
    return F.forall(F.split(value, r"\."), small)


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": _octets,
    "card": _luhn,
    "phone": lambda value: F.char_length(_digits(value)).between(9, 15),
}
# A string that any text with such a match contains.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}


def find_seeds(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, one array of spans per kind, and ``candidates``.

    ``row`` tells rows with equal ids apart once the result is stored.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string,"
                          "pattern:string>>")
    digit = F.col("text").rlike("[0-9]")
    rows = docs.select("doc_id", text.alias("text")).withColumn("digit", digit)
    columns = []
    for kind in KINDS:
        present = F.col("digit") if kind != "email" else F.lit(True)
        if kind in _NEEDED:
            present &= F.contains("text", F.lit(_NEEDED[kind]))
        spans = F.filter(_located(F.col("text"), SEEDS[kind]),
                         lambda span: _VALID[kind](span["value"]))
        columns.append(F.when(present, spans).otherwise(none).alias(kind))
    present = F.col("digit") | F.contains("text", F.lit("@"))
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       *columns, F.when(present, _located(
        F.col("text"), CANDIDATE)).otherwise(none).alias("candidates"))


def mentions(seeds: DataFrame) -> DataFrame:
    """One row per seed, and per candidate that touches no seed.

    ``(row, kind, start, end, value, pattern)``; ``kind`` is null for
    candidates.
    """
    parts = [seeds.select("row", F.lit(kind).alias("kind"), F.inline(kind))
             for kind in KINDS]
    parts.append(seeds.select("row", F.lit(None).cast("string").alias("kind"),
                              F.inline("candidates")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    text = Window.partitionBy("row")
    seed = F.col("kind").isNotNull()
    reached = F.max(F.when(seed, F.col("end"))).over(text.orderBy("start"))
    ahead = F.min(F.when(seed, F.col("start"))).over(
        text.orderBy(F.desc("start")))
    return rows.withColumn("reached", reached).withColumn(
        "ahead", ahead).filter(
        seed | (F.coalesce(F.col("reached") <= F.col("start"), F.lit(True))
                & F.coalesce(F.col("ahead") >= F.col("end"), F.lit(True)))
    ).drop("reached", "ahead").filter("pattern != ''")


def discover(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Candidates that patterns show to be personal data, with their kind.

    Returns ``(value, kind)``.  A seed keeps score 1 for its own kind; a
    candidate starts at 0.
    """
    edges = save_table(spark, found.groupBy("pattern", "value", "kind").agg(
        F.count("*").alias("n")), "identifier_edges")
    support = edges.groupBy("pattern").agg(
        F.countDistinct("value").alias("support")).filter(
        F.col("support") >= MIN_SUPPORT)
    edges = edges.join(support, "pattern")
    seeds = edges.filter("kind IS NOT NULL").select(
        "pattern", "value", "kind", F.lit(1.0).alias("score"))
    others = edges.filter("kind IS NULL").select("pattern", "value", "support")
    scores = None
    for _ in range(TURNS):
        scored = seeds if scores is None else seeds.unionByName(
            others.join(scores, "value").select(
                "pattern", "value", "kind", "score"))
        worth = scored.groupBy("pattern", "kind").agg(
            F.sum("score").alias("total")).join(support, "pattern").select(
            "pattern", "kind", (F.col("total") / F.col("support"))
            .alias("worth"))
        patterns = others.groupBy("value").agg(F.count("*").alias("patterns"))
        scores = save_table(spark, others.join(worth, "pattern").groupBy(
            "value", "kind").agg(F.sum("worth").alias("sum")).join(
            patterns, "value").select("value", "kind", (
                F.col("sum") / F.col("patterns")).alias("score")),
            "identifier_scores")
    return scores.filter(F.col("score") >= MIN_SCORE).groupBy("value").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(
        ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns per row of ``docs``: ``doc_id``, one array of seed spans per kind
    and ``discovered``, an array of ``(kind, start, end, value)``.  Positions
    count characters and ends are exclusive.  A null or empty text has no
    spans.  Other columns are not read.
    """
    seeds = save_table(spark, find_seeds(docs), "identifier_seeds")
    found = mentions(seeds)
    values = discover(spark, found)
    new = found.filter("kind IS NULL").drop("kind").join(
        values, "value").groupBy("row").agg(F.sort_array(F.collect_set(
            F.struct("kind", "start", "end", "value"))).alias("discovered"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,"
                          "value:string>>")
    return seeds.drop("candidates").join(new, "row", "left").withColumn(
        "discovered", F.coalesce("discovered", none)).drop("row")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in ``documents``."""
    found = find_personal_data(spark, spark.read.parquet(
        table_path(tables_dir, "documents")))
    base = F.concat(*[_listed(kind, F.col(kind)) for kind in KINDS])
    every = F.concat(*[_listed(kind, F.array_sort(F.concat(
        F.transform(kind, lambda s: F.struct(s["start"].alias("start"),
                                             s["end"].alias("end"))),
        F.transform(F.filter("discovered", lambda s:
                             s["kind"] == kind),
                    lambda s: F.struct(s["start"].alias("start"),
                                       s["end"].alias("end"))))))
        for kind in KINDS])
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}")
                    for kind in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(every, ",").alias("spans"))
