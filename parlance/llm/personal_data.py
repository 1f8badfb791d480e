r"""Find and mask personal data: fixed shapes first, then what stands in their places.

Emails, IP addresses, payment cards and phone numbers have shapes of their
own. They are also the seeds for identifiers without a known shape: the two
words before a mention are its pattern, and patterns and mentioned values
form a graph that is scored in rounds. A pattern is trusted when it introduces
enough values known to be personal and hardly any that speak against it;
values that trusted patterns introduce become known in turn and support
further patterns.

A value without a shape says nothing by itself: it may be just what is to be
found. It speaks against a pattern when it mostly follows doubtful ones, which
introduce several values and hardly any known one, as "order number" does. A
doubtful pattern is never trusted, even if a few order numbers look like cards.

Everything is a column expression. The graph holds one row per different
(pattern, value) pair, so a phrase repeated a million times weighs once.

Defined results: a null or empty text has no spans; spans are code-point
positions, end exclusive; repeated rows are treated alike and add no support;
with no seeds nothing is discovered; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parlance.llm.columns import keeping_others
from parlance.llm.components import checkpointed

#: Kinds in reporting order. The guards ``(?:\G|(?<!...))`` and possessive
#: repeats only skip starts that cannot match; they change no result.
SHAPES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(SHAPES)
#: Values worth judging by context: runs of at least 6 letters, digits, - and _ with a digit near their start.
IDENTIFIER = r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]{0,20}[0-9])[0-9A-Za-z][0-9A-Za-z_-]{5,}+"
IDENTIFIER_DIGITS = 4

ROUNDS = 3
#: Different known values a pattern must introduce, and their least share among them and the values that speak against it.
#: A pattern with as many values is doubtful when all but that share of them are unknown.
MIN_SUPPORT, MIN_PRECISION = 5.0, 0.8
#: Most rows of discovered contexts sent to every task; beyond it they are joined by a shuffle.
BROADCAST_ROWS = 100_000

_NO_SPANS = "cast(array() as array<struct<start: int, end: int, value: string>>)"


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match, leftmost first, without overlaps."""
    start = F.struct(F.lit(0).alias("at"), F.expr(_NO_SPANS).alias("spans"))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pairs, start, step)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _before(text: Column, start: Column) -> Column:
    """The last two words before a position, in small letters."""
    left = F.substring(text, F.greatest(F.lit(1), start - 59), F.least(start, F.lit(60)))
    return F.lower(F.array_join(F.slice(F.concat(F.array(F.lit(""), F.lit("")), F.split(F.trim(F.regexp_replace(left, r"\s+", " ")), " ")), -2, 2), " "))


def with_mentions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_known`` (spans with a shape) and ``_unknown`` (identifiers without one).

    Both are arrays of (start, rank of the kind, end, value, pattern).
    """
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    guards = {"email": text.contains("@"), "ip": has_digit, "card": has_digit, "phone": has_digit & text.contains("+")}

    def mention(rank: int):
        return lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                                     span["value"].alias("value"), _before(text, span["start"]).alias("pattern"))

    found = docs.withColumns({f"_{kind}": F.when(guards[kind], _matches(text, shape)) for kind, shape in SHAPES.items()}
                             | {"_other": F.when(has_digit, _matches(text, IDENTIFIER))})
    def valid(kind: str) -> Column:
        return F.filter(F.coalesce(f"_{kind}", F.expr(_NO_SPANS)), lambda span: _valid(kind, span["value"]))

    known = F.array_sort(F.concat(*(F.transform(valid(kind), mention(rank)) for rank, kind in enumerate(KINDS))))
    marked = found.withColumn("_known", known)
    free = F.filter(F.coalesce("_other", F.expr(_NO_SPANS)), lambda span: (F.length(_digits(span["value"])) >= IDENTIFIER_DIGITS) & ~F.exists(
        "_known", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])))
    return marked.withColumn("_unknown", F.transform(free, mention(len(KINDS)))).drop("_other", *(f"_{kind}" for kind in KINDS))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, rank) of the patterns that introduce personal data, from rows of ``_known`` and ``_unknown``."""
    pairs = checkpointed(
        mentions.select(F.explode(F.concat("_known", "_unknown")).alias("m")).where("m.pattern not like ' %'")
        .groupBy("m.pattern", "m.value").agg(F.min("m.rank").alias("rank")))
    seeds = F.when(F.col("rank") < len(KINDS), 1.0).otherwise(0.0)
    scored = pairs.withColumn("belief", seeds)
    for turn in range(ROUNDS):
        patterns = checkpointed(scored.groupBy("pattern").agg(
            F.sum("belief").alias("support"), F.avg("belief").alias("share"), F.count("*").alias("n"),
            F.mode(F.when(F.col("rank") < len(KINDS), F.col("rank")), True).alias("kind")).where(F.col("n") >= MIN_SUPPORT))
        doubtful = F.col("share") <= 1 - MIN_PRECISION
        hopeful = patterns.where((F.col("support") >= MIN_SUPPORT) & ~doubtful).select("pattern", "support", "kind")
        introduced = scored.join(hopeful.select("pattern"), "pattern")
        opposed = checkpointed(
            introduced.where("belief = 0").select("value").distinct().join(pairs, "value")
            .join(patterns.where(doubtful).select("pattern", F.lit(1).alias("doubt")), "pattern", "left")
            .groupBy("value").agg(F.count("doubt").alias("doubts"), F.count("*").alias("n")).where("2 * doubts > n").select("value"))
        against = introduced.where("belief = 0").join(opposed, "value").groupBy("pattern").agg(F.count("*").alias("against"))
        precision = F.col("support") / (F.col("support") + F.coalesce("against", F.lit(0)))
        trusted = checkpointed(hopeful.join(against, "pattern", "left").withColumn("precision", precision).where(F.col("precision") >= MIN_PRECISION))
        if turn < ROUNDS - 1:
            believed = pairs.join(trusted, "pattern").join(opposed, "value", "left_anti").groupBy("value").agg(F.max("precision").alias("earned"))
            scored = pairs.join(believed, "value", "left").withColumn("belief", F.greatest(seeds, F.coalesce("earned", F.lit(0.0))))
    return trusted.where("kind is not null").select("pattern", F.col("kind").alias("rank"))


def with_spans(marked: DataFrame) -> DataFrame:
    """Rows of :func:`with_mentions` with ``_spans``: known spans and discovered ones as (start, rank, end), in order."""
    contexts = F.array_sort(F.array_distinct("_unknown.pattern"))
    finds = marked.select(contexts.alias("_contexts")).distinct()
    trusted = (
        finds.withColumn("pattern", F.explode("_contexts")).join(trusted_patterns(marked.select("_known", "_unknown")), "pattern")
        .groupBy("_contexts").agg(F.map_from_entries(F.collect_list(F.struct("pattern", "rank"))).alias("_trusted"))
    )
    trusted = checkpointed(trusted)
    small = trusted.count() <= BROADCAST_ROWS
    joined = marked.withColumn("_contexts", contexts).join(F.broadcast(trusted) if small else trusted, "_contexts", "left")

    def span(mention: Column, rank: Column) -> Column:
        return F.struct(mention["start"].alias("start"), rank.alias("rank"), mention["end"].alias("end"))

    known = F.transform("_known", lambda m: span(m, m["rank"]))
    found = F.transform("_unknown", lambda m: span(m, F.try_element_at("_trusted", m["pattern"])))
    found = F.filter(F.coalesce(found, F.array().cast("array<struct<start: int, rank: int, end: int>>")), lambda s: s["rank"].isNotNull())
    return joined.withColumn("_spans", F.array_sort(F.concat(known, found))).drop("_contexts", "_trusted")


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def _replace(marked: DataFrame, spans: str) -> DataFrame:
    """Replace the spans in column ``spans``; overlapping ones together, under the kind of the first."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        parts = F.concat(done["parts"], F.array(gap, F.element_at(names, span["rank"] + 1)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    walked = marked.withColumn("_walked", F.aggregate(spans, start, step))
    rest = F.substring(F.col("text"), F.col("_walked.at") + 1, F.length("text"))
    clean = F.concat(F.array_join("_walked.parts", ""), rest)
    return walked.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    A second look finds numbers that had run together with a neighbour, such
    as a card number right after an address.
    """
    def masked(rows: DataFrame) -> DataFrame:
        once = _replace(with_spans(with_mentions(rows)), "_spans").select(*rows.columns)
        return _replace(with_mentions(once), "_known").select(*rows.columns)

    return keeping_others(docs, masked)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    spans = with_spans(checkpointed(with_mentions(docs).drop("text")))
    counts = [F.expr(f"cast(size(filter(_known, m -> m.rank = {rank})) as long)").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(describe(F.col("_known")).cast("binary"), 256).alias("base_sha256"), describe(F.col("_spans")).alias("spans"))
