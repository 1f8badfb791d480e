r"""Lay conversations out as training text with a loss mask.

A formatted conversation is a row of turns::

    <|turn|>user<|text|>first message<|and|>second message<|end|>

Neighbouring turns of one role become one turn whose texts are kept apart by
``<|and|>``. Control strings inside texts are escaped (``\`` becomes ``\\``
and ``<|`` becomes ``<\|``), so no text can open or close a turn and every
conversation reads back exactly.

``loss_runs`` covers the formatted text from start to end with runs of
characters that are trained on or not; only assistant texts are.

Defined results: null texts and roles read back as empty ones; a null turn
number sorts first, and rows with equal numbers follow role and text;
repeated rows stay repeated turns; null conversation ids form one
conversation; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, AND, END = "<|turn|>", "<|text|>", "<|and|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merged(conversations: DataFrame) -> DataFrame:
    """``turns`` of (role, text) with neighbours of one role as one (role, texts) struct.

    The places where the role changes are found first, so that each text is
    copied once, however long the conversation.
    """
    changes = F.filter(F.transform("turns", lambda turn, i: F.when(
        (i == 0) | (F.get("turns", i - 1)["role"] != turn["role"]), i + 1)), lambda start: start.isNotNull())
    starts = conversations.withColumn("starts", changes)
    spans = F.arrays_zip(F.col("starts").alias("start"), F.concat(F.slice("starts", 2, F.size("turns")), F.array(F.size("turns") + 1)).alias("end"))
    return starts.withColumn("spans", spans).withColumn("turns", F.transform("spans", lambda span: F.struct(
        F.get("turns", span["start"] - 1)["role"].alias("role"),
        F.transform(F.slice("turns", span["start"], span["end"] - span["start"]), lambda turn: turn["text"]).alias("texts")))).drop("starts", "spans")


def _run(chars: Column | int, trained: Column | bool) -> Column:
    return F.struct((chars if isinstance(chars, Column) else F.lit(chars)).cast("int").alias("chars"),
                    (trained if isinstance(trained, Column) else F.lit(trained)).alias("trained"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_runs of every conversation in ``turns`` (conv_id, turn, role, text)."""
    texts = turns.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                         escape(F.coalesce("text", F.lit(""))).alias("text"))
    merged = _merged(texts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    return merged.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(TURN), t["role"], F.lit(TEXT), F.array_join(t["texts"], AND), F.lit(END))), "").alias("formatted"),
        F.flatten(F.transform("turns", lambda t: F.concat(
            F.array(_run(F.length(t["role"]) + len(TURN + TEXT), False)),
            F.flatten(F.transform(t["texts"], lambda text, i: F.array(
                _run(F.when(i > 0, len(AND)).otherwise(0), False), _run(F.length(text), t["role"] == TRAINED_ROLE)))),
            F.array(_run(len(END), False))))).alias("loss_runs"))


def read_turns(formatted: Column) -> Column:
    """The original (role, text) turns of a formatted conversation, in order."""
    whole = F.filter(F.split(formatted, r"<\|end\|>"), lambda block: block != "")
    return F.flatten(F.transform(whole, lambda block: F.transform(
        F.split(F.substring_index(block, TEXT, -1), r"<\|and\|>"),
        lambda text: F.struct(unescape(F.substring_index(F.substring_index(block, TEXT, 1), TURN, -1)).alias("role"),
                              unescape(text).alias("text")))))


def read_trained(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped.

    Runs are cut from the text at four bytes a character, where each is found
    without counting from the start. A leading character keeps the decoder
    from taking a text's first one for a byte order mark.
    """
    wide = F.encode(formatted, "UTF-32")
    start = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<string>)").alias("texts"), wide.alias("wide"))

    def text(done: Column, run: Column) -> Column:
        cut = F.concat(F.encode(F.lit("x"), "UTF-32"), F.substring(done["wide"], 4 * done["at"] - 3, 4 * run["chars"]))
        return F.substring(F.decode(cut, "UTF-32"), F.lit(2), run["chars"])

    walked = F.aggregate(loss_runs, start, lambda done, run: F.struct(
        (done["at"] + run["chars"]).alias("at"),
        F.when(run["trained"], F.concat(done["texts"], F.array(text(done, run)))).otherwise(done["texts"]).alias("texts"),
        done["wide"].alias("wide")))
    return unescape(F.array_join(walked["texts"], ""))


def digest(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what formatted conversations hold, read back from them."""
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_trained(F.col("formatted"), F.col("loss_runs")).alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
