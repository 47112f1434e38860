"""Chat formatting that reads back exactly: render, parse again, escape what conflicts.

A turn is rendered as ``### role: text`` and ends with a line ``</turn>``. A parser for this
grammar recovers roles and texts from the rendered text. Every control string inside a text gets
a backslash before it, which the parser takes off again, so no text holds what looks like a live
marker. All other text stays as written. Each turn is parsed again and compared with its source.
Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "### "
END = "\n</turn>\n"

#: A control string inside a text, with the backslashes before it.
_CONTROL = r"(\\*(?:###|</turn>))"


def render(role: Column, text: Column) -> Column:
    """A turn as it stands in the formatted text. Roles are URL-encoded, so they hold no colon."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit(": "), text, F.lit(END))


def escape(text: Column) -> Column:
    """Put one more backslash before every control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash from before every control string."""
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of structs of ``role`` and ``text``."""
    turns = F.split(formatted, END)
    return F.transform(
        F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(len(START) + 1)), ": ", 1)).alias("role"),
            unescape(F.substr(t, F.locate(": ", t) + 2)).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans that training learns from.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are ordered by ``turn`` (nulls first), ties by role and text, and repeated rows stay. Null
    roles and texts are empty, and bytes that are not UTF-8 are replaced. A turn that would not read
    back as it is raises an error. ``loss_spans`` holds the start (from 0) and length in ``formatted``
    of each text of ``learned_role``, without markers.
    """
    role, text = (F.make_valid_utf8(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("body", escape(F.col("text")))
    reads_back = parse(render(F.col("role"), F.col("body"))) == source
    rows = rows.withColumn("body", F.when(reads_back, F.col("body")).otherwise(F.raise_error(F.lit("A turn does not read back"))))
    rows = rows.withColumn("rendered", render(F.col("role"), F.col("body")))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("rendered")
    begin = before + F.length("rendered") - F.length("body") - len(END)
    span = F.when(F.col("role") == learned_role, F.struct(begin.alias("start"), F.length("body").cast("bigint").alias("length")))
    rows = rows.select("conv_id", F.row_number().over(order).alias("k"), "rendered", span.alias("span"))

    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("k", "rendered", "span"))).alias("turns"))
    spans = F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
    return grouped.select("conv_id", F.array_join(F.col("turns.rendered"), "").alias("formatted"), spans.alias("loss_spans"))


def learned_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss spans, as it was before escaping."""
    parts = F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(parts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What reads back from each formatted conversation: its turns and its learned text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
