"""Training text from conversation logs: fold the events of each message, then render the template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Openings and ends of turns, by role.  Other roles are written as [ROLE name] ... [/ROLE].
USER = ("[INST]", "[/INST]")
ASSISTANT = ("<s>", "</s>")
OTHER = ("[ROLE ", "[/ROLE]")
#: Put into a control string inside a text, after its first character, so that it ends no turn.
MARK = "\u2060"
_CONTROL = (("<", "/?s>"), (r"\[", r"(?:/?INST\]|/ROLE\]|ROLE )"))
#: Messages of a conversation that are rendered together before the parts are joined.
PART = 256


def escape(text: Column) -> Column:
    """Break control strings with one more mark each; ``unescape`` takes exactly that mark out."""
    return F.regexp_replace(text, "|".join(f"(?<={start})(?={MARK}*{rest})" for start, rest in _CONTROL), MARK)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "|".join(f"(?<={start}){MARK}(?={MARK}*{rest})" for start, rest in _CONTROL), "")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of logged conversations.

    ``events`` has ``conv_id``, ``seq`` (order of the log), ``message`` (position in the
    conversation), ``kind``, ``role`` and ``text``.  ``message`` and ``edit`` set the text,
    ``delta`` appends to it, and ``regenerate`` starts it anew and removes the later messages
    logged before it.  NULL kinds count as ``message``, NULL texts as empty.  An edit without a
    role keeps the earlier one.  Events of equal ``seq`` are taken by kind, role and text.
    """
    kind = F.coalesce("kind", F.lit("message"))
    log = Window.partitionBy("conv_id", "message").orderBy("seq", "kind", "role", "text")
    resets = F.sum(F.when(F.col("kind") != "delta", 1).otherwise(0)).over(log.rowsBetween(Window.unboundedPreceding, 0))
    last_reset = F.max("resets").over(Window.partitionBy("conv_id", "message"))
    regenerated = F.when(F.col("kind") == "regenerate", F.col("seq"))
    folded = (
        events.select("conv_id", "seq", "message", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("resets", resets)
        .withColumn("order", F.row_number().over(log))
        .withColumn("current", F.col("resets") == last_reset)
        .groupBy("conv_id", "message")
        .agg(
            F.max_by("role", F.when(F.col("role").isNotNull(), F.col("order"))).alias("role"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.when(F.col("current"), F.struct("order", "text")))), lambda e: e["text"]), ""
            ).alias("text"),
            F.max("seq").alias("last_seq"),
            F.max(regenerated).alias("regenerated"),
        )
    )
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        folded.withColumn("cut", F.max("regenerated").over(earlier))
        .where(F.col("cut").isNull() | (F.col("last_seq") > F.col("cut")))
        .select("conv_id", "message", "role", "text")
    )


def turns_as_messages(turns: DataFrame) -> DataFrame:
    """A log of whole turns (``conv_id``, ``turn``, ``role``, ``text``) as events of one message each.

    Rows that share a turn, repeated rows included, stay messages of their own, by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("long").alias("message"), F.lit("message").alias("kind"), "role", "text"
    ).withColumn("seq", F.col("message"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``pieces`` with the loss mask.

    ``pieces`` are the parts of ``formatted`` in order, each with ``loss``: true for the texts of
    assistant turns only.  NULL roles are rendered as the role ``""``.  Control strings inside
    texts and role names are escaped.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    piece = lambda value, loss: F.struct(value.alias("text"), F.lit(loss).alias("loss"))
    turn = (
        F.when(role == "user", F.array(piece(F.concat(F.lit(USER[0]), text, F.lit(USER[1])), False)))
        .when(role == "assistant", F.array(piece(F.lit(ASSISTANT[0]), False), piece(text, True), piece(F.lit(ASSISTANT[1]), False)))
        .otherwise(
            F.array(piece(F.concat(F.lit(OTHER[0]), F.hex(F.encode(role, "UTF-8")), F.lit("]"), text, F.lit(OTHER[1])), False))
        )
    )
    in_order = lambda column, value: F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(column, value))), lambda x: x[value]))
    parts = (
        messages.select("conv_id", "message", F.expr(f"message div {PART}").alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(in_order("message", "turn").alias("pieces"))
    )
    return (
        parts.groupBy("conv_id")
        .agg(in_order("part", "pieces").alias("pieces"))
        .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")
    )


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of structs of ``role`` and ``text``."""
    whole = F.regexp_extract_all(
        formatted, F.lit(r"(?s)(\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE [0-9A-F]*\].*?\[/ROLE\])"), F.lit(1)
    )

    def turn(t: Column) -> Column:
        inner = lambda start, end: unescape(F.substring(t, F.lit(start + 1), F.length(t) - start - end))
        name = F.regexp_extract(t, r"^\[ROLE ([0-9A-F]*)\]", 1)
        text = F.substring(t, F.length(name) + len(OTHER[0]) + 2, F.length(t) - F.length(name) - len(OTHER[0]) - 1 - len(OTHER[1]))
        struct = lambda role, value: F.struct(role.alias("role"), value.alias("text"))
        return (
            F.when(t.startswith(USER[0]), struct(F.lit("user"), inner(len(USER[0]), len(USER[1]))))
            .when(t.startswith(ASSISTANT[0]), struct(F.lit("assistant"), inner(len(ASSISTANT[0]), len(ASSISTANT[1]))))
            .otherwise(struct(F.decode(F.unhex(name), "UTF-8"), unescape(text)))
        )

    return F.transform(whole, turn)
