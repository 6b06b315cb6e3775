"""Chat formatting with one training example per assistant turn.

Turns are marked as ``<|im_start|>role``, a newline, the text and
``<|im_end|>``. Inside roles and texts every ``<|`` is written ``<\\|`` (one
more backslash than were there), so control strings that a user typed stay
plain text and can be restored exactly.

Each assistant turn becomes an example: all earlier turns as context, and only
that reply trainable. A conversation that doesn't end with an assistant turn
adds one example of the whole conversation with nothing trainable, so no turn
is lost.

Defined results: null roles and texts count as empty; turns with equal numbers
are ordered by role, then text, and null numbers come first; rows with a null
conversation id form one conversation; an empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_examples(turns: DataFrame) -> DataFrame:
    """Examples of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, target (the turn's place, from 1), formatted, and the
    trainable span of ``formatted``: loss_start (0-based) and loss_chars.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn), _by_turn).alias("turns"))
    marked = talks.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t.role == "assistant").alias("reply"),
            F.concat(F.lit(START), F.replace(escape(t.role), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n")).alias("head"),
            escape(t.text).alias("text"))).alias("turns"))
    last = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i).reply | (i == last))
    examples = marked.select("conv_id", "turns", F.explode(targets).alias("target")).select(
        "conv_id", "target", F.element_at("turns", F.col("target")).alias("goal"),
        F.array_join(F.transform(F.slice("turns", 1, F.col("target") - 1),
                                 lambda t: F.concat(t.head, t.text, F.lit(END))), "").alias("context"))
    return examples.select(
        "conv_id", "target",
        F.concat("context", "goal.head", "goal.text", F.lit(END)).alias("formatted"),
        (F.char_length("context") + F.char_length("goal.head")).cast("long").alias("loss_start"),
        F.when(F.col("goal.reply"), F.char_length("goal.text")).otherwise(0).cast("long").alias("loss_chars"))


def _by_turn(a: Column, b: Column) -> Column:
    def order(x: Column, y: Column, then: Column) -> Column:
        return F.when(x < y, -1).when(x > y, 1).otherwise(then)
    ties = order(a.role, b.role, order(a.text, b.text, F.lit(0)))
    return (F.when(a.turn.isNull() & b.turn.isNotNull(), -1)
            .when(a.turn.isNotNull() & b.turn.isNull(), 1).otherwise(order(a.turn, b.turn, ties)))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")
    bare = F.transform(parts, lambda x: F.substr(x, F.lit(len(START) + 1)))
    return F.transform(bare, lambda x: F.struct(
        unescape(F.replace(F.substring_index(x, "\n", 1), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(x, F.char_length(F.substring_index(x, "\n", 1)) + 2)).alias("text")))


def digests(examples: DataFrame) -> DataFrame:
    """What the examples hold, per conversation: its turns, and the text that is trained on.

    Everything is read back from the formatted texts and their trainable spans.
    """
    trained = unescape(F.substr("formatted", (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int")))
    whole = examples.select("conv_id", "target", "formatted", trained.alias("trained")).groupBy("conv_id").agg(
        F.max_by("formatted", "target").alias("longest"),
        F.array_sort(F.collect_list(F.struct("target", "trained"))).alias("parts"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"), F.count("*").alias("n_examples"))
    read = whole.select("conv_id", read_turns(F.col("longest")).alias("turns"), "formatted_chars", "n_examples",
                        F.array_join(F.transform("parts", lambda p: p.trained), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"), "n_examples")
