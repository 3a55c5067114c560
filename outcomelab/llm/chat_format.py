r"""Chat formatting: every assistant turn becomes a training example of its own.

An example holds all turns before the reply as context and the reply as its target;
only the target lies under the loss mask, so each reply is trained on exactly once.
What follows the last reply, or a conversation without one, is kept as a closing
example with nothing to train on.

A turn is written as ``<|im_start|>``, the role, a line break, the text,
``<|im_end|>`` and a line break.  Control strings inside a text are broken up by a
backslash after their first character (and one more where there are some already),
which :func:`unescape` takes back exactly.

Defined cases: a null text is empty; a null role is an empty string; turns are
ordered by turn, then role, then text, so repeated turns have one order; a null
conversation id is a conversation; an empty table gives an empty result.  Only the
four named columns are read, so others never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string.
_TAILS = (r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``formatted``, ``loss_start``, ``loss_end``, ``is_last``.

    The mask covers ``formatted[loss_start:loss_end]``, in code points; it is empty for a closing example.
    """
    written = turns.select(
        "conv_id", F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    conversations = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    parts = conversations.select("conv_id", F.transform("said", lambda t: F.struct(
        t["role"].alias("role"),
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("parts"))
    targets = F.expr("""
        filter(sequence(1, size(parts)), i -> parts[i - 1].role = 'assistant' OR i = size(parts))""")
    each = parts.select("conv_id", "parts", F.size("parts").alias("n_parts"), F.posexplode(targets).alias("example", "upto"))
    built = each.select(
        "conv_id", "example", (F.col("upto") == F.col("n_parts")).alias("is_last"),
        F.expr("parts[upto - 1]").alias("target"),
        F.expr(f"""array_join(transform(slice(parts, 1, upto - 1),
                   p -> concat(p.head, p.body, '{END}\n')), '')""").alias("context"))
    reply = F.col("target.role") == "assistant"
    start = F.length("context") + F.length("target.head")
    return built.select(
        "conv_id", "example",
        F.concat("context", "target.head", "target.body", F.lit(END + "\n")).alias("formatted"),
        start.alias("loss_start"),
        F.when(reply, start + F.length("target.body")).otherwise(start).alias("loss_end"),
        "is_last")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    ending = len(END) + 1
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(p.substr(F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - ending)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from the formatted text."""
    examples = format_conversations(turns)
    masked = F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    back = examples.select(
        "conv_id", F.struct("example", unescape(masked).alias("text")).alias("loss"),
        F.length("formatted").cast("long").alias("chars"),
        F.when(F.col("is_last"), read_turns(F.col("formatted"))).alias("turns"))
    joined = back.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["text"]), "").alias("loss"),
        F.first("turns", ignorenulls=True).alias("turns"), F.sum("chars").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return joined.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
