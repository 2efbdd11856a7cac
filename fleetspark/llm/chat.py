"""Formatting conversations for training, with Spark expressions only.

A conversation becomes one text of blocks. Each block opens with its role, holds
the texts of all adjacent turns of that role and closes with an end mark:

    <|role|>user<|text|>first text<|next|>second text<|end|>

Marks start with ``<|``. Where a text or role has ``<|`` itself, a ``~`` is put
between the two (and one more where there are some already), so no text can
forge a mark, and taking one ``~`` out restores it. Turns of an assistant lie
under the loss mask: exactly their text, without any mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
#: Stands for a missing role; an escaped role cannot contain it.
NO_ROLE = "<|none|>"


def escape(col: Column) -> Column:
    return F.regexp_replace(col, r"<(~*)\|", "<~$1|")


def unescape(col: Column) -> Column:
    return F.regexp_replace(col, r"<~(~*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``formatted``, one row per conversation.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Turns are sorted by ``turn`` (null first), then role and text, so ties and
    repeated rows have a fixed order and all stay. A null text is empty; a null
    role is a role of its own. Rows with a null ``conv_id`` form one
    conversation. An empty table gives no rows. A conversation is held as one
    value, as its training text has to be.
    """
    turn = F.struct("turn", F.coalesce(escape(F.col("role")), F.lit(NO_ROLE)).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    role = lambda i: F.get("_turns", i).getField("role")
    # A block starts where the role changes, and ends before the next one starts.
    starts = F.filter(F.sequence(F.lit(0), F.size("_turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    blocked = ordered.withColumn("_starts", starts)
    ends = F.concat(F.slice("_starts", F.lit(2), F.size("_starts")), F.array(F.size("_turns")))
    blocked = blocked.withColumn("_blocks", F.arrays_zip(F.col("_starts").alias("start"), ends.alias("end")))

    def write(block: Column) -> Column:
        start = block.getField("start")
        joined = F.slice("_turns", start + 1, block.getField("end") - start)
        texts = F.array_join(F.transform(joined, lambda t: t.getField("text")), NEXT)
        return F.concat(F.lit(ROLE), role(start), F.lit(TEXT), texts, F.lit(END))

    return blocked.select("conv_id", F.array_join(F.transform("_blocks", write), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text, in_loss``, unescaped."""
    blocks = F.filter(F.split(formatted, r"<\|role\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.regexp_replace(F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block)), r"<\|end\|>$", "")
        name = F.when(role != NO_ROLE, unescape(role))
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(
            name.alias("role"), unescape(t).alias("text"), F.coalesce(name == "assistant", F.lit(False)).alias("in_loss")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """What training would read from ``conv_id, formatted``: turns, loss text and lengths, as counts and digests."""
    read = formatted.withColumn("_t", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("_t", lambda t: F.concat(
        F.coalesce(t.getField("role"), F.lit("")), F.lit("\n"), t.getField("text"), F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("_t", lambda t: t.getField("in_loss")), lambda t: t.getField("text")), "")
    return read.select("conv_id", F.size("_t").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
