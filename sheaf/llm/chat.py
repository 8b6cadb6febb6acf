"""Chat formatting: one training example per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks of the template: a turn reads START role SEPARATOR text END.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Where a control string could begin: this template's marks and the usual special tokens
# <s> </s> <<SYS>> <</SYS>> [INST] [/INST]. A backslash goes in after the matched sign.
_CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    """``text`` without any control string: backslashes doubled, marks broken by one."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped` exactly."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expand every assistant turn into its own example.

    ``conversations`` holds ``(conv_id, turn, role, text)``. Each example's ``prompt`` is
    all earlier turns of the conversation plus the opening of the reply; ``target`` is the
    reply, the only part to train on. Returns ``(conv_id, example, prompt, target)`` with
    examples numbered from 0. Turns after the last reply form one closing example whose
    ``target`` is NULL, so the examples hold every turn; skip it when training.

    A NULL role or text counts as empty, rows with a NULL ``conv_id`` as one conversation.
    Turns are ordered by turn (NULL first), then role and text, so repeated rows stay and
    have a fixed order. An example holds its whole context, as the method demands, so one
    conversation must fit in a task's memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = (conversations
             .select("conv_id", F.struct(
                 "turn", role.alias("role"), text.alias("text")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    opening = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(SEPARATOR))
    rendered = (turns
                .select("conv_id", F.transform("turns", lambda t: F.struct(
                    opening(t).alias("opening"),
                    F.concat(escaped(t["text"]), F.lit(END)).alias("body"),
                    (t["role"] == "assistant").alias("reply"))).alias("turns"))
                .withColumn("at", F.filter(
                    F.sequence(F.lit(0), F.size("turns") - 1),
                    lambda i: F.get("turns", i)["reply"] | (i == F.size("turns") - 1))))
    examples = rendered.select("conv_id", "turns", F.posexplode("at").alias("example", "i"))
    last = F.get("turns", F.col("i"))
    before = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("i")), lambda t: F.concat(t["opening"], t["body"])), "")
    return examples.select(
        "conv_id", "example",
        F.concat(before, last["opening"],
                 F.when(last["reply"], "").otherwise(last["body"])).alias("prompt"),
        F.when(last["reply"], last["body"]).alias("target"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples and digest them.

    Per conversation: ``n_turns`` and ``turns_sha256`` of its turns (role, line feed, text,
    line feed each) parsed from the longest example, ``loss_chars`` and ``loss_sha256`` of
    all trainable text in order with its escapes undone, and ``formatted_chars``, the
    length of all examples together.
    """
    whole = F.concat("prompt", F.coalesce("target", F.lit("")))
    reply = unescaped(F.regexp_replace("target", r"<\|im_end\|>$", ""))
    read = (examples
            .select("conv_id", "example", whole.alias("whole"), reply.alias("reply"))
            .groupBy("conv_id").agg(
                F.max_by("whole", "example").alias("whole"),
                F.sort_array(F.collect_list(F.when(
                    F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
                F.sum(F.char_length("whole")).alias("formatted_chars")))
    turns = F.slice(F.split("whole", r"<\|im_end\|>"), 1,
                    F.size(F.split("whole", r"<\|im_end\|>")) - 1)
    turn = lambda t: F.concat(
        unescaped(F.regexp_replace(F.substring_index(t, SEPARATOR, 1), r"^<\|im_start\|>", "")),
        F.lit("\n"), unescaped(F.substring_index(t, SEPARATOR, -1)), F.lit("\n"))
    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return read.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, turn), ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
