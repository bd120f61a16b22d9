"""Convert a multi-speaker conversation into one training sample per participant.

In each sample, the participant's turns get the assistant role and contribute to the loss. All other
participants become named users. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.joins import join_lookup
from pedalcast.operators.ranking import with_running_totals
from pedalcast.operators.sizing import materialize_with_size

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiter tokens and the replacement used when they appear in message content.

    The format is ``<start><role>[ name=<speaker>]\\n<content><end>\\n``. Defaults follow ChatML.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    defused: str = "\N{REPLACEMENT CHARACTER}"

    def content(self, text: Column) -> Column:
        """Replace delimiter tokens in the text so they cannot be parsed as message boundaries."""
        for delimiter in (self.start, self.end):
            text = F.replace(text, F.lit(delimiter), F.lit(self.defused))
        return text

    def header(self, message: Column) -> Column:
        """Render the message header: start token, role and optional speaker name."""
        name = F.regexp_replace(self.content(message["name"]), r"\s+", "_")
        speaker = F.concat_ws(" name=", message["role"], name)
        return F.concat(F.lit(self.start), speaker, F.lit("\n"))

    def render(self, message: Column) -> Column:
        """Render a complete message: header, content and end token."""
        return F.concat(
            self.header(message), message["content"], F.lit(self.end + "\n")
        )


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**20,
    part_turns: int = 1024,
) -> DataFrame:
    """Render the ``text`` of each ``conv_id`` in ``turn`` order, once per participant.

    Returns ``conv_id``, ``part``, ``perspective`` (the participant), ``messages`` (structs of
    ``role``, ``name``, ``content`` and the loss mask ``train``), the rendered ``text``, and
    ``loss_spans``: the ``start`` and ``end`` of each assistant message's content and end token, as
    zero-based code point offsets. The ``system`` speaker keeps its role and is not a participant.

    A conversation is a single part, numbered 0, unless it exceeds ``part_turns`` turns or roughly
    ``part_chars`` characters. Longer ones are split at turn boundaries, and each part is rendered
    once per participant in that part. This keeps a task from holding an unbounded conversation,
    and every turn is still trained on exactly once.

    A turn with a null speaker is an unnamed user message in every sample. Null text is treated as
    empty, and a long turn is never split. Null turn numbers sort last, ties are broken by speaker
    and then text, and duplicate rows count once. Rows with a null ``conv_id`` form one
    conversation. Empty input and parts with no participants produce no rows. Other columns are
    ignored.
    """
    normalized = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order_by = ["unnumbered", "turn", "speaker", "text"]
    conversations = (
        _assign_parts(normalized, order_by, part_chars, part_turns)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set(F.struct(*order_by))).alias("turns"))
    )
    participants = F.array_remove(
        F.array_compact(F.array_distinct("turns.speaker")), SYSTEM
    )
    samples = conversations.withColumn("perspective", F.explode(participants))
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, F.col("perspective"), template)
    )
    samples = samples.select(
        "conv_id", "part", "perspective", messages.alias("messages")
    )
    return samples.select(
        "*",
        F.array_join(
            F.transform("messages", lambda msg: template.render(msg)), ""
        ).alias("text"),
        _loss_spans(F.col("messages"), template).alias("loss_spans"),
    )


def _assign_parts(
    df: DataFrame, order_by: list[str], part_chars: int, part_turns: int
) -> DataFrame:
    """Assign a ``part`` number to each turn. Only oversized conversations need a distributed sort."""
    # Weight each turn by its share of the character limit or the turn limit, whichever is larger.
    weight = F.greatest(F.length("text").cast("long") * part_turns, F.lit(part_chars))
    capacity = part_chars * part_turns
    df = df.withColumns({"key": F.xxhash64("conv_id"), "weight": weight})
    size_flags = df.groupBy("key").agg((F.sum("weight") > capacity).alias("long"))
    oversized_keys, lookup_size = materialize_with_size(size_flags.filter("long"))
    unsplit = df.withColumn("part", F.lit(0).cast("long"))
    if lookup_size == 0:
        return unsplit

    flagged = join_lookup(unsplit, oversized_keys, ["key"], order_by, size=lookup_size)
    cumulative = with_running_totals(
        flagged.filter("long").distinct(), ["conv_id"], order_by, ["weight"]
    )
    split = cumulative.withColumn(
        "part", F.expr(f"(weight_so_far - weight) DIV {capacity}")
    )
    return flagged.filter("long IS NULL").unionByName(split.select(*flagged.columns))


def _build_message(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(perspective)
    is_system = turn["speaker"].eqNullSafe(SYSTEM)
    return F.struct(
        F.when(is_assistant, ASSISTANT)
        .when(is_system, SYSTEM)
        .otherwise(USER)
        .alias("role"),
        F.when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
        template.content(turn["text"]).alias("content"),
        is_assistant.alias("train"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(template.header(message))
        end = start + F.length(message["content"]) + len(template.end)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message["train"], F.array_append(acc["spans"], span))
        return F.struct(
            (end + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
