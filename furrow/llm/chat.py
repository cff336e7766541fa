"""Convert multi-speaker dialogues into training chats, one per speaker.

Only built-in Spark functions are used, and the text is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.session import configure_session, materialize

SYSTEM, UNKNOWN = "system", "unknown"
SEGMENT_TURNS = 1024

_MESSAGES_TYPE = (
    "array<struct<turn: bigint, speaker: string, role: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as ``opening``, a role line, the content, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def header(self, role: Column, speaker: Column) -> Column:
        """Return the message header. User headers include a name to distinguish speakers."""
        name = F.regexp_replace(self.defused(speaker), r"\s", "_")
        label = F.when(role == "user", F.concat(F.lit("user name="), name)).otherwise(
            role
        )
        return F.concat(F.lit(self.opening), label, F.lit("\n"))

    def body(self, content: Column) -> Column:
        """Return the escaped content and closing marker, the part that a model generates."""
        return F.concat(self.defused(content), F.lit(self.closing))

    def defused(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_participant_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``role`` identifies a turn's speaker, and the other participants become named users. ``system``
    turns keep their role and have no perspective, so a system-only conversation produces no rows.
    A null role becomes the speaker ``unknown``, null text becomes empty, and rows with a null
    ``conv_id`` form one conversation. Ties in ``turn`` are broken by speaker and text, and
    identical rows are deduplicated. Other columns are ignored.

    To bound row size, conversations are split into segments of ``segment_turns`` turn numbers, plus
    one segment for null turn numbers. A segment with over twice that many rows, which requires
    duplicate turn numbers, is split by turn and then into parts. Every segment is rendered from
    every perspective.

    Args:
        turns: A DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns:
        ``conv_id``, ``perspective``, ``first_turn`` and ``part``, which identify and order the
        rows; the rendered ``text``; ``messages``, with each message's role and span in the text;
        and ``mask``, the loss mask, which lists the spans of the assistant's messages. A span is
        the zero-based character range ``[start, end)`` and covers the content and the closing
        marker.
    """
    configure_session(turns.sparkSession)
    cleaned_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    segmented_turns = _with_segment(cleaned_turns, segment_turns)
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "speaker", "text")))
    segments = segmented_turns.groupBy("segment").agg(sorted_turns.alias("turns"))

    participant_turns = cleaned_turns.filter(F.col("speaker") != SYSTEM)
    participants = participant_turns.select(
        "conversation", F.col("speaker").alias("perspective")
    ).distinct()
    segment_keys = segmented_turns.select("segment", "conversation").distinct()
    perspectives = join_lookup(segment_keys, participants, ["conversation"], "inner")
    return _render_chats(segments.join(perspectives, "segment"), template)


def _with_segment(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add the ``segment`` key. Join keys are wrapped in structs for null-safe equality."""
    segment_number = F.floor(F.col("turn") / segment_turns).alias("number")
    turns = turns.withColumn("stretch", F.struct("conversation", segment_number))
    oversized = materialize(
        turns.groupBy("stretch").count().filter(F.col("count") > 2 * segment_turns)
    )
    part = F.pmod(F.xxhash64("speaker", "text"), F.ceil(F.col("count") / segment_turns))
    segment = F.struct(
        "stretch",
        F.when(F.col("count").isNotNull(), F.col("turn")).alias("turn"),
        F.coalesce(part, F.lit(0)).alias("part"),
    )
    return turns.join(oversized, "stretch", "left").withColumn("segment", segment)


def _render_chats(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = F.when(speaker == F.col("perspective"), "assistant").when(
            speaker == SYSTEM, SYSTEM
        )
        role = role.otherwise("user")
        header = template.header(role, speaker)
        body = template.body(turn["text"])
        fields = {"turn": turn["turn"], "speaker": speaker, "role": role}
        return _named_struct(**fields, header=header, body=body)

    def append_span(spans: Column, message: Column) -> Column:
        header_start = F.coalesce(
            F.try_element_at(spans, F.lit(-1))["end"] + 1, F.lit(0)
        )
        start = header_start + F.length(message["header"])
        fields = {name: message[name] for name in ("turn", "speaker", "role")}
        return F.array_append(
            spans,
            _named_struct(**fields, start=start, end=start + F.length(message["body"])),
        )

    message_texts = F.transform(
        "worded",
        lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
    )
    chats = segments.withColumn("worded", F.transform("turns", render_turn)).select(
        "conversation.conv_id",
        "perspective",
        F.col("turns")[0]["turn"].alias("first_turn"),
        "segment.part",
        F.array_join(message_texts, "").alias("text"),
        F.aggregate("worded", F.array().cast(_MESSAGES_TYPE), append_span).alias(
            "messages"
        ),
    )
    assistant_messages = F.filter(
        "messages", lambda message: message["role"] == "assistant"
    )
    mask = F.transform(
        assistant_messages,
        lambda message: _named_struct(start=message["start"], end=message["end"]),
    )
    return chats.withColumn("mask", mask)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))
