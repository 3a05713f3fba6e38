"""Chat formatting by perspective rotation: one training example per participant of a dialogue."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    floor,
    length,
    lit,
    min_by,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from docketflow.functions.columns import case_when, or_empty
from docketflow.llm.texts import has_word
from docketflow.operators.ordered import latest, position, with_running_scans

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_COLUMNS = ["turn", "speaker", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as ``<opener>role name=speaker``, a newline, the content and ``<closer>``.

    Only user messages have a name. The delimiters default to the ChatML special tokens.
    """

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        """Render the message header, which is always excluded from the loss."""
        name = concat(lit(" name="), regexp_replace(message["name"], r"\s+", "_"))
        return concat(lit(self.opener), message["role"], self._escaped(name), lit("\n"))

    def body(self, message: Column) -> Column:
        """Render the speaker's output: the message content and the end-of-turn token."""
        return concat(self._escaped(message["content"]), lit(self.closer))

    def _escaped(self, text: Column) -> Column:
        """Escape delimiters by inserting a space, so a speaker cannot inject a forged turn."""
        text = or_empty(text)
        for delimiter in (self.opener, self.closer):
            text = replace(text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
        return text


def render_speaker_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    max_turns: int | None = None,
    context_turns: int = 4,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render each dialogue once per participant, who is the assistant while others are named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column; others are ignored.
    The result has ``conv_id``, ``segment``, ``perspective`` (the participant), ``messages`` (each
    with ``role``, ``name`` and ``content``), the rendered ``text`` and its ``loss_mask``: the
    ``start`` and exclusive ``end`` offsets, in code points, of the participant's message bodies.

    By default, each dialogue must fit in one row and becomes segment 0. Set ``max_turns`` to split
    long dialogues into segments so that no task has to hold one in full. Later segments start with
    the active system prompt and the preceding ``context_turns`` turns, which are repeated as
    context but excluded from the loss. A segment is rendered only for participants who speak after
    that context, so every turn is still trained on exactly once.

    The ``system`` speaker keeps its role, and a null or blank speaker becomes the user ``unknown``.
    Neither is a participant. A segment with no participants is rendered once, with a null
    perspective and an empty mask. Null texts become empty, long texts are not truncated and rows
    are deduplicated. Turns sort nulls first, with ties broken by speaker and then text. Rows with
    a null ``conv_id`` form a single dialogue.
    """
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        when(has_word(speaker), col(speaker)).alias("speaker"),
        or_empty("text").alias("content"),
    )
    segments = (
        _collect_full_dialogues(normalized_turns)
        if max_turns is None
        else _cut(normalized_turns, max_turns, context_turns)
    )

    participants = F.filter(
        array_distinct("turns.speaker"), lambda name: name != SYSTEM_ROLE
    )
    examples = segments.withColumn("perspective", explode_outer(participants))
    examples = examples.withColumn(
        "messages", transform(concat("context", "turns"), _turn_to_message)
    )
    rendered = transform(
        "messages", lambda m: concat(template.header(m), template.body(m))
    )
    n_context_spans = size(
        F.filter("context.speaker", lambda name: name == col("perspective"))
    )
    loss_spans = F.filter(
        _assistant_spans("messages", template), lambda _, i: i >= n_context_spans
    )
    return examples.select(
        "conv_id",
        "segment",
        "perspective",
        "messages",
        array_join(rendered, "\n").alias("text"),
        loss_spans.alias("loss_mask"),
    )


def _collect_full_dialogues(turns: DataFrame) -> DataFrame:
    """Collect each dialogue's sorted ``turns`` into a single ``segment`` with empty ``context``."""
    sorted_turns = sort_array(collect_set(struct(*_TURN_COLUMNS)))
    dialogues = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    segment_cols = {"segment": lit(0).cast("long"), "context": F.slice("turns", 1, 0)}
    return dialogues.withColumns(segment_cols)


def _cut(turns: DataFrame, max_turns: int, context_turns: int) -> DataFrame:
    """Split dialogues into one row per ``segment``, with ``turns`` and preceding ``context``."""
    if not 0 <= context_turns <= max_turns > 0:
        raise ValueError(
            "expected 0 <= context_turns <= max_turns and at least one turn"
        )
    prompt = latest(when(col("speaker") == SYSTEM_ROLE, struct(*_TURN_COLUMNS)))
    numbered_df = with_running_scans(
        turns.distinct(), ["conv_id"], _TURN_COLUMNS, place=position(), prompt=prompt
    )
    first_segment, last_segment = (
        floor((col("place") - 1 + offset) / max_turns) for offset in (0, context_turns)
    )
    exploded_df = numbered_df.withColumn("own", first_segment).withColumn(
        "segment", explode(sequence(first_segment, last_segment))
    )

    def collect_turns(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct(*_TURN_COLUMNS))))

    # Avoid duplicating the system prompt when it is already the segment's first turn.
    leading_prompt = min_by(
        when(col("prompt") != struct(*_TURN_COLUMNS), col("prompt")), "place"
    )
    is_new_turn = col("segment") == col("own")
    segments = exploded_df.groupBy("conv_id", "segment").agg(
        concat(array_compact(array(leading_prompt)), collect_turns(~is_new_turn)).alias(
            "context"
        ),
        collect_turns(is_new_turn).alias("turns"),
    )
    return segments.filter(size("turns") > 0)


def _turn_to_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role_cases = [
        (speaker == SYSTEM_ROLE, SYSTEM_ROLE),
        (speaker == col("perspective"), "assistant"),
    ]
    role = case_when(role_cases, otherwise="user")
    name = when(role == "user", coalesce(speaker, lit(UNKNOWN_SPEAKER)))
    return struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def _assistant_spans(messages: str, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(template.header(message))
        end = start + length(template.body(message))
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", updated_spans).otherwise(
            acc["spans"]
        )
        return struct((end + len("\n")).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
