"""Render each dialogue as ChatML once per participant, with that participant as the assistant.

The other participants become named users, and the loss mask covers only the assistant's tokens.
Each participant turn therefore contributes to the training loss exactly once.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from logwake.llm.arrays import Ragged
from logwake.llm.tasks import CHUNK_BYTES, Batches, Columns, map_batches
from logwake.llm.tokens import Encoder
from logwake.operators.joins import materialize_lookup
from logwake.operators.ordered import with_running_aggregates

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_EXAMPLE_SCHEMA = (
    "part long, speaker string, n_turns int, text string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "input_ids array<int>, loss_mask array<boolean>, n_tokens long, n_loss_tokens long"
)

_CHATML_MARKER_PATTERN = r"<\|(?=im_(?:start|end)\|>)"
_UNSAFE_NAME_CHARS_PATTERN = re.compile(r"[\s<>|]")


class _Turn(NamedTuple):
    speaker: str | None
    text: str
    ids: np.ndarray
    context: bool


def build_per_speaker_examples(
    turns: DataFrame,
    encoder: Encoder,
    speaker: str = "role",
    turns_per_part: int = 512,
    context_turns: int = 64,
) -> DataFrame:
    """Build one example per participant of each conversation (``conv_id``, ``turn``, ``text``).

    The ``speaker`` column identifies participants, but turns whose ``role`` is "system" remain
    system turns. Each example has the rendered ``text`` with ``loss_spans`` in code points, and
    ``input_ids`` with a ``loss_mask``. Both cover the assistant's messages and their end markers.
    The two ChatML markers use the first ids after the tokenizer's vocabulary. Markers that appear
    inside a message are escaped by inserting a space.

    A conversation of up to ``turns_per_part`` rows becomes ``part`` 0, regardless of its turn
    numbering. Longer conversations are split into consecutive parts of that size, each producing
    one example per speaker in that part. Later parts are prefixed with all earlier system turns and
    the preceding ``context_turns`` turns. This context is excluded from the loss and ``n_turns``.

    Turns with the same number are ordered by speaker and text, and exact duplicates are dropped.
    Null text is treated as empty, a null or blank speaker becomes "unknown", and rows with a null
    ``turn`` get a null ``part``. Rows with a null ``conv_id`` are dropped.
    """
    name = coalesce(
        nullif(trim(col(speaker).cast("string")), lit("")), lit(UNKNOWN_SPEAKER)
    )
    text = make_valid_utf8(coalesce("text", lit("")))
    message = struct(
        "turn",
        when(~lower("role").eqNullSafe(SYSTEM), name).alias("speaker"),
        regexp_replace(text, _CHATML_MARKER_PATTERN, "<| ").alias("text"),
    )
    messages = turns.where(isnotnull("conv_id")).select(
        "conv_id", isnotnull("turn").alias("numbered"), message.alias("message")
    )
    flagged_message = col("message").withField("context", col("context"))
    dialogues = (
        _split_into_parts(messages, turns_per_part, context_turns)
        .groupBy("conv_id", "numbered", "part")
        .agg(sort_array(collect_set(flagged_message)).alias("messages"))
        .select("conv_id", when(col("numbered"), col("part")).alias("part"), "messages")
    )
    schema = StructType(
        [dialogues.schema["conv_id"], *StructType.fromDDL(_EXAMPLE_SCHEMA)]
    )
    return map_batches(dialogues, partial(_render_batches, encoder=encoder), schema)


def _split_into_parts(
    messages: DataFrame, turns_per_part: int, context_turns: int
) -> DataFrame:
    """Assign each message a ``part`` and copy it to later parts that need it as ``context``."""
    unsplit_columns = {"part": lit(0).cast("long"), "context": lit(False)}
    long_convs = (
        messages.groupBy("conv_id").count().where(col("count") > turns_per_part)
    )
    long_convs = materialize_lookup(long_convs.select("conv_id"))
    if long_convs.isEmpty():
        return messages.withColumns(unsplit_columns)

    indexed = with_running_aggregates(
        messages.join(long_convs, "conv_id", "left_semi").distinct(),
        ["conv_id", "numbered"],
        ["message"],
        sums={"place": lit(1)},
        totals={"size": lit(1)},
    )
    position, size = col("place"), col("size")
    context_end = when(isnull("message.speaker"), size).otherwise(
        position + context_turns
    )
    first_part, last_part = (
        floor((n - 1) / turns_per_part) for n in (position, least(context_end, size))
    )
    exploded = indexed.withColumn("part", explode(sequence(first_part, last_part)))
    exploded = exploded.withColumn("context", col("part") > first_part).drop(
        "place", "size"
    )
    return (
        messages.join(long_convs, "conv_id", "left_anti")
        .withColumns(unsplit_columns)
        .unionByName(exploded)
    )


def _render_batches(batches: Batches, encoder: Encoder) -> Iterator[Columns]:
    renderer = _ChatRenderer(encoder)
    buffer, buffered_chars = [], 0
    for key, turns in _encode_dialogues(batches, encoder):
        speakers = (turn.speaker for turn in turns if turn.speaker and not turn.context)
        for speaker in dict.fromkeys(speakers):
            buffer.append(key | renderer.example(turns, speaker))
            buffered_chars += len(buffer[-1]["text"])
            if buffered_chars >= CHUNK_BYTES:
                yield _rows_to_columns(buffer)
                buffer, buffered_chars = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _encode_dialogues(
    batches: Batches, encoder: Encoder
) -> Iterator[tuple[dict, list[_Turn]]]:
    """Tokenize each batch's messages in one call, so all per-speaker examples reuse the ids."""
    for batch in batches:
        ids = iter(encoder.encode_all(batch["messages"].flatten().field("text")))
        for row in batch.to_pylist():
            messages = row.pop("messages")
            yield row, [
                _Turn(m["speaker"], m["text"], next(ids), m["context"])
                for m in messages
            ]


def _rows_to_columns(rows: list[dict]) -> Columns:
    columns = {name: [row[name] for row in rows] for name in rows[0]}
    for name in ("input_ids", "loss_mask"):
        columns[name] = Ragged.of_lengths(
            np.concatenate(columns[name]), columns["n_tokens"]
        )
    return columns


class _ChatRenderer:
    """Renders dialogue turns as a ChatML training example.

    Headers and messages are tokenized separately so that no token crosses a loss mask boundary.
    """

    def __init__(self, encoder: Encoder):
        start_id = encoder.tokenizer.get_vocab_size()
        self._opening = lru_cache(maxsize=10_000)(
            lambda header: np.array([start_id, *encoder.encode(header)], np.int32)
        )
        self._end = np.array([start_id + 1], np.int32)
        self._line_break = np.array(encoder.encode("\n"), np.int32)

    def example(self, turns: list[_Turn], assistant: str) -> dict:
        rendered_turns = []
        spans = []
        token_segments = []
        loss_flags = []
        offset = 0
        for turn in turns:
            is_target = turn.speaker == assistant and not turn.context
            header = self._header(turn.speaker, turn.speaker == assistant)
            prefix = f"{TURN_START}{header}"
            body = f"{turn.text}{TURN_END}"
            if is_target:
                spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
            rendered_turns.append(f"{prefix}{body}\n")
            offset += len(rendered_turns[-1])
            token_segments += (
                self._opening(header),
                turn.ids,
                self._end,
                self._line_break,
            )
            loss_flags += False, is_target, is_target, False
        mask = np.repeat(loss_flags, list(map(len, token_segments)))
        return {
            "speaker": assistant,
            "n_turns": sum(not turn.context for turn in turns),
            "text": "".join(rendered_turns),
            "loss_spans": spans,
            "input_ids": np.concatenate(token_segments, dtype=np.int32),
            "loss_mask": mask,
            "n_tokens": len(mask),
            "n_loss_tokens": np.count_nonzero(mask),
        }

    @staticmethod
    def _header(speaker: str | None, is_assistant: bool) -> str:
        if speaker is None:
            return f"{SYSTEM}\n"
        return (
            "assistant\n"
            if is_assistant
            else f"user name={_UNSAFE_NAME_CHARS_PATTERN.sub('_', speaker)}\n"
        )
