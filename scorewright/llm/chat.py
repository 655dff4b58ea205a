"""Format conversations for training and validate their turn order.

Long conversations are split into parts so they can be formatted in parallel. Each part is
summarized by its exit state for every possible entry state of the template's state machine.
Composing these summaries gives each part's start state. That step shuffles roles but not text, so
the text is shuffled only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm import frames, tasks
from scorewright.llm.chat_template import INSTRUCT, INVALID, START, ChatTemplate

_PART_KEY = ["conv_id", "part"]
_LAST_PART = 2**63 - 1
_MAX_BUFFERED_TURNS = 256
_FORMATTED_SCHEMA = (
    "conv_id long, position long, is_last boolean, state string, "
    "segments array<struct<text:string,loss:boolean>>"
)
_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean, complete boolean"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    part_turns: int = 4096,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Apply a chat template, returning one row per turn.

    The columns are ``conv_id``, ``position``, ``is_last``, ``state`` (after the turn) and
    ``segments``. Each segment has a ``text`` and a ``loss`` flag; concatenated in position order,
    they form the conversation. The state is ``invalid`` from the first out-of-order turn onwards,
    but no rows are dropped.

    Turns are sorted by turn number (nulls last), role and text. Null roles and texts are treated as
    empty, duplicate rows count as separate turns, and rows with a null id form one conversation.
    Other columns are ignored. Each part spans ``part_turns`` turn numbers; this setting does not
    affect the result.
    """
    df = turns.select(
        frames.as_column(id_col).cast("long"),
        frames.as_column(turn_col).cast("long"),
        frames.to_valid_text(role_col),
        frames.to_valid_text(text_col),
    ).toDF("conv_id", "turn", "role", "text")
    df = df.withColumn(
        "part", F.expr(f"coalesce(turn div {part_turns:d}, {_LAST_PART})")
    )

    roles = df.select(*_PART_KEY, "turn", "role").repartition(*_PART_KEY)
    summaries = tasks.map_rows(
        roles.sortWithinPartitions(*roles.columns).drop("turn"),
        partial(_summarize_parts, template),
        "conv_id long, part long, turns long, exits array<string>",
    )
    part_headers = tasks.map_rows(
        summaries.repartition("conv_id").sortWithinPartitions(*_PART_KEY),
        partial(_resolve_part_starts, template),
        "conv_id long, part long, state string, position long, goes_on boolean",
    )
    ordered = (
        df.unionByName(part_headers, allowMissingColumns=True)
        .repartition(*_PART_KEY)
        .sortWithinPartitions(
            *_PART_KEY, F.col("state").isNull(), "turn", "role", "text"
        )
    )
    ordered = ordered.select(*_PART_KEY, "state", "position", "goes_on", "role", "text")
    return tasks.map_rows(ordered, partial(_format_parts, template), _FORMATTED_SCHEMA)


def _summarize_parts(template: ChatTemplate, roles: Iterator[tuple]) -> Iterator[tuple]:
    for part_key, rows in groupby(roles, itemgetter(0, 1)):
        states, n_turns = list(template.transitions), 0
        for *_, role in rows:
            states, n_turns = [
                template.advance(state, role) for state in states
            ], n_turns + 1
        yield *part_key, n_turns, states


def _resolve_part_starts(
    template: ChatTemplate, summaries: Iterator[tuple]
) -> Iterator[tuple]:
    for conv_id, rows in groupby(summaries, itemgetter(0)):
        state, position = START, 0
        for (_, part, n_turns, exit_states), next_row in pairwise(chain(rows, [None])):
            if position or next_row:
                yield conv_id, part, state, position, next_row is not None
            state = dict(zip(template.transitions, exit_states)).get(state, INVALID)
            position += n_turns


def _format_parts(
    template: ChatTemplate, sorted_rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Format turns. Each part of a split conversation gets its start state from a header row."""
    for (conv_id, _), rows in groupby(sorted_rows, itemgetter(0, 1)):
        state, position, has_next_part = START, 0, False
        for (_, _, *header, role, text), next_row in pairwise(chain(rows, [None])):
            if role is None:
                state, position, has_next_part = header
                continue
            state = template.advance(state, role)
            segments = template.segments(role, text, is_first=position == 0)
            yield conv_id, position, not (next_row or has_next_part), state, segments
            position += 1


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations to check for lost, injected or incorrectly masked content.

    Returns one row per conversation: the turn count and the SHA-256 of the roles and texts, each
    followed by a newline; the code point count and SHA-256 of the unescaped text included in the
    loss; the formatted length; whether the turns are ``in_order``; and whether it is ``complete``.

    Short conversations whose rows are contiguous and ordered are audited map-side. The rest are
    shuffled and sorted. SHA-256 is sequential, so one task streams each of them a turn at a time.
    """
    turns = formatted.select(
        "conv_id", "position", "is_last", "state", "segments.text", "segments.loss"
    )
    schema = f"audit struct<{_AUDIT_SCHEMA}>, {turns.schema.toDDL()}"
    map_output = tasks.map_rows(turns, partial(_audit_map_side, template), schema)
    ordered = map_output.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return tasks.map_rows(
        ordered, partial(_audit_reduce_side, template), f"conv_id long, {_AUDIT_SCHEMA}"
    )


def _audit_map_side(template: ChatTemplate, turns: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, rows in groupby(turns, itemgetter(0)):
        buffered = list(islice(rows, _MAX_BUFFERED_TURNS))
        _, positions, is_last, *_ = zip(*buffered)
        if is_last[-1] and positions == tuple(range(len(buffered))):
            yield _audit_conversation(template, buffered), conv_id, *[None] * 5
        else:
            yield from ((None, *row) for row in chain(buffered, rows))


def _audit_reduce_side(
    template: ChatTemplate, sorted_rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (audit, conv_id), rows in groupby(sorted_rows, itemgetter(0, 1)):
        yield conv_id, *(
            audit.values() if audit else _audit_conversation(template, rows)
        )


def _audit_conversation(template: ChatTemplate, rows: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = total_chars = 0
    for *_, state, texts, loss_mask in rows:
        formatted = "".join(texts)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            template.unescape(text) for text, loss in zip(texts, loss_mask) if loss
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        total_chars = total_chars + len(formatted)
    flags = state != INVALID, state in template.final_states
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        total_chars,
        *flags,
    )
