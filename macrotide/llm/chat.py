"""Chat template rendering for conversations, with round-trip validation against the template's grammar.

::

    conversation := turn*
    turn         := "<|im_start|>" field "\\n" field "<|im_end|>\\n"
    field        := (escape | any text without a marker)*       the first field ends at the first line break
    escape       := "<|esc:" ("start" | "end" | "newline" | "esc") "|>"

Rendered text is parsed and compared with its source. A turn that fails the round trip is retried at the next
escape level, so ordinary text is never altered and no content can inject a turn.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from macrotide.functions.numbers import integer_divide
from macrotide.llm.batches import (
    to_column_chunks,
    map_batches,
    batch_by_size,
    iter_rows,
)
from macrotide.llm.corpus import null_to_empty
from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize

START = "<|im_start|>"
END = "<|im_end|>"
ESCAPE = "<|esc:"
ESCAPES = {
    START: "<|esc:start|>",
    END: "<|esc:end|>",
    "\n": "<|esc:newline|>",
    ESCAPE: "<|esc:esc|>",
}
UNESCAPES = {escape: plain for plain, escape in ESCAPES.items()}

# Strings to escape in (role, text) at each level: none, then the markers, then also the escape prefix itself.
ESCAPE_LEVELS = [
    ((), ()),
    ((START, END, "\n"), (START, END)),
    ((ESCAPE, START, END, "\n"), (ESCAPE, START, END)),
]

MARKER = re.compile("|".join(map(re.escape, (START, END))))
ESCAPED = re.compile("|".join(map(re.escape, UNESCAPES)))

LAST_SECTION = 2**63 - 1

PIECE_COLUMNS = (
    "conv_id bigint, section bigint, part bigint, n_turns bigint, n_escaped bigint, "
    "loss_spans array<struct<start: bigint, stop: bigint>>, text string"
)
DIGEST_COLUMNS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class Turn(NamedTuple):
    """A parsed turn with the offsets of its text in the rendered string."""

    role: str
    text: str
    start: int
    stop: int


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 1024,
    part_chars: int = 2**22,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into conversation pieces with schema ``PIECE_COLUMNS``.

    Concatenating ``text`` in ``(section, part)`` order gives the full conversation; most have a single piece. Turn
    numbers are bucketed into sections of ``section_turns``, which may go to different tasks, and sections are split
    at turn boundaries after ``part_chars``, so no conversation has to fit in memory. ``loss_spans`` are the code
    point ranges of the ``loss_roles`` texts within a piece, and ``n_escaped`` counts the turns that needed escaping.

    Turns are sorted by number (nulls last), then by role and text. Null roles and texts are treated as empty, duplicate
    rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    sectioned_df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(
            integer_divide(col("turn").cast("long"), section_turns), lit(LAST_SECTION)
        ).alias("section"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, section_rows in itertools.groupby(
            iter_rows(batches), lambda row: (row["conv_id"], row["section"])
        ):
            source_turns = ((row["role"], row["text"]) for row in section_rows)
            for part, chunk in enumerate(
                batch_by_size(
                    source_turns, lambda source: sum(map(len, source)), part_chars
                )
            ):
                text, parsed, n_escaped = render(chunk)
                loss_spans = [
                    (turn.start, turn.stop)
                    for turn in parsed
                    if turn.role in loss_roles
                ]
                yield *key, part, len(parsed), n_escaped, loss_spans, text

    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        *sectioned_df.columns
    )
    return map_batches(
        sorted_df,
        PIECE_COLUMNS,
        lambda batches: to_column_chunks(
            render_partition(batches), lambda piece: len(piece[-1])
        ),
    )


def conversation_digests(pieces_df: DataFrame) -> DataFrame:
    """Parse stored pieces and return one ``DIGEST_COLUMNS`` row per conversation, for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Single-piece conversations are hashed without repartitioning. SHA-256
    is sequential, so the pieces of a longer conversation are streamed in order through a single task.
    """

    def digest_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Iterator[tuple]]:
        conversations = itertools.groupby(
            iter_rows(batches), lambda row: row["conv_id"]
        )
        return to_column_chunks(
            (conv_id, *_digest(pieces)) for conv_id, pieces in conversations
        )

    keyed_df = pieces_df.select(
        struct("conv_id").alias("key"),
        "conv_id",
        "section",
        "part",
        "loss_spans",
        "text",
    )
    multi_piece_keys_df = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    single_piece_df = join_lookup(keyed_df, multi_piece_keys_df, ["key"], "left_anti")
    multi_piece_df = join_lookup(
        keyed_df, multi_piece_keys_df, ["key"], "left_semi"
    ).repartition("key")
    sorted_df = multi_piece_df.sortWithinPartitions("key", "section", "part")
    return map_batches(single_piece_df, DIGEST_COLUMNS, digest_partition).union(
        map_batches(sorted_df, DIGEST_COLUMNS, digest_partition)
    )


def render(source_turns: Sequence[tuple[str, str]]) -> tuple[str, list[Turn], int]:
    """Render ``(role, text)`` turns and return the text, the parsed turns and the number of escaped turns."""
    levels = [0] * len(source_turns)
    for _ in ESCAPE_LEVELS:
        rendered = list(map(_render_turn, source_turns, levels))
        if (
            parsed := _parse_if_round_trips(text := "".join(rendered), source_turns)
        ) is not None:
            return text, parsed, sum(level > 0 for level in levels)
        for i, source in enumerate(source_turns):
            levels[i] += _parse_if_round_trips(rendered[i], [source]) is None
    raise ValueError("a turn does not survive the round trip at any level of escaping")


def parse(text: str) -> list[Turn]:
    """Parse rendered text into turns, raising ``ValueError`` if it does not match the grammar."""
    turns = []
    position = 0
    markers = MARKER.finditer(text)
    for opening, closing in itertools.zip_longest(markers, markers):
        if (
            opening.start() != position
            or opening[0] != START
            or not closing
            or closing[0] != END
        ):
            raise ValueError(f"no whole turn begins at {position}")
        start = text.index("\n", opening.end(), closing.start()) + 1
        if not text.startswith("\n", closing.end()):
            raise ValueError(f"no line break follows the turn at {position}")
        role = text[opening.end() : start - 1]
        content = text[start : closing.start()]
        turns.append(Turn(unescape(role), unescape(content), start, closing.start()))
        position = closing.end() + 1
    if position != len(text):
        raise ValueError(f"text outside a turn at {position}")
    return turns


def unescape(field: str) -> str:
    """Decode the escape sequences in a rendered role or text."""
    return ESCAPED.sub(lambda match: UNESCAPES[match[0]], field)


def _render_turn(source: tuple[str, str], level: int) -> str:
    role, text = map(_escape, source, ESCAPE_LEVELS[level])
    return f"{START}{role}\n{text}{END}\n"


def _escape(field: str, conflicts: Sequence[str]) -> str:
    for conflict in conflicts:
        field = field.replace(conflict, ESCAPES[conflict])
    return field


def _parse_if_round_trips(
    text: str, source_turns: Sequence[tuple[str, str]]
) -> list[Turn] | None:
    """Return the turns parsed from ``text`` if they exactly match ``source_turns``, otherwise ``None``."""
    try:
        parsed = parse(text)
    except ValueError:
        return None
    return parsed if [turn[:2] for turn in parsed] == list(source_turns) else None


def _digest(pieces: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["text"])
        for turn in parse(piece["text"]):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
