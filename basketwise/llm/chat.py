"""Format conversations with any chat template and compute each turn's span in the output.

A template is treated as a black box that maps a list of turns to text. It is called on
successively longer prefixes of the conversation, and the text appended by each call is the new
turn. If an output does not start with the previous output, the template rewrites history.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwise.functions.parallel import spread
from basketwise.llm.batches import split_batches

_ROWS_PER_BATCH = 128
_CONTENT_SCHEMA = (
    "text string, rewrites_history boolean, turns array<struct<role: string, start: long,"
    " end: long, text_start: long, text_end: long, loss: boolean>>"
)
_FORMATTED_SCHEMA = (
    f"conv_id long, section long, part int, whole boolean, {_CONTENT_SCHEMA}"
)
_AUDIT_SCHEMA = (
    "audit struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string,"
    " formatted_chars: long, rewrites_history: boolean>"
)


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class Template:
    """A chat template: a ``render`` function, the control tokens to escape (``controls``, each at
    least two characters long), and an optional ``parse`` function for :func:`audit_chats`.
    """

    render: Callable[[Sequence[Turn]], str]
    controls: Sequence[str] = ()
    parse: Callable[[str], list[Turn]] | None = None

    @cached_property
    def _openings(self) -> dict[str, re.Pattern]:
        """Patterns for the start of a control token whose first character is followed by zero or
        more (``any``) or one or more (``some``) backslashes."""

        def build_pattern(token: str, escape_pattern: str) -> str:
            return (
                rf"{re.escape(token[0])}{escape_pattern}(?=\\*{re.escape(token[1:])})"
            )

        return {
            name: re.compile(
                "|".join(
                    build_pattern(token, escape_pattern) for token in self.controls
                )
                or "(?!)"
            )
            for name, escape_pattern in {"any": "", "some": r"\\"}.items()
        }

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control token. Already escaped
        tokens get another backslash, so escaping is reversible. Other text is unchanged.
        """
        return self._openings["any"].sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._openings["some"].sub(lambda match: match[0][0], text)


# The prefix and suffix that the instruction template wraps around each role's text.
_MARKERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
_INSTRUCT_TURN = re.compile(
    "|".join(
        f"{re.escape(prefix)}(?P<{role}>.*?){re.escape(suffix)}"
        for role, (prefix, suffix) in _MARKERS.items()
    )
    + r"|\[ROLE\](?P<role>.*?)\[TURN\](?P<other>.*?)\[/TURN\]",
    re.DOTALL,
)


def _render_instruct(turns: Sequence[Turn]) -> str:
    return "".join(
        text.join(_MARKERS.get(role) or (f"[ROLE]{role}[TURN]", "[/TURN]"))
        for role, text in turns
    )


def _parse_instruct(text: str) -> list[Turn]:
    return [
        Turn(
            match["role"] if match.lastgroup == "other" else match.lastgroup,
            match[match.lastgroup],
        )
        for match in _INSTRUCT_TURN.finditer(text)
    ]


INSTRUCT = Template(
    _render_instruct,
    (
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "<s>",
        "</s>",
        "[ROLE]",
        "[TURN]",
        "[/TURN]",
    ),
    _parse_instruct,
)


def _find_text_span(
    render: Callable, turns: list[Turn], index: int, output: str
) -> tuple:
    """Find the span of a turn's text in ``output`` by re-rendering with a placeholder."""
    placeholder = next(
        candidate for n in count() if (candidate := f"\0{n}\0") not in output
    )
    probe = render(
        [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
    )
    before, found, after = probe.partition(placeholder)
    if found and output.startswith(before) and output.endswith(after, len(before)):
        return len(before), len(output) - len(after)
    return None, None


def render_with_spans(
    render: Callable, turns: list[Turn]
) -> tuple[str, list[tuple], bool]:
    """Return the rendered text, each turn's ``(start, end, text_start, text_end)``, and whether
    the template rewrote history. If it did, only the text offsets are set, relative to the final
    output, and turns that the template dropped have no offsets."""
    output, spans = "", []
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        previous, output = output, render(prefix)
        if not output.startswith(previous):
            output = render(turns)
            text_spans = [
                _find_text_span(render, turns, i, output) for i in range(len(turns))
            ]
            return output, [(None, None, *span) for span in text_spans], True
        spans.append(
            (
                len(previous),
                len(output),
                *_find_text_span(render, prefix, index, output),
            )
        )
    return output, spans, False


def _map_rows(
    df: DataFrame, func: Callable[[Iterable], Iterable], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, preserving their order."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for b in split_batches(batches) for row in zip(*b.to_pydict().values())
        )
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)


def _format_part(
    template: Template, turns: Sequence[Turn], loss_roles: Sequence[str]
) -> tuple:
    escaped = [Turn(*map(template.escape, turn)) for turn in turns]
    text, spans, rewrites_history = render_with_spans(template.render, escaped)
    turn_spans = [
        (role, *span, role in loss_roles) for (role, _), span in zip(turns, spans)
    ]
    return text, rewrites_history, turn_spans


def format_chats(
    conversations: DataFrame,
    template: Template = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` into training texts with a loss mask.

    Returns ``conv_id``, ``section``, ``part``, the formatted ``text``, ``rewrites_history`` and
    ``turns``. Each element of ``turns`` holds the role, the span in code points with and without
    the template's markers, and a ``loss`` flag for whether its text contributes to the loss.

    Turn numbers are bucketed into sections of ``max_turns``. Each ``section`` is rendered as a
    separate chat, so very long conversations are distributed across tasks without truncation. A
    section can only exceed ``max_turns`` through duplicate turn numbers, and is then split into
    parts. ``whole`` flags the common case where the first part of section 0 holds the entire
    conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are ordered by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input gives an empty result. Other columns are ignored.
    """

    def format_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            section_turns = (Turn(*row[2:]) for row in section_rows)
            first = next(section_turns)
            has_sentinel = first.role is None
            parts = batched(
                section_turns if has_sentinel else chain([first], section_turns),
                max_turns,
            )
            for part, (turns, next_turns) in enumerate(pairwise(chain(parts, [None]))):
                is_whole = (
                    section == part == 0 and not has_sentinel and next_turns is None
                )
                yield conv_id, section, part, is_whole, *_format_part(
                    template, turns, loss_roles
                )

    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.call_function("div", F.col("turn").cast("long"), F.lit(max_turns)).alias(
            "section"
        ),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    # A sentinel row (null turn and role) sorts first in section 0 to signal that others exist.
    multi_section_ids = (
        turns.where(~F.col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    with_sentinels = turns.unionByName(
        multi_section_ids.withColumn("section", F.lit(0)), allowMissingColumns=True
    )
    ordered = spread(with_sentinels, "conv_id", "section").sortWithinPartitions(
        *turns.columns
    )
    return _map_rows(ordered.drop("turn"), format_partition, _FORMATTED_SCHEMA)


def _audit_conversation(template: Template, parts: Iterable[Sequence]) -> dict:
    """Compute a conversation's audit record from its ordered (text, rewrite flag, spans) parts."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    any_rewritten = False
    for text, rewrites_history, spans in parts:
        for turn in template.parse(text):
            turns_hash.update(
                "".join(f"{template.unescape(field)}\n" for field in turn).encode()
            )
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(text[span["text_start"] : span["text_end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars = formatted_chars + len(text)
        any_rewritten = any_rewritten or rewrites_history
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewrites_history": any_rewritten,
    }


def audit_chats(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Parse the output of :func:`format_chats` so it can be reconciled with the source.

    Returns one row per conversation, with ``n_turns`` and ``turns_sha256`` (role, newline, text,
    newline per turn) as parsed from the formatted text, and ``loss_chars`` and ``loss_sha256`` of
    the unescaped text selected by the loss mask.

    Single-part conversations are audited before the shuffle, so only their digests are shuffled.
    SHA-256 is sequential, so the parts of any other conversation are shuffled to a single task
    and streamed in order.
    """
    if template.parse is None:
        raise ValueError("the template cannot parse its output")

    def audit_single_part(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, section, part, is_whole, *content in rows:
            if is_whole:
                yield conv_id, section, part, _audit_conversation(
                    template, [content]
                ), None, None, None
            else:
                yield conv_id, section, part, None, *content

    def audit_remaining(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, audit), parts in groupby(rows, itemgetter(0, 1)):
            yield conv_id, audit or _audit_conversation(
                template, (part[2:] for part in parts)
            )

    loss_turns = F.filter("turns", lambda turn: turn.loss & turn.text_start.isNotNull())
    parts = formatted.withColumn("turns", loss_turns).select(
        *StructType.fromDDL(_FORMATTED_SCHEMA).names
    )
    partially_audited = _map_rows(
        parts,
        audit_single_part,
        f"conv_id long, section long, part int, {_AUDIT_SCHEMA}, {_CONTENT_SCHEMA}",
    )
    ordered = (
        spread(partially_audited, "conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
        .drop("section", "part")
    )
    return _map_rows(ordered, audit_remaining, f"conv_id long, {_AUDIT_SCHEMA}").select(
        "conv_id", "audit.*"
    )
