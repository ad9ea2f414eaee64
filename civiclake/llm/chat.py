"""Render conversations as training text with round-trip validation.

Every rendered turn is parsed and compared with its source. If they differ because a field conflicts
with the template's delimiters, that field is escaped and the turn is rendered again. Text without a
conflict, including any backslashes, is left unchanged.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm.words import SLICE_BYTES, slice_text_batches

ROWS_PER_BATCH = 10_000

PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "is_whole": pa.bool_(),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
PARTS_OR_DIGESTS_SCHEMA = PARTS_SCHEMA.append(
    pa.field("digest", pa.struct(DIGESTS_SCHEMA))
)


class ChatTemplate:
    """A chat template with the grammar ``(start role role_end text end separator)*``.

    Roles are rendered with the case of their first letter swapped, as in ``### User: Hi</turn>``.
    Backslashes are special only directly before a delimiter: each pair encodes one literal
    backslash, and an unpaired one escapes the delimiter.
    """

    def __init__(
        self,
        start: str = "### ",
        role_end: str = ": ",
        end: str = "</turn>",
        separator: str = "\n",
    ):
        self.start, self.separator = start, separator
        self.role = _Field(role_end, reserved=(start, end))
        self.text = _Field(end, reserved=(start,))

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as ``(prefix, text, suffix)``, escaping fields only when needed."""
        label = _swap_initial_case(role)
        for encode_label, encode_text in (
            (str, str),
            (str, self.text.escape),
            (self.role.escape, self.text.escape),
        ):
            prefix = self.start + encode_label(label) + self.role.end
            turn = prefix, encode_text(text), self.text.end + self.separator
            if self.parse("".join(turn)) == [(role, text)]:
                return turn
        raise ValueError(
            f"the template's control strings cannot be told apart in a {role} turn"
        )

    def parse(self, rendered: str) -> list[tuple[str, str]] | None:
        """Return the role and text of each turn, or None if the input does not match the grammar."""
        turns, position = [], 0
        while position < len(rendered):
            if not rendered.startswith(self.start, position):
                return None
            label, position = self.role.read(rendered, position + len(self.start))
            text, position = self.text.read(rendered, position)
            if (
                label is None
                or text is None
                or not rendered.startswith(self.separator, position)
            ):
                return None
            turns.append((_swap_initial_case(label), text))
            position += len(self.separator)
        return turns


class _Field:
    """A free-text field terminated by the first unescaped ``end`` delimiter."""

    def __init__(self, end: str, reserved: Collection[str]):
        self.end = end
        delimiter_pattern = "|".join(map(re.escape, [end, *reserved]))
        self.marks = re.compile(rf"(?<!\\)(\\*+)({delimiter_pattern}|\Z)")

    def escape(self, value: str) -> str:
        return self.marks.sub(
            lambda match: match[1] * 2 + (match[2] and "\\" + match[2]), value
        )

    def unescape(self, escaped: str) -> str:
        if "\\" not in escaped:
            return escaped
        return self.marks.sub(
            lambda match: match[1][: len(match[1]) // 2] + match[2], escaped
        )

    def read(self, rendered: str, start: int) -> tuple[str | None, int]:
        """Return the value and end offset; the value is None unless ``end`` terminates the field."""
        matches = self.marks.finditer(rendered, start)
        match = next(
            match for match in matches if len(match[1]) % 2 == 0 or not match[2]
        )
        value = self.unescape(rendered[start : match.start(2)])
        return value if match[2] == self.end else None, match.end()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_section: int = 1024,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    ``loss_spans`` holds the ordered code-point ranges of the text from ``trained_roles``. To bound
    task and row size, each conversation is partitioned into sections of ``turns_per_section`` turn
    numbers, and an output row ends after the turn that brings its length to ``part_chars``.
    Concatenating the rows in order of ``section`` (nulls last) and ``part`` gives the full text.
    If ``is_whole`` is true, the row is guaranteed to be the only one for its conversation.

    A null text or role is treated as empty, and a long text is never split. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored; empty input yields no rows.
    """
    turns_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn div {turns_per_section} AS section",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    # A sentinel row with a null role in section 0 marks a conversation that has other sections.
    sentinels_df = turns_df.where("section IS DISTINCT FROM 0").selectExpr(
        "conv_id", "0L AS section"
    )
    render = partial(
        _render_sections, template or ChatTemplate(), set(trained_roles), part_chars
    )
    return (
        turns_df.unionByName(sentinels_df.distinct(), allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .mapInArrow(
            partial(_map_partition_rows, render, PARTS_SCHEMA),
            from_arrow_schema(PARTS_SCHEMA),
        )
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted conversations and compute checksums of each one's training content.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. Rows marked
    ``is_whole`` are hashed map-side to avoid shuffling their text. Hashing is sequential, so the
    parts of any other conversation are streamed through a single task, one part at a time.
    """
    template = template or ChatTemplate()
    digest_map_side = partial(
        _map_partition_rows,
        partial(_digest_single_part, template),
        PARTS_OR_DIGESTS_SCHEMA,
    )
    digest_reduce_side = partial(
        _map_partition_rows, partial(_digest_multipart, template), DIGESTS_SCHEMA
    )
    return (
        parts.select(*PARTS_SCHEMA.names)
        .mapInArrow(digest_map_side, from_arrow_schema(PARTS_OR_DIGESTS_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
        .mapInArrow(digest_reduce_side, from_arrow_schema(DIGESTS_SCHEMA))
    )


def _render_sections(
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_chars: int,
    rows: Iterable[dict],
) -> Iterator[dict]:
    for (conv_id, section), section_rows in groupby(
        rows, itemgetter("conv_id", "section")
    ):
        first_row = next(section_rows)
        has_more_sections = first_row["role"] is None
        turns = section_rows if has_more_sections else chain([first_row], section_rows)
        for part, (text, spans) in enumerate(
            _render_parts(template, trained_roles, part_chars, turns)
        ):
            is_whole = (
                section == part == 0
                and len(text) < part_chars
                and not has_more_sections
            )
            values = conv_id, section, part, text, spans, is_whole
            yield dict(zip(PARTS_SCHEMA.names, values, strict=True))


def _render_parts(
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_chars: int,
    turns: Iterable[dict],
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, spans, length = [], [], 0
    for turn in turns:
        prefix, text, suffix = template.render(turn["role"], turn["text"])
        start = length + len(prefix)
        if turn["role"] in trained_roles:
            spans.append((start, start + len(text)))
        fragments += [prefix, text, suffix]
        length = start + len(text) + len(suffix)
        if length >= part_chars:
            yield "".join(fragments), spans
            fragments, spans, length = [], [], 0
    if fragments:
        yield "".join(fragments), spans


def _digest_single_part(
    template: ChatTemplate, parts: Iterable[dict]
) -> Iterator[dict]:
    for part in parts:
        if part["is_whole"]:
            yield {
                "conv_id": part["conv_id"],
                "digest": _digest(template, part["conv_id"], [part]),
            }
        else:
            yield part


def _digest_multipart(template: ChatTemplate, rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        first_part = next(parts)
        yield first_part["digest"] or _digest(
            template, conv_id, chain([first_part], parts)
        )


def _digest(template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = template.parse(part["text"])
        if turns is None:
            raise ValueError(f"conversation {conv_id} does not follow the template")
        loss_text = "".join(
            template.text.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGESTS_SCHEMA.names, (conv_id, *values), strict=True))


def _map_partition_rows(
    transform: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``transform`` to a partition's rows, buffering a few megabytes of input and output."""
    buffer, buffered_chars = [], 0
    for row in transform(
        row for batch in slice_text_batches(batches) for row in batch.to_pylist()
    ):
        buffer.append(row)
        buffered_chars += len(row.get("text", ""))
        if buffered_chars >= SLICE_BYTES or len(buffer) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _swap_initial_case(role: str) -> str:
    return role[0].swapcase() + role[1:] if role and role[0].isascii() else role
