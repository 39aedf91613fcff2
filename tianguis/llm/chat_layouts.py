"""Normalize mixed-layout chat data into canonical turns using each record's schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. For each new
fingerprint, a task selects the first ``Layout`` whose required paths are all present and caches the
result. Layouts are declarative, so supporting a new source only takes one more entry.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.llm.tasks import Columns, map_text_column
from tianguis.llm.texts import Texts

FINGERPRINT_CACHE_SIZE = 100_000


def _get_at_path(value: Any, path: str) -> Any:
    for name in filter(None, path.split(".")):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _text(value: Any) -> str:
    """Convert a field to text. Lists are concatenated as content parts; other non-null values are dumped as JSON."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    if isinstance(value, list):
        return "".join(
            _text(part.get("text", part) if isinstance(part, dict) else part)
            for part in value
        )
    return "" if value is None else json.dumps(value)


@dataclass(frozen=True)
class FieldMapping:
    """Maps fields, joined by blank lines, to one turn with a fixed role. An empty turn is skipped if ``optional``."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def needs(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: Any) -> list[tuple[str, str]]:
        text = "\n\n".join(
            filter(None, (_text(_get_at_path(record, path)) for path in self.paths))
        )
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class MessageMapping:
    """Maps messages with a role field to turns: the object at ``path``, or each element if it ends in ``[]``."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> set[str]:
        return {
            f"{self.path}.{name}".lstrip(".")
            for name in (self.role_field, self.text_field)
        }

    def turns(self, record: Any) -> list[tuple[str, str]]:
        value = _get_at_path(record, self.path.removesuffix("[]"))
        messages = value if isinstance(value, list) else [value]
        raw_turns = [
            (
                _text(_get_at_path(message, self.role_field)),
                _text(_get_at_path(message, self.text_field)),
            )
            for message in messages
        ]
        return [(self.roles.get(role, role), text) for role, text in raw_turns]


@dataclass(frozen=True)
class Layout:
    """The mappings that convert records of one source format to turns."""

    name: str
    parts: tuple[FieldMapping | MessageMapping, ...]


# Maps each fingerprint seen so far to its layout, or to None if no layout matches.
LayoutCache = dict[str, Layout | None]

ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
SYSTEM_PROMPT_MAPPING = FieldMapping(
    "system", ("system", "system_prompt"), optional=True
)

LAYOUTS = (
    Layout(
        "messages",
        (
            SYSTEM_PROMPT_MAPPING,
            MessageMapping("messages[]", "role", "content", ROLE_ALIASES),
        ),
    ),
    Layout("message_list", (MessageMapping("[]", "role", "content", ROLE_ALIASES),)),
    Layout(
        "from_value",
        (
            SYSTEM_PROMPT_MAPPING,
            MessageMapping("conversations[]", "from", "value", ROLE_ALIASES),
        ),
    ),
    Layout(
        "content_parts",
        (
            SYSTEM_PROMPT_MAPPING,
            MessageMapping("contents[]", "role", "parts", ROLE_ALIASES),
        ),
    ),
    Layout(
        "prompt_messages",
        (
            MessageMapping("prompt[]", "role", "content"),
            MessageMapping("completion[]", "role", "content"),
        ),
    ),
    Layout(
        "instruction_output",
        (
            SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("instruction", "input")),
            FieldMapping("assistant", ("output",)),
        ),
    ),
    Layout(
        "instruction_response",
        (
            SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("instruction", "context")),
            FieldMapping("assistant", ("response",)),
        ),
    ),
    Layout(
        "prompt_completion",
        (
            SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion",)),
        ),
    ),
    Layout(
        "prompt_response",
        (
            SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("response",)),
        ),
    ),
    Layout(
        "question_answer",
        (
            SYSTEM_PROMPT_MAPPING,
            FieldMapping("user", ("question",)),
            FieldMapping("assistant", ("answer",)),
        ),
    ),
    Layout("single_turn", (MessageMapping("", "role", "text"),)),
    Layout("single_message", (MessageMapping("", "role", "content"),)),
)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Return the paths of all fields in a parsed JSON value. Elements of a list share the same path."""
    paths: set[str] = set()
    if isinstance(value, list):
        for element in value:
            paths |= field_paths(element, f"{path}[]")
    elif isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            paths |= {child_path} | field_paths(child, child_path)
    return paths


def _parse_record(
    raw: bytes, layouts: Sequence[Layout], chosen: LayoutCache
) -> tuple[str | None, str | None, list]:
    try:
        record = json.loads(raw.decode(errors="replace"))
        paths = field_paths(record)
    except (ValueError, RecursionError):
        return None, None, []
    fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in chosen:
        if len(chosen) >= FINGERPRINT_CACHE_SIZE:
            chosen.clear()
        matching_layouts = (
            layout
            for layout in layouts
            if all(mapping.needs() <= paths for mapping in layout.parts)
        )
        chosen[fingerprint] = next(matching_layouts, None)
    layout = chosen[fingerprint]
    if layout is None:
        return fingerprint, None, []
    return (
        fingerprint,
        layout.name,
        [turn for mapping in layout.parts for turn in mapping.turns(record)],
    )


def _parse_batch(
    records: Texts, layouts: Sequence[Layout], chosen: LayoutCache
) -> Columns:
    columns = zip(
        *(_parse_record(raw, layouts, chosen) for raw in records.split()), strict=True
    )
    return dict(zip(("fingerprint", "layout", "turns"), columns, strict=True))


def read_records(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse each row (``conv_id``, ``turn``, ``record``) into its keys, ``fingerprint``, ``layout`` and ``turns``.

    A record is JSON for all or part of a conversation; ``turn`` orders the records within a conversation.
    Each canonical turn has a ``role`` and a ``text``, with nulls converted to empty strings.
    A record that matches no layout gets a null layout and no turns; a null record or invalid JSON also gets
    a null fingerprint. Count rows by ``fingerprint`` and ``layout`` to see which mappings are missing.
    """
    schema = "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    parse = partial(_parse_batch, layouts=layouts, chosen={})
    return map_text_column(
        records.select("conv_id", "turn", "record"), parse, schema, column="record"
    )


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode ``read_records`` into turns: ``conv_id``, ``turn``, ``step`` within the record, ``role``, ``text``."""
    exploded = read_records(records, layouts).select(
        "conv_id", "turn", F.posexplode("turns").alias("step", "said")
    )
    return exploded.select("conv_id", "turn", "step", "said.*")


def turns_to_records(turns: DataFrame) -> DataFrame:
    """Convert turn rows (``conv_id``, ``turn``, ``role``, ``text``) to JSON records to union with other sources."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return turns.select("conv_id", "turn", record.alias("record"))
