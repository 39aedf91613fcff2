"""Render conversations as training text with a loss mask, and parse that text back into turns.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/ROLE]

Turn text is escaped by inserting a backslash after the first character of every control string and after
every backslash. This prevents turn injection, and unescaping restores the original text exactly.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tianguis.functions.text import map_values
from tianguis.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from tianguis.llm.tasks import Batches, Columns, map_batches, iter_text_batches
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import stage

SECTION_TURNS = 10_000

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *chain(*ROLE_DELIMITERS.values()),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)

CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
NEEDS_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in CONTROL_STRINGS
        ),
    ]
)
ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)", re.DOTALL)

DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _escape(column: str) -> Column:
    return F.regexp_replace(column, NEEDS_ESCAPE_PATTERN, r"$0\\")


def _role_delimiters() -> tuple[Column, Column]:
    """Return the opening and closing delimiters of a turn, based on the ``role`` column."""
    opening, closing = (
        map_values("role", {role: pair[side] for role, pair in ROLE_DELIMITERS.items()})
        for side in (0, 1)
    )
    fallback_opening = F.concat(F.lit(OTHER_ROLE), _escape("role"), F.lit(OTHER_TEXT))
    return F.coalesce(opening, fallback_opening), F.coalesce(closing, F.lit(OTHER_END))


def _span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def unescape(text: str) -> str:
    """Remove the escaping added during formatting."""
    return ESCAPED_CHAR_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    role_by_opening = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}
    segments = CONTROL_PATTERN.split(formatted)
    turns = []
    for before, delimiter, after in zip(
        segments[::2], segments[1::2], segments[2::2], strict=False
    ):
        if delimiter in role_by_opening or delimiter == OTHER_TEXT:
            turns.append(
                (role_by_opening.get(delimiter) or unescape(before), unescape(after))
            )
    return turns


def format_turns(
    turns: DataFrame, part_chars: int = 1 << 20, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Render ``canonical_turns`` as rows of ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``.

    The spans (``start``, ``stop``, in code points) cover exactly the assistant's text. A typical conversation
    produces one row. A very long one is distributed across tasks in sections of ``section_turns`` turn numbers,
    and a new part begins with the first turn after every ``part_chars`` characters. Turns are never split.

    Null roles and texts become empty strings. Null turn numbers sort last; step, role and text break ties.
    Duplicate rows are kept as repeated turns. Rows with a null id form one conversation. Other columns are
    ignored. Empty input produces empty output.
    """
    cleaned = turns.select("conv_id", "turn", "step", "role", "text").fillna(
        "", ["role", "text"]
    )
    opening, closing = _role_delimiters()
    rendered = cleaned.withColumns(
        {
            "section": F.floor(F.col("turn") / section_turns),
            "whole": F.concat(opening, _escape("text"), closing),
        }
    )

    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        F.asc_nulls_last("turn"), "step", "role", "text"
    )
    offset = F.col("offset")
    length = F.length("whole")
    end = F.sum(length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rendered.withColumn("offset", end - length)
    loss_span = _span(offset + F.length(opening), offset + length - F.length(closing))
    parts = with_offsets.groupBy(
        "conv_id", "section", F.floor(offset / part_chars).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("offset", "whole"))).alias("turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == "assistant", loss_span))
        ).alias("spans"),
        (F.min("offset") - len(BOS_TOKEN)).alias("base"),
    )
    spans = F.transform(
        "spans",
        lambda span: _span(span["start"] - F.col("base"), span["stop"] - F.col("base")),
    )
    text = F.concat(F.lit(BOS_TOKEN), F.array_join("turns.whole", ""))
    return parts.select(
        "conv_id", "section", "part", text.alias("text"), spans.alias("loss_spans")
    )


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Convert mixed-layout records (see ``read_records``) to training text (see ``format_turns``)."""
    return format_turns(canonical_turns(records, layouts))


def _digest_conversation(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Batches, names: list[str]) -> Iterator[Columns]:
    parts = (
        part for batch, _ in iter_text_batches(batches) for part in batch.to_pylist()
    )
    digests = (
        (conv_id, *_digest_conversation(group))
        for conv_id, group in groupby(parts, key=lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, 10_000)):
        yield dict(zip(names, zip(*rows, strict=True), strict=True))


def audit_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Audit the output of ``format_turns`` using only its text and loss mask, with one row per conversation.

    Returns ``n_turns``, a SHA-256 of the newline-terminated roles and texts, the length in code points and
    SHA-256 of the unescaped text in the loss spans, and ``formatted_chars``. Parts are processed one at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(DIGESTS_SCHEMA)]
    )
    return map_batches(ordered, partial(_digest_batches, names=schema.names), schema)


def audit_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Format records and run ``audit_formatted_chats`` on the result.

    A conversation with turns outside the first section is formatted in parallel by section, and only its
    formatted parts are shuffled to the task that hashes them. All others use a single shuffle for both steps.
    """
    keyed = records.select(
        "conv_id", "turn", "record", F.xxhash64("conv_id").alias("conv_key")
    )
    outside_first_section = keyed.filter(
        F.col("turn").isNull() | (F.floor(F.col("turn") / SECTION_TURNS) != 0)
    )
    long_conv_keys = stage(
        outside_first_section.select(
            "conv_key", F.lit(True).alias("in_sections")
        ).distinct()
    )

    def audit_with_single_shuffle(short_records: DataFrame) -> DataFrame:
        return audit_formatted_chats(
            format_turns(canonical_turns(short_records, layouts).repartition("conv_id"))
        )

    if not long_conv_keys.n_rows:
        return audit_with_single_shuffle(records)
    flagged = join_lookup(keyed, long_conv_keys, ["conv_key"], "left")
    long_conv_audit = audit_formatted_chats(
        format_chats(flagged.filter("in_sections"), layouts)
    )
    return long_conv_audit.unionByName(
        audit_with_single_shuffle(flagged.filter("in_sections is null"))
    )
