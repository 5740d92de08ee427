"""Normalize chat records into canonical turns, detecting their layout by schema fingerprint.

A record is a struct or a JSON object. Its nested field paths, such as ``messages[].role``, are
hashed into a fingerprint, and each distinct fingerprint is matched once against the declared
layouts. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeloom.llm.chat_values import JsonValue, TypedValue, Value, parse_json_variant
from citeloom.llm.documents import unpack_rows
from citeloom.sources.scratch import broadcast_if_small

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """A fixed-role turn built from fields joined by blank lines. Omitted if optional and empty."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> tuple[str, ...]:
        return () if self.optional else self.fields[:1]

    def turns(self, record: Value) -> Column:
        texts = F.array_remove(
            F.array(*(_extract_text(record.field(name)) for name in self.fields)), ""
        )
        turns = F.array(_build_turn(F.lit(self.role), _joined(texts, "\n\n")))
        return (
            F.filter(turns, lambda turn: ~turn.text.eqNullSafe(""))
            if self.optional
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """Turns read from messages that have their own role field.

    Each element of the ``within`` array is a message. Without ``within``, the record itself is one.
    """

    role: str
    text: str
    within: str | None = None
    renamed_roles: tuple[tuple[str, str], ...] = ()

    def required_paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return (prefix + self.role, prefix + self.text)

    def turns(self, record: Value) -> Column:
        def parse_message(message: Value) -> Column:
            raw_role = message.field(self.role).string()
            mapped_roles = (
                F.when(raw_role == old, new) for old, new in self.renamed_roles
            )
            return _build_turn(
                F.coalesce(*mapped_roles, raw_role, F.lit("")),
                _extract_text(message.field(self.text)),
            )

        return (
            record.field(self.within).each(parse_message)
            if self.within
            else F.array(parse_message(record))
        )


@dataclass(frozen=True)
class Layout:
    """A mapping from fields to turns, for records that have every field its parts require."""

    name: str
    parts: tuple[FixedRoleTurn | Messages, ...]

    def required_paths(self) -> list[str]:
        return sorted({path for part in self.parts for path in part.required_paths()})


_SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)
_PROMPT_COMPLETION_FIELDS = ("prompt", "completion")
_SPEAKER_ROLES = (("human", "user"), ("gpt", "assistant"))


def _build_exchange_layout(
    prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        FixedRoleTurn("user", prompt_fields),
        FixedRoleTurn("assistant", (response_field,)),
    )
    return Layout(f"{prompt_fields[0]}_{response_field}", parts)


# Common layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, Messages("role", "content", "messages"))),
    Layout(
        "speakers",
        (_SYSTEM_TURN, Messages("from", "value", "conversations", _SPEAKER_ROLES)),
    ),
    Layout(
        "contents", (Messages("role", "parts", "contents", (("model", "assistant"),)),)
    ),
    Layout(
        "message_lists",
        tuple(
            Messages("role", "content", field) for field in _PROMPT_COMPLETION_FIELDS
        ),
    ),
    _build_exchange_layout(("instruction", "input"), "output"),
    _build_exchange_layout(("instruction", "context"), "response"),
    _build_exchange_layout(("prompt",), "completion"),
    _build_exchange_layout(("prompt",), "response"),
    _build_exchange_layout(("question",), "answer"),
    Layout("single_message", (Messages("role", "content"),)),
    Layout("single_turn", (Messages("role", "text"),)),
)


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse each row's ``record``, adding ``fingerprint``, ``layout`` and ``turns`` columns.

    Struct records take their field paths from the schema and have no text length limit. JSON string
    records have per-row paths and are subject to the 128 MiB limit of Spark's variant type.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. For array content,
    strings and text parts are concatenated in order; parts of another ``type`` are skipped. The
    fingerprint includes only paths that some layout requires, so extra fields do not increase its
    cardinality. ``turns`` is null if the record is null, is not valid JSON with unique keys, matches
    no layout or has any other kind of array content. ``assemble_conversations`` counts these records
    in ``n_unread_records``.
    """
    known_paths = sorted(
        {path for layout in layouts for path in layout.required_paths()}
    )
    record_type = records.schema["record"].dataType
    depth = 1 + max(path.count(".") for path in known_paths)
    df = records.select(F.struct("*").alias("row"), F.col("record").alias("value"))
    if isinstance(record_type, StructType):
        # All rows share one fingerprint, so the query plan only needs the matching layout.
        record = TypedValue(F.col("value"), record_type)
        paths = record.paths(depth).intersection(known_paths)
        layouts = [
            layout for layout in layouts if paths.issuperset(layout.required_paths())
        ][:1]
        fingerprint = F.xxhash64(F.lit(sorted(paths)).cast("array<string>"))
        layout_name = F.lit(layouts[0].name if layouts else None).cast("string")
        classified = df.withColumns({"fingerprint": fingerprint, "layout": layout_name})
    else:
        record = JsonValue(F.col("value"))
        parsed = df.withColumn("value", parse_json_variant(F.col("value")))
        paths = F.array_intersect(F.lit(known_paths), record.paths(depth))
        classified = _with_layouts(parsed.withColumn("paths", paths), layouts)
    turn_exprs = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(p.turns(record) for p in layout.parts)),
        )
        for layout in layouts
    )
    is_parsed = F.isnotnull("value") & F.forall(
        "turns", lambda turn: turn.text.isNotNull()
    )
    return unpack_rows(
        classified.withColumn(
            "turns", F.coalesce(*turn_exprs, F.lit(None).cast(TURNS_SCHEMA))
        ),
        fingerprint=F.col("fingerprint"),
        layout=F.col("layout"),
        turns=F.when(is_parsed, F.col("turns")),
    )


def _with_layouts(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``paths`` and the first matching ``layout``."""
    layout_matches = (
        F.when(
            F.size(F.array_except(F.lit(layout.required_paths()), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    )
    fingerprinted = df.withColumn("fingerprint", F.xxhash64("paths"))
    layout_lookup = broadcast_if_small(
        fingerprinted.select("fingerprint", "paths")
        .distinct()
        .select("fingerprint", F.coalesce(*layout_matches).alias("layout"))
    )
    return fingerprinted.join(layout_lookup, "fingerprint", "left")


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _extract_text(value: Value) -> Column:
    """Extract text from a plain value or an array of content parts; null for any other array."""

    def extract_part_text(part: Value) -> Column:
        is_skippable = F.isnull(part.string()) | F.isnotnull(
            part.field("type").string()
        )
        return F.coalesce(
            part.field("text").string(), part.scalar(), F.when(is_skippable, "")
        )

    fallback = F.array(F.coalesce(value.string(), F.lit("")))
    return _joined(F.coalesce(value.each(extract_part_text), fallback), "")


def _joined(texts: Column, separator: str) -> Column:
    """Concatenate ``texts`` with ``separator``, returning null if any element is null."""

    def join_if_no_nulls(parts: Column) -> Column:
        return F.when(F.forall(parts, F.isnotnull), F.array_join(parts, separator))

    return F.transform(F.array(texts), join_if_no_nulls)[0]
