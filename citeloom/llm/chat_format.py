"""Format conversations as training text with a loss mask, and parse that text back into turns.

The template wraps each turn in control strings. Content is escaped by doubling backslashes and
inserting a backslash after the first character of each control string. Escaped content cannot open
or close a turn, and removing the escape backslashes restores it. Only built-in Spark functions are
used.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import unpack_rows

CODE_POINT_BYTES = 4
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control strings: an opener and closer per role, and three delimiters for other roles.

    The loss mask covers the text of ``trained_roles``, plus their closers if ``train_closers`` is
    set.
    """

    begin: str = "<s>"
    marks: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[RESP]", "</s>"),
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closers: bool = False

    def __post_init__(self):
        if len(set(self.openers)) < len(self.openers):
            raise ValueError("every role needs an opener of its own")
        for control, other in product(self.controls, repeat=2):
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
            overlaps = any(
                other.startswith(control[offset:]) for offset in range(1, len(control))
            )
            if overlaps or (control != other and other in control):
                raise ValueError(
                    f"{control!r} and {other!r} overlap, so a text could forge one"
                )

    @property
    def openers(self) -> list[str]:
        return [*(opener for _, opener, _ in self.marks), self.other_marks[0]]

    @property
    def controls(self) -> list[str]:
        closers = (closer for _, _, closer in self.marks)
        return sorted({self.begin, *self.openers, *closers, *self.other_marks} - {""})


def assemble_conversations(
    records: DataFrame, positions_per_part: int | None = None
) -> DataFrame:
    """Group records by ``conv_id`` and ``part``, concatenating ``turns`` in ``position`` order.

    Null positions sort last, ties are broken by role and text, and duplicates are kept. Records
    with null turns are counted in ``n_unread_records``. A record with a null id gets its own row.

    By default each conversation becomes one row with ``part`` 0. To avoid oversized rows, set
    ``positions_per_part`` to split conversations into parts of that many positions.
    """
    position = F.col("position")
    part = (
        F.floor(position / positions_per_part)
        if positions_per_part
        else F.lit(0).cast("long")
    )
    fragments = records.select(
        "conv_id",
        part.alias("part"),
        F.struct(position.isNull().alias("unplaced"), "position", "turns").alias(
            "piece"
        ),
    )
    grouped = (
        fragments.filter("conv_id IS NOT NULL")
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .union(
            fragments.filter("conv_id IS NULL").select(
                "conv_id", "part", F.array("piece")
            )
        )
    )
    parsed_turns = F.array_compact("pieces.turns")
    num_unparsed = (F.size("pieces") - F.size(parsed_turns)).cast("long")
    return grouped.select(
        "conv_id",
        "part",
        F.flatten(parsed_turns).alias("turns"),
        num_unparsed.alias("n_unread_records"),
    )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to ``turns``, adding ``formatted`` and ``loss_spans`` columns.

    Each span has a ``start`` and an exclusive ``end`` as zero-based code point offsets. Every turn
    with a trained role gets a span, even if it is empty. A null role or text is treated as an empty
    string; null ``turns`` produce null outputs.
    """

    def render_turn(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(""))
        role_opener, role_closer, turn_closer = map(F.lit, template.other_marks)
        openers = (F.when(role == name, opener) for name, opener, _ in template.marks)
        closers = (F.when(role == name, closer) for name, _, closer in template.marks)
        fallback_opener = F.concat(
            role_opener, escape_control_strings(role, template), role_closer
        )
        return F.struct(
            F.coalesce(*openers, fallback_opener).alias("opener"),
            escape_control_strings(F.coalesce(turn.text, F.lit("")), template).alias(
                "body"
            ),
            F.coalesce(*closers, turn_closer).alias("closer"),
            role.isin(*template.trained_roles).alias("trained"),
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        body_end = turn_end - F.length(turn.closer)
        start = (body_end - F.length(turn.body)).alias("start")
        end = (turn_end if template.train_closers else body_end).alias("end")
        return F.when(turn.trained, F.struct(start, end))

    rendered = conversations.select(
        F.struct("*").alias("row"), F.transform("turns", render_turn).alias("marked")
    ).withColumn(
        "texts", F.transform("marked", lambda t: F.concat(t.opener, t.body, t.closer))
    )
    lengths = F.transform("texts", lambda text: F.length(text))
    end_offsets = F.transform(
        _prefix_sums(lengths, F.size("texts")), lambda n: n + len(template.begin)
    )
    return unpack_rows(
        rendered,
        formatted=F.concat(F.lit(template.begin), F.array_join("texts", "")),
        loss_spans=F.array_compact(F.zip_with("marked", end_offsets, build_loss_span)),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of turns."""

    def extract_content(segment: Column, opener: str, closer: str) -> Column:
        length = F.length(segment) - len(opener) - len(closer)
        return unescape_control_strings(F.substring(segment, len(opener) + 1, length))

    def parse_turn(segment: Column) -> Column:
        role_opener, role_closer, turn_closer = template.other_marks
        head, tail = (F.substring_index(segment, role_closer, side) for side in (1, -1))
        candidates = [
            *(
                (o, F.lit(role), extract_content(segment, o, closer))
                for role, o, closer in template.marks
            ),
            (
                role_opener,
                extract_content(head, role_opener, ""),
                extract_content(tail, "", turn_closer),
            ),
        ]
        return F.coalesce(
            *(
                F.when(
                    segment.startswith(opener),
                    F.struct(role.alias("role"), text.alias("text")),
                )
                for opener, role, text in candidates
            )
        )

    segments = F.split(formatted, f"(?={_build_control_pattern(template.openers)})")
    return F.array_compact(F.transform(segments, parse_turn))


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated without separators and unescaped.

    Seeking to a character offset in UTF-8 requires a scan from the start, which would take
    quadratic time on a long conversation. Spans are sliced from a fixed-width UTF-32 copy instead.
    """

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        start = span.start * CODE_POINT_BYTES
        end = span.end * CODE_POINT_BYTES
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
        with_bom = F.concat(
            F.lit(BYTE_ORDER_MARK), F.substring(utf32_bytes, start + 1, end - start)
        )
        return F.decode(with_bom, "UTF-32")

    # Wrap in a single-element array so the text is encoded once for all spans.
    encoded = F.array(F.encode(formatted, "UTF-32"))
    texts = F.flatten(
        F.transform(
            encoded, lambda b: F.transform(loss_spans, lambda s: extract_span(b, s))
        )
    )
    return F.when(
        formatted.isNotNull(), unescape_control_strings(F.array_join(texts, ""))
    )


def escape_control_strings(
    text: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Escape backslashes and the template's control strings in ``text``."""
    return F.regexp_replace(
        text, rf"(?s)\\|(?={_build_control_pattern(template.controls)}).", r"$0\\"
    )


def unescape_control_strings(text: Column) -> Column:
    """Remove the escaping added by ``escape_control_strings``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_control_pattern(controls: list[str]) -> str:
    """Build a regex matching any control string, with a first-character lookahead to fail fast."""
    first_chars = "".join(sorted({re.escape(control[0]) for control in controls}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, controls))})"


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, which scales to very long conversations."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    steps = F.sequence(F.lit(0), F.log2(F.greatest(size, F.lit(1))).cast("int"))
    return F.aggregate(steps, values, scan_step)
