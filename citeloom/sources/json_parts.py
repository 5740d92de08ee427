"""Split JSON files that are too large for one task at top-level element boundaries.

1. Spark's text source splits each file into byte ranges, then into pieces at closing braces.
   Consecutive pieces are grouped into *chunks*, which never end inside an escape sequence.
2. Each chunk is summarized by its quote parity and its net change in nesting depth, computed for
   both possible start states: outside and inside a string. Running sums over these summaries give
   the actual parser state at the start of each chunk (Ge et al., 2019).
3. Each chunk is split at its first top-level comma. The text between two split points, wrapped in
   the root's brackets, is a *part*.

A file is well-formed if and only if all of its parts are, and the parts preserve element order.
Parsing is left to ``from_json``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from citeloom.sources.scratch import delete_materialized, materialize

PIECES_PER_CHUNK = 2048
# Each top-level element must fit in one task. Parts over this size are not assembled.
MAX_PART_BYTES = 2**29

_CHUNK = ["file", "chunk"]
_PART = ["file", "part"]


def read_parts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``content`` of each zero-indexed ``part`` of every non-empty ``file``.

    ``file`` is a struct of Spark's ``file_name``, ``file_size`` and ``file_modification_time``.
    The content is null if the file is detected as malformed or an array element is too large. An
    oversized object member is replaced with a placeholder, so the root still parses as an object.
    """
    chunks = materialize(_read_chunks(spark, paths))
    split_chunks = materialize(
        _split_at_root_comma(
            chunks.drop("marks").join(_compute_parser_states(chunks), _CHUNK)
        )
    )
    delete_materialized(chunks)
    split_counts = split_chunks.select(
        *_CHUNK, F.count_if("is_cut").over(_chunk_window()).alias("cuts")
    )
    stack_expr = "stack(2, cuts - int(is_cut), head, is_cut, cuts, tail, false) AS (part, text, is_cut)"
    fragments = split_chunks.join(split_counts, _CHUNK).selectExpr(
        *_CHUNK, "root", "is_sound", stack_expr
    )
    part_stats = fragments.groupBy(*_PART, "root", "is_sound").agg(
        (F.sum(F.octet_length("text")) <= MAX_PART_BYTES).alias("fits"),
        F.bool_or("is_cut").alias("is_cut"),
    )
    part_stats = materialize(part_stats)
    bodies = (
        fragments.join(part_stats.filter("is_sound AND fits"), _PART, "left_semi")
        .groupBy(_PART)
        .agg(_joined("chunk", "text").alias("body"))
    )
    return part_stats.join(bodies, _PART, "left").select(
        *_PART, _wrap_in_brackets().alias("content")
    )


def _read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as chunks, each with a closing brace added. ``text`` is null for invalid UTF-8."""
    file_metadata = F.struct(
        *(f"_metadata.file_{name}" for name in ("name", "size", "modification_time"))
    )
    pieces = spark.read.text(list(paths), lineSep="}").select(
        file_metadata.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.concat("value", F.lit("}")).alias("piece"),
    )
    return (
        pieces.groupBy(
            "file", F.expr(f"struct(block, serial div {PIECES_PER_CHUNK}) AS chunk")
        )
        .agg(F.try_validate_utf8(_joined("serial", "piece")).alias("text"))
        .withColumns(
            {
                "marks": _extract_structural_chars(F.col("text")),
                "bytes": F.octet_length("text"),
            }
        )
    )


def _compute_parser_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's initial state (``in_string``, ``depth``) and file-level properties."""
    preceding_window = _chunk_window().rowsBetween(Window.unboundedPreceding, -1)
    file_window = _chunk_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marks = F.col("marks")
    summaries = chunks.select(
        *_CHUNK,
        "bytes",
        F.substring(marks, 1, 1).alias("first_mark"),
        _count_quotes(marks).alias("quotes"),
        _depth_delta(marks, F.lit(False)).alias("from_outside"),
        _depth_delta(marks, F.lit(True)).alias("from_inside"),
    ).withColumn(
        "in_string", F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1
    )
    depth_delta = F.expr("if(in_string, from_inside, from_outside)")
    has_extra_brace = F.sum("bytes").over(file_window) > F.col("file.file_size")
    final_depth = F.sum(depth_delta).over(file_window) + has_extra_brace.cast("int")
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (final_depth == 0)
    is_last = F.lead("chunk").over(_chunk_window()).isNull()
    return summaries.select(
        *_CHUNK,
        "in_string",
        F.zeroifnull(F.sum(depth_delta).over(preceding_window)).alias("depth"),
        F.first("first_mark").over(file_window).alias("root"),
        (F.bool_and(F.isnotnull("bytes")).over(file_window) & is_balanced).alias(
            "is_sound"
        ),
        (is_last & has_extra_brace).alias("has_added_brace"),
    )


def _split_at_root_comma(chunks: DataFrame) -> DataFrame:
    """Split each chunk into ``head`` and ``tail`` at its first top-level comma, if any."""

    def advance_state(state: Column, marks: Column) -> Column:
        in_string = state.in_string != (_count_quotes(marks) % 2 == 1)
        depth = state.depth + _depth_delta(marks, state.in_string)
        return F.when(state.is_found, state).otherwise(
            build_state(state.commas + 1, in_string, depth)
        )

    def build_state(comma_count: Column, in_string: Column, depth: Column) -> Column:
        is_found = (comma_count > 0) & ~in_string & (depth == 1)
        fields = {
            "commas": comma_count,
            "in_string": in_string,
            "depth": depth,
            "is_found": is_found,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    initial_state = build_state(F.lit(0), F.col("in_string"), F.col("depth"))
    segments_before_commas = F.expr("slice(steps, 1, size(steps) - 1)")
    head = F.expr("if(stop.is_found, substring_index(text, ',', stop.commas), text)")
    return (
        chunks.withColumn(
            "text", F.expr("left(text, length(text) - int(has_added_brace))")
        )
        .withColumn("steps", F.split(_extract_structural_chars(F.col("text")), ","))
        .withColumn(
            "stop", F.aggregate(segments_before_commas, initial_state, advance_state)
        )
        .withColumn("head", head)
        .selectExpr(
            *_CHUNK,
            "root",
            "is_sound",
            "stop.is_found IS TRUE AS is_cut",
            "head",
            "substring(text, length(head) + 2) AS tail",
        )
    )


def _wrap_in_brackets() -> Column:
    """Add the missing brackets to a part's ``body``. An empty body next to a comma yields null."""
    is_object = F.col("root") == "{"
    is_continuation = F.col("part") > 0
    open_bracket = F.when(~is_continuation, "").when(is_object, "{").otherwise("[")
    close_bracket = F.when(~F.col("is_cut"), "").when(is_object, "}").otherwise("]")
    content = F.concat(open_bracket, "body", close_bracket)
    is_missing_element = (is_continuation | F.col("is_cut")) & content.rlike(
        r"\A\s*+[\[{]\s*+[\]}]"
    )
    is_oversized_member = F.col("is_sound") & is_object & ~F.col("fits")
    return F.when(is_oversized_member, '{"": null}').when(~is_missing_element, content)


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("chunk")


def _joined(order: str, text: str) -> Column:
    return F.array_join(F.sort_array(F.collect_list(F.struct(order, text)))[text], "")


def _extract_structural_chars(text: Column) -> Column:
    """Extract the brackets, commas and unescaped quotes from ``text``."""
    return F.regexp_replace(text, r'[^"\[\]{},\\]++|\\[\\"]?', "")


def _count_quotes(marks: Column) -> Column:
    return F.length(F.translate(marks, "[]{},", ""))


def _depth_delta(marks: Column, in_string: Column) -> Column:
    """Return the net change in nesting depth over ``marks``, ignoring brackets inside strings."""
    unquoted = F.regexp_replace(
        F.concat_ws("", F.when(in_string, '"'), marks), '"[^"]*+"?', ""
    )
    return F.length(F.translate(unquoted, "]},", "")) - F.length(
        F.translate(unquoted, "[{,", "")
    )
