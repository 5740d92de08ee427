"""Deduplicate repeated sequences of lines, such as menus, footers and copied paragraphs.

Every sliding window of consecutive lines is hashed. The first occurrence of each hash in the
corpus is kept and the rest are removed, with overlapping duplicates merged into one span. Only
hashes and positions are aggregated, and only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import (
    WHITE_SPACE,
    pack_keyed_rows,
    build_text_updates,
    unpack_rows,
)
from citeloom.llm.shuffles import freeing_shuffles
from citeloom.operators.skew import with_group_totals
from citeloom.sources.scratch import (
    broadcast_if_small,
    delete_materialized,
    materialize,
)


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each line window from ``text``, keeping every row.

    Occurrences are ordered by ``doc_id`` and then position, so repeats within a document are also
    removed. Lines are trimmed before comparison. Blank lines are excluded from windows and removed
    only inside a span, so null texts and texts with fewer than ``window_size`` non-blank lines are
    unchanged. Duplicate rows get the same result; texts that share an id are ordered by hash.

    Adds ``removed_spans`` (zero-based ``first`` and ``last`` line) and ``n_removed_lines``, and
    updates ``n_chars`` if that column exists.
    """
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.last - span.first + 1
    )
    updates = build_text_updates(docs, F.col("text"))
    return unpack_rows(
        _remove_duplicate_spans(docs, window_size),
        **updates,
        removed_spans=spans,
        n_removed_lines=n_removed
    )


def deduplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove repeated line windows and drop documents that become blank. Adds no columns."""
    has_content = F.btrim("text", F.lit(WHITE_SPACE)) != ""
    retained_text = F.when(F.col("spans").isNull() | has_content, F.array("text"))
    # Use explode: a filter would be pushed down and compute every cleaned text twice.
    deduplicated = _remove_duplicate_spans(docs, window_size).select(
        "row", F.explode(retained_text).alias("text")
    )
    return unpack_rows(deduplicated, **build_text_updates(docs, F.col("text")))


def _remove_duplicate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each ``row`` with its duplicate ``spans`` (null if none) and the remaining ``text``.

    The join shuffles the texts once, unless the spans are small enough to broadcast.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    with freeing_shuffles(docs.sparkSession):
        windows = materialize(_hash_line_windows(docs, window_size))
        spans = broadcast_if_small(_merge_spans(_find_duplicate_windows(windows)))
        delete_materialized(windows)
    has_duplicates = F.col("spans").isNotNull()
    cleaned_text = F.when(
        has_duplicates, _text_outside_spans(F.col("lines"), F.col("spans"))
    )
    return (
        pack_keyed_rows(docs, _document_sort_key())
        .join(spans, "key", "left")
        .withColumn("lines", F.when(has_duplicates, F.split("row.text", "\n")))
        .select("row", "spans", cleaned_text.otherwise(F.col("row.text")).alias("text"))
    )


def _document_sort_key() -> Column:
    """Build the document key whose sort order decides which occurrence of a window is kept."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("hash"),
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's document ``key``, ``first`` and ``last`` line, and 128-bit hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_parts = (
            F.xxhash64(line).alias("high"),
            F.xxhash64(F.lit(1), line).alias("low"),
        )
        return F.when(line != "", F.struct(line_number.alias("number"), *hash_parts))

    def hash_window(first_line: Column, start_index: Column) -> Column:
        window_lines = [
            F.get("lines", start_index + offset) for offset in range(window_size)
        ]
        return F.struct(
            first_line.number.alias("first"),
            window_lines[-1].number.alias("last"),
            F.xxhash64(*(line.high for line in window_lines)).alias("high"),
            F.xxhash64(*(line.low for line in window_lines)).alias("low"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    hashed_lines = docs.select(
        _document_sort_key().alias("key"),
        F.array_compact(F.transform(trimmed, hash_line)).alias("lines"),
    )
    window_starts = F.slice(
        "lines", 1, F.greatest(F.size("lines") - window_size + 1, F.lit(0))
    )
    return hashed_lines.select("key", F.inline(F.transform(window_starts, hash_window)))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("key", "first")
    repeated = with_group_totals(
        windows,
        ["high", "low"],
        "occurrences",
        F.min(position).alias("earliest"),
        spread_by=["key", "first"],
        min_size=2,
    )
    return repeated.filter(position != F.col("earliest"))


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    sorted_windows = F.sort_array(F.collect_set(F.struct("first", "last")))

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first > left.last + 1, F.lit(True))

    span_starts = F.filter(
        "covered", lambda span, i: has_gap(F.get("covered", i - 1), span)
    )
    span_ends = F.filter(
        "covered", lambda span, i: has_gap(span, F.get("covered", i + 1))
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda a, b: F.struct(a.first.alias("first"), b.last.alias("last")),
    )
    return (
        windows.groupBy("key")
        .agg(sorted_windows.alias("covered"))
        .select("key", spans.alias("spans"))
    )


def _text_outside_spans(lines: Column, spans: Column) -> Column:
    def slice_gap_before(span_index: Column) -> Column:
        start = F.coalesce(F.get(spans, span_index - 1).last + 1, F.lit(0))
        end = F.coalesce(F.get(spans, span_index).first, F.size(lines))
        return F.slice(lines, start + 1, end - start)

    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap_before)
    return F.array_join(F.flatten(gaps), "\n")
