"""Test line deduplication against a sequential reference implementation."""

import random
import re

from citeloom.llm import queries
from citeloom.llm.documents import WHITE_SPACE
from citeloom.llm.line_dedup import remove_repeated_lines, deduplicate_lines
from tests.llm.support import (
    kept_clashes,
    make_documents_df,
    runs,
    load_sample_texts,
    table,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict, plan


def reference_dedup(texts, window_size=3):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [
            n for n, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        for window in runs(nonblank_indices, window_size):
            content = tuple(lines[n].strip(WHITE_SPACE) for n in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        remaining_lines = (
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        result[doc_id] = ("\n".join(remaining_lines), len(removed_indices))
    return result


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    actual = queries.line_dedup(spark, sample_dir)
    expected = reference_dedup(load_sample_texts(sample_dir))
    assert collect_as_dict(actual, "doc_id", "text", "n_removed_lines", "n_chars") == {
        doc_id: (text, n_removed, len(text))
        for doc_id, (text, n_removed) in expected.items()
    }
    assert not re.search("Python|Arrow|Pandas", plan(actual))


def test_matches_reference_with_skewed_windows_and_long_text(spark, at_scale):
    rng = random.Random(1)
    lines = ["a", "b", "c", " a\r", "", " ", "d", "é", "ab"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(300)]
    texts += ["x\ny\nz"] * 150 + [
        "".join(f"line {n}\nx\ny\nz\n" for n in range(20_000))
    ]
    actual = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_as_dict(
        actual, "doc_id", "text", "n_removed_lines"
    ) == reference_dedup(dict(enumerate(texts)))


def test_handles_edge_case_rows(spark):
    original = (5, "a\nb\nc\nd")
    rows = [
        (None, "a\nb\nc"),
        original,
        original,
        (6, "new\na\n\nb\nc\nd\nend"),
        (7, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows), "n_removed_lines")
    actual = remove_repeated_lines(docs).collect()
    unchanged = [(*original, ()), (*original, ()), (7, None, ()), (7, "", ())]
    assert bag((row.doc_id, row.text, row.removed_spans) for row in actual) == bag(
        [*unchanged, (6, "new\nend", [(1, 5)]), (None, "", [(0, 2)])]
    )
    assert all(map(kept_clashes, actual))

    deduped = deduplicate_lines(docs).collect()
    assert sorted(row.doc_id for row in deduped) == [5, 5, 6, 7, 7]
    assert all(kept_clashes(row, "n_removed_lines") for row in deduped)
