"""Tests for reading landed JSON files. All malformed inputs are synthetic."""

import json
import random

import pytest

from citeloom.operators.flatten import paper_columns
from citeloom.schemas import WORK_FILES
from citeloom.settings import ImportSettings
from citeloom.sources import json_parts, work_files
from tests.support import (
    bag,
    configured,
    create_df,
    make_work_file_row,
    collect_as_dict,
    plan,
    work,
)


def files(spark, *contents):
    return create_df(
        spark, WORK_FILES, [make_work_file_row(str(text), text) for text in contents]
    )


def test_validation_requires_single_json_array(spark):
    invalid = (
        "",
        " ",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        '[{"a"',
        "<p>",
        "],[",
    )
    expected = {
        "[]": ("ok", 0),
        ' \n[null, 1, "],[", {"a": 1, "a": 2}, [[]]]\t': ("ok", 5),
        **dict.fromkeys(('{"results": []}', "null", "7", '"[]"'), ("not_array", None)),
        **dict.fromkeys(invalid, ("invalid_json", None)),
    }
    status_df = work_files.validate_files(files(spark, *expected))
    assert collect_as_dict(status_df, "file_name", "status", "record_count") == expected


def generate_corrupted_texts(text, count):
    """Map random corruptions of `text` to the status and record count from a strict parser."""
    rng, expected = random.Random(2), {}
    for _ in range(count):
        start = rng.randint(0, len(text))
        replacement = "".join(rng.choices('[]{},:"\\ \n0-.e/', k=rng.randint(0, 2)))
        corrupted = (
            text[:start] + replacement + text[start + rng.choice((0, 1, 2, 9, 99)) :]
        )
        try:
            doc = json.loads(corrupted)
            expected[corrupted] = (
                ("ok", len(doc)) if isinstance(doc, list) else ("not_array", None)
            )
        except ValueError:
            expected[corrupted] = ("invalid_json", None)
    return expected


@pytest.fixture
def tiny_parts(spark, monkeypatch):
    """Treat every file as large so that it is split into very small byte ranges."""
    monkeypatch.setattr(json_parts, "PIECES_PER_CHUNK", 2)
    settings = {
        work_files.WHOLE_FILE_BYTES_SETTING: "0",
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, settings):
        yield


def test_corrupted_file_validation_matches_strict_parser(spark):
    expected = generate_corrupted_texts(
        '[{"a": [1.5e3, -0, "x\\u00e9\\"]"], "b": null}, true, []]', 3000
    )
    status_df = work_files.validate_files(files(spark, *expected))
    assert collect_as_dict(status_df, "file_name", "status", "record_count") == expected


def test_split_file_validation_matches_strict_parser(spark, tmp_path, tiny_parts):
    elements = (
        '{"a": [{}, {"b": "}, \\"}é"}], "c\\\\": {}}, "}},{{", {} ,7, [{}, {}], {}'
    )
    expected = generate_corrupted_texts(f"[{elements}]", 250)
    expected |= generate_corrupted_texts(
        f'{{"a": {{}}, "b": {{}}, "c": [{elements}], "d": {{}}}}', 80
    )
    invalid = (
        "",
        "}",
        "[{},{},]",
        "[{},{},,{}]",
        "[{},{},{}]}",
        "[{},{}],[{},{}]",
        "\ufeff[{}]",
    )
    expected |= dict.fromkeys(invalid, ("invalid_json", None)) | {" [ ] ": ("ok", 0)}
    for i, text in enumerate(expected):
        (tmp_path / f"{i}.json").write_text(text, encoding="utf-8")
    (tmp_path / "latin.json").write_bytes('[{},{},{},"é",{},{},{}]'.encode("latin-1"))
    status_df = work_files.validate_files(work_files.read_folder(spark, str(tmp_path)))
    actual = collect_as_dict(status_df, "file_name", "status", "record_count")
    assert actual.pop("latin.json") == ("invalid_json", None)
    assert {text: actual[f"{i}.json"] for i, text in enumerate(expected)} == expected


def test_split_read_preserves_records_and_order(spark, tmp_path, tiny_parts):
    content = [
        n % 9 and work(f"W{n}", title='"}, {\\' * n, keywords=["k"]) for n in range(90)
    ]
    name = "a b+%20[1].json"
    text = json.dumps(content, indent=1)
    (tmp_path / name).write_text(text)
    (tmp_path / "cut off.json").write_text(text[:-1])
    parts_df = work_files.read_folder(spark, str(tmp_path))
    assert max(len(row.content or "") for row in parts_df.collect()) < len(text) / 20
    split_df = work_files.parse_files(parts_df).drop("fetched_at")
    whole_df = work_files.parse_files(
        create_df(spark, WORK_FILES, [make_work_file_row(name, text)])
    )
    assert bag(work_files.records(split_df)) == bag(
        work_files.records(whole_df).drop("fetched_at")
    )
    assert work_files.unusable_files(split_df).collect() == [
        ("cut off.json", "invalid_json")
    ]


def test_oversized_element_does_not_fail_job(spark, tmp_path, tiny_parts, monkeypatch):
    monkeypatch.setattr(json_parts, "MAX_PART_BYTES", 500)
    contents = {
        "flat": [{}] * 200,
        "wrapped": {"results": [{}] * 200},
        "nested": [[{}] * 200],
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content))
    status_df = work_files.validate_files(work_files.read_folder(spark, str(tmp_path)))
    expected = {
        "flat.json": "ok",
        "wrapped.json": "not_array",
        "nested.json": "invalid_json",
    }
    assert collect_as_dict(status_df, "file_name", "status") == expected


def test_very_long_strings_and_numbers_are_valid(spark, tmp_path):
    content = [work("W1", title="x" * 21_000_000, unknown=10**2000), work("W2")]
    (tmp_path / "long.json").write_text(json.dumps(content))
    parsed_df = work_files.parse_files(work_files.read_folder(spark, str(tmp_path)))
    lengths_df = parsed_df.selectExpr("id", "length(title) AS length")
    assert collect_as_dict(lengths_df, "id", "length") == {"W1": 21_000_000, "W2": 10}
    assert "long.json" not in plan(lengths_df)


def test_non_object_elements_preserve_ordinals(spark):
    content = [
        None,
        7,
        json.dumps({"id": "quoted"}),
        [{"id": "nested"}],
        {"id": "é", "new": {}},
    ]
    records_df = work_files.records(work_files.parse_files(files(spark, content)))
    assert collect_as_dict(records_df, "ord", "id") == {
        1: None,
        2: None,
        3: None,
        4: None,
        5: "é",
    }


def test_type_mismatch_nulls_field_and_keeps_record(spark):
    content = [{"cited_by_count": "many", "topics": 3, "id": "W1"}]
    (record,) = work_files.parse_files(files(spark, content)).collect()
    assert (record.id, record.cited_by_count, record.topics) == ("W1", None, None)


def test_keywords_accept_plain_strings(spark):
    keywords = [
        "bare",
        {"display_name": "scored", "score": 0.5},
        None,
        '{"display_name": "x"}',
    ]
    (record,) = work_files.parse_files(
        files(spark, [work(keywords=keywords)])
    ).collect()
    assert record.keywords == [
        ("bare", None),
        ("scored", 0.5),
        (None, None),
        (keywords[3], None),
    ]


def test_duplicate_json_keys_do_not_drop_records_or_keywords(spark):
    keywords = r'[{"display_name": "a", "x": 1, "x": 2}, "b", "\u007B\"display_name\": \"c\"}"]'
    content = (
        r'["{\"id\": \"q\"}", {"id": "old", "id": "W1", "keywords": ' + keywords + "}]"
    )
    actual = collect_as_dict(
        work_files.parse_files(files(spark, content)), "ord", "id", "keywords"
    )
    expected_keywords = [("a", None), ("b", None), ('{"display_name": "c"}', None)]
    assert actual == {1: (None, None), 2: ("W1", expected_keywords)}


def test_counts_beyond_32_bits_are_capped_or_stay_negative(spark):
    content = [
        work(cited_by_count=3_000_000_000, referenced_works_count=-3_000_000_000)
    ]
    parsed_df = work_files.parse_files(files(spark, content))
    (paper,) = parsed_df.select(paper_columns(ImportSettings())).collect()
    assert (paper.cited_by_count, paper.values_capped) == (100_000, 1)
    assert paper.referenced_works_count < 0


def test_invalid_file_is_skipped_and_reported(spark):
    truncated_json = json.dumps([work("W1"), work("W2")])[:-9]
    parsed_df = work_files.parse_files(files(spark, truncated_json, "[]", [work("W3")]))
    assert [record.id for record in work_files.records(parsed_df).collect()] == ["W3"]
    assert work_files.unusable_files(parsed_df).collect() == [
        (truncated_json, "invalid_json")
    ]


def test_reads_directory_or_single_file(spark, tmp_path):
    (tmp_path / "a b+c.json").write_text('[{"title": "Вибраж"}]', encoding="utf-8")
    (tmp_path / "empty.json").write_bytes(b"")
    (tmp_path / "latin.json").write_bytes('["é"]'.encode("latin-1"))
    (tmp_path / "notes.txt").write_text("[]")
    status_df = work_files.validate_files(work_files.read_folder(spark, str(tmp_path)))
    assert collect_as_dict(status_df, "file_name", "status") == {
        "a b+c.json": "ok",
        "empty.json": "invalid_json",
        "latin.json": "invalid_json",
    }
    file_df = work_files.parse_files(
        work_files.read_folder(spark, str(tmp_path / "a b+c.json"))
    )
    assert [record.title for record in file_df.collect()] == ["Вибраж"]


@pytest.mark.parametrize(
    "name", ["works.JSON", "works.txt", "works", "works [1]*.json"]
)
def test_explicit_path_allows_any_extension_and_glob_characters(spark, tmp_path, name):
    (tmp_path / name).write_text(json.dumps([work()]))
    parsed_df = work_files.parse_files(
        work_files.read_folder(spark, str(tmp_path / name))
    )
    assert collect_as_dict(parsed_df, "file_name", "id") == {name: "W1"}


def test_explicit_path_to_hidden_file_raises(spark, tmp_path):
    (tmp_path / "_works.json").write_text("[]")
    with pytest.raises(ValueError, match="hidden"):
        work_files.read_folder(spark, str(tmp_path / "_works.json"))
