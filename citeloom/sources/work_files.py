"""Read and parse landed files, each expected to contain one JSON array of works.

Files are represented as rows of ``file_name``, ``landed_at`` and ``content``, whether they come
from a table or a folder. The task that reads a file only splits it into records, which are then
repartitioned so that one file does not cause a straggler. A large file in a folder is read by
multiple tasks and yields multiple rows, each with an array of some of its elements and their
offset in ``records_before``.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.functions.text import contains_any
from citeloom.schemas import KEYWORD, WORK, ddl
from citeloom.sources.json_parts import read_parts
from citeloom.sources.paths import SharedPath, listed_files
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    UNLIMITED_JSON_SIZE_OPTIONS,
)

OK = "ok"
NOT_ARRAY = "not_array"
INVALID_JSON = "invalid_json"

# Files in a folder up to this size are read by a single task.
WHOLE_FILE_BYTES_SETTING = "spark.citeloom.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 2**20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | UNLIMITED_JSON_SIZE_OPTIONS
_JSON_GLOB_OPTIONS = {"pathGlobFilter": "*.[jJ][sS][oO][nN]"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECORD_OFFSET_COLUMN = "records_before"

# Possible prefixes of a JSON string literal whose value starts with a brace.
_QUOTED_BRACE_PREFIXES = ('"{', '"\\u007b', '"\\u007B')
_COUNT_COLUMNS = ("cited_by_count", "referenced_works_count")
_MAX_INT = 2**31 - 1


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.json`` files in a folder, or a single file with any name.

    ``landed_at`` is the file's modification time.
    """
    scan = _scan(spark, path)
    return add_skipped_files(_to_work_files(scan), listed_files(scan))


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream a folder's ``.json`` files regardless of age. Move files in only once fully written.

    Each micro-batch includes all new files. Spark can split them into batches only by timestamp,
    which would break file name order for files with equal timestamps. Call ``add_skipped_files``
    on each micro-batch to include empty and large files.
    """
    reader = spark.readStream.format("binaryFile").options(
        **_JSON_GLOB_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _to_work_files(reader.schema(_BINARY_FILE_SCHEMA).load(path))


def add_skipped_files(files: DataFrame, listed_paths: DataFrame) -> DataFrame:
    """Add the files in ``listed_paths`` that the whole-file scan skipped as empty or too large."""
    named_paths = listed_paths.select(
        "path", _decode_file_name(F.substring_index("path", "/", -1))
    )
    skipped_files = materialize(
        named_paths.join(files.select("file_name"), "file_name", "left_anti")
    )
    paths = [_escape_glob(unquote(row.path)) for row in skipped_files.toLocalIterator()]
    if not paths:
        return files
    rows = skipped_files.select("file_name")
    if not _scan_binary_files(files.sparkSession, paths).select("length").isEmpty():
        rows = rows.join(
            _read_large_files(files.sparkSession, paths), "file_name", "left"
        )
    return files.unionByName(rows, allowMissingColumns=True)


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, for valid files, the record count."""
    count = F.array_size("elements").cast("bigint")
    if _RECORD_OFFSET_COLUMN in files.columns:
        return (
            _split(files)
            .groupBy("file_name", "status")
            .agg(F.sum(count).alias("record_count"))
        )
    return _split(files).select("file_name", "status", count.alias("record_count"))


def parse_files(files: DataFrame) -> DataFrame:
    """Return one typed row per record, plus a row with a null ``ord`` per file without records.

    This lets ``records`` and ``unusable_files`` share one pass over the text. Each file is a batch:
    its ``landed_at`` becomes ``fetched_at`` and ``ord`` numbers its records from 1. For duplicate
    keys in an object, the last value is used. Counts that overflow a 32-bit integer are clamped.
    """
    split_files = _split(files).withColumn(
        "objects",
        _nullify_non_objects(F.col("elements"), F.col("content"), _parse_json_array),
    )
    elements = split_files.select(
        "file_name",
        F.col("landed_at").alias("fetched_at"),
        "status",
        (
            F.zeroifnull(_RECORD_OFFSET_COLUMN)
            if _RECORD_OFFSET_COLUMN in files.columns
            else F.lit(0)
        ).alias(_RECORD_OFFSET_COLUMN),
        F.posexplode_outer("objects").alias("index", "element"),
    ).withColumn("ord", F.expr(f"{_RECORD_OFFSET_COLUMN} + index + 1L"))
    lenient_schema = ddl(
        {**WORK, "keywords": "array<string>", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
    )
    parsed = (
        elements.repartition("file_name", "ord")
        .withColumn(
            "work", F.from_json("element", lenient_schema, UNLIMITED_JSON_SIZE_OPTIONS)
        )
        .selectExpr("file_name", "fetched_at", "status", "ord", "work.*", "element")
    )
    # Keywords can be objects or plain strings, sometimes mixed in the same array.
    keyword_objects = _nullify_non_objects(
        F.col("keywords"), F.col("element"), _extract_keyword_texts
    )
    keywords = F.zip_with("keywords", keyword_objects, _parse_keyword)
    counts = {name: _clamp_to_int(F.col(name)) for name in _COUNT_COLUMNS}
    return parsed.withColumns({"keywords": keywords, **counts}).drop("element")


def records(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``parse_files`` to the rows that represent records."""
    return parsed.filter("ord IS NOT NULL").drop("status")


def unusable_files(parsed: DataFrame) -> DataFrame:
    """Filter ``parse_files`` or ``validate_files`` output to files that are not one JSON array."""
    return parsed.filter(F.col("status") != OK).select("file_name", "status")


def _split(files: DataFrame) -> DataFrame:
    """Add ``status`` and, for valid files, ``elements`` (the JSON text of each array element)."""
    content = F.col("content")
    with_sentinel = F.col("sealed")
    status = (
        F.when(F.isnotnull("elements"), OK)
        .when(_has_valid_sentinel(_parse_with_sentinel(content, "string")), NOT_ARRAY)
        .otherwise(INVALID_JSON)
    )
    return (
        files.withColumn("sealed", _parse_with_sentinel(content, "array<string>"))
        .withColumn(
            "elements",
            F.when(_has_valid_sentinel(with_sentinel), F.get(with_sentinel, 0)),
        )
        .withColumn("status", status)
    )


def _nullify_non_objects(
    texts: Column, json: Column, extract_texts: Callable[[Column], Column]
) -> Column:
    """Replace non-objects with null in ``texts``, the result of ``extract_texts(json)``.

    When parsed as text, a string containing JSON is indistinguishable from an object. If the JSON
    may contain such strings, it is parsed again with a leading space inserted into each of them.
    """

    def keep_if_object(text: Column, marked_text: Column) -> Column:
        return F.when(marked_text.startswith("{"), text)

    marked_json = json
    for prefix in _QUOTED_BRACE_PREFIXES:
        marked_json = F.replace(marked_json, F.lit(prefix), F.lit(f'" {prefix[1:]}'))
    marked_texts = F.when(
        contains_any(json, _QUOTED_BRACE_PREFIXES), extract_texts(marked_json)
    ).otherwise(texts)
    return F.zip_with(texts, marked_texts, keep_if_object)


def _parse_json_array(content: Column) -> Column:
    return F.from_json(content, "array<string>", UNLIMITED_JSON_SIZE_OPTIONS)


def _extract_keyword_texts(work: Column) -> Column:
    return F.from_json(work, "keywords array<string>", UNLIMITED_JSON_SIZE_OPTIONS)[
        "keywords"
    ]


def _parse_with_sentinel(content: Column, root_type: str) -> Column:
    """Parse ``[<content>, [<sentinel>]]`` so that trailing content can be detected.

    Spark's parser stops after the first value and ignores the rest. The sentinel, a hash of the
    content, is parsed as the second and last element only if the content is exactly one value.
    """
    text = F.concat(F.lit("["), content, F.lit(",["), _sentinel(), F.lit("]]"))
    return F.from_json(text, f"array<{root_type}>", _STRICT_JSON_OPTIONS)


def _has_valid_sentinel(parsed: Column) -> Column:
    tail = F.slice(parsed, 2, 2).cast("array<string>")
    return tail == F.array(F.format_string("[%s]", _sentinel()))


def _sentinel() -> Column:
    return F.xxhash64("content").cast("string")


def _parse_keyword(text: Column, as_object: Column) -> Column:
    fallback = F.struct(text, F.lit(None)).cast(KEYWORD)
    return F.coalesce(
        F.from_json(as_object, KEYWORD, UNLIMITED_JSON_SIZE_OPTIONS), fallback
    )


def _clamp_to_int(count: Column) -> Column:
    return F.coalesce(count.try_cast("int"), (F.signum(count) * _MAX_INT).cast("int"))


def _scan(spark: SparkSession, path: str) -> DataFrame:
    if not SharedPath(spark, path).is_file():
        return spark.read.format("binaryFile").options(**_JSON_GLOB_OPTIONS).load(path)
    scan = _scan_binary_files(spark, [_escape_glob(path)])
    if not scan.inputFiles():
        raise ValueError(f"Spark takes {path} for a hidden file; give it another name")
    return scan


def _scan_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _read_large_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read large files in parts: all parts of a valid file, one failing part of an invalid file."""
    parts = read_parts(spark, paths).select(
        _decode_file_name(F.col("file.file_name")),
        F.col("file.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        "part",
        "content",
    )
    validated_parts = materialize(
        _split(parts).select(
            *parts.columns, "status", F.array_size("elements").alias("records")
        )
    )
    file_window = Window.partitionBy("file_name")
    status = F.col("status")
    failing_part = (
        F.min(F.when(status != OK, F.struct(status == NOT_ARRAY, "part")))
        .over(file_window)
        .part
    )
    record_offset = F.sum("records").over(file_window.orderBy("part")) - F.col(
        "records"
    )
    part_offsets = validated_parts.select(
        "file_name",
        "part",
        failing_part.alias("at_fault"),
        record_offset.alias(_RECORD_OFFSET_COLUMN),
    )
    selected_parts = part_offsets.filter("at_fault IS NULL OR part = at_fault")
    return validated_parts.join(selected_parts, ["file_name", "part"]).select(
        *parts.drop("part").columns, _RECORD_OFFSET_COLUMN
    )


def _to_work_files(scan: DataFrame) -> DataFrame:
    max_bytes = scan.sparkSession.conf.get(
        WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)
    )
    return scan.filter(F.col("length") <= int(max_bytes)).select(
        _decode_file_name(F.col("_metadata.file_name")),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def _decode_file_name(name: Column) -> Column:
    """URL-decode a file name. Plus signs are literal in paths, unlike in form encoding."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name")
