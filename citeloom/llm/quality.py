"""Quality filters based on word counts, repetition and compression ratio.

The compression ratio of prose falls in a narrow band that depends on its length and script. Spam
and looping text compress more, while encoded blobs and noise barely compress. The band is checked
for the whole text and for fixed-size chunks, to catch repetitive and random parts that average out.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import WHITE_SPACE, text_bytes, text_or_empty
from citeloom.llm.shingles import shingle_hashes, word_hashes
from citeloom.llm.tasks import make_arrow_udf, with_struct_fields

SYMBOLS = b"#*$%&|<>"

# (text size in bytes, min ratio, max ratio), where ratio is compressed size / uncompressed size.
# The bounds are for Latin-script prose, of which legal and technical writing compresses most.
COMPRESSION_RATIO_BANDS = (
    (64, 0.60, 1.25),
    (128, 0.55, 1.02),
    (256, 0.48, 0.87),
    (512, 0.42, 0.78),
    (1_024, 0.37, 0.69),
    (2_048, 0.33, 0.62),
    (8_192, 0.29, 0.55),
    (32_768, 0.27, 0.52),
    (1_048_576, 0.20, 0.50),
)

# (UTF-8 lead bytes, bytes per character, min ratio factor, max ratio factor) for non-Latin
# scripts. Each adjustment is weighted by the script's fraction of the text's bytes.
SCRIPT_ADJUSTMENTS = (
    (range(0xCD, 0xE0), 2, 0.68, 1.0),  # Greek, Cyrillic, Armenian, Hebrew, Arabic
    (range(0xE0, 0xE2), 3, 0.48, 0.9),  # Indic scripts, Thai, Georgian, Ethiopic
    (range(0xE3, 0xEE), 3, 0.85, 1.25),  # Kana, ideographs, Hangul
)
# Mixed-script text has a larger alphabet. An even mix raises the max ratio by this fraction.
MIXED_SCRIPT_TOLERANCE = 0.15

_SCRIPT_LEAD_BYTES = tuple(bytes(script[0]) for script in SCRIPT_ADJUSTMENTS)
_OTHER_BYTES = bytes(range(256)).translate(None, b"".join(_SCRIPT_LEAD_BYTES))

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, compression_ratio double, chunk_ratios array<double>, "
    "script_factors array<struct<low: double, high: double>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` are interpolated over the logarithm of the text length.

    A text with more than ``padded_symbol_percent`` symbols per 100 words compresses well because
    of them. Its min ratio is scaled by ``padded_factor`` to remove the technical prose allowance.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_RATIO_BANDS
    compression_level: int = 3
    chunk_bytes: int = 2_048
    max_bad_chunk_percent: int = 30
    padded_symbol_percent: int = 30
    padded_factor: float = 1.4


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a keep/reject decision to each row, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a shingle that occurs more than once in the text;
    - ``n_bytes``, ``compression_ratio`` (null for empty text) and ``chunk_ratios``;
    - ``script_factors``: script adjustments to the band, for the text and then for each chunk;
    - ``base_failed``: too few words (including null or empty text) or too many repeated words;
    - ``reject_reason``, the first rule that fails, and ``kept``, true if no rule fails.

    Results depend only on each row's text, so ids, ties and duplicate rows have no effect.
    """
    metrics_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_metrics, rules),
        METRICS_SCHEMA,
        partial(_make_compressor, rules),
    )
    metrics_df = with_struct_fields(
        docs, metrics_udf(text_bytes(), F.length(text_or_empty()))
    )

    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    factors = F.col("script_factors")
    min_ratio, max_ratio = _compression_ratio_bounds(
        F.col("n_bytes"), factors[0], rules
    )
    is_padded = 100 * F.col("n_symbols") > rules.padded_symbol_percent * F.col(
        "n_words"
    )
    min_ratio *= F.when(is_padded, rules.padded_factor).otherwise(1.0)

    def is_bad_chunk(ratio: Column, index: Column) -> Column:
        return ~ratio.between(
            *_compression_ratio_bounds(
                F.lit(rules.chunk_bytes), factors[index + 1], rules
            )
        )

    n_bad_chunks = F.size(F.filter("chunk_ratios", is_bad_chunk))
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("compression_ratio") < min_ratio, "repetitive")
        .when(F.col("compression_ratio") > max_ratio, "incompressible")
        .when(
            100 * n_bad_chunks > rules.max_bad_chunk_percent * F.size("chunk_ratios"),
            "bad_chunks",
        )
    )
    assessed_df = metrics_df.withColumns(
        {"base_failed": too_short | too_many_repeats, "reject_reason": reason}
    )
    return assessed_df.withColumn("kept", F.col("reject_reason").isNull())


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with only their original columns."""
    assessed_df = assess_quality(docs.select("text", F.struct("*").alias("row")), rules)
    return assessed_df.filter("kept").select("row.*")


def _compression_ratio_bounds(
    n_bytes: Column, factors: Column, rules: QualityRules
) -> tuple[Column, Column]:
    """Interpolate the min and max ratio for a text length, clamped to the range of the bands."""
    log_size = F.log2(F.greatest(n_bytes, F.lit(1)))
    low, high = map(F.lit, rules.bands[0][1:])
    for band, next_band in pairwise(rules.bands):
        fraction = (log_size - math.log2(band[0])) / math.log2(next_band[0] / band[0])
        weight = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
        low = low + weight * (next_band[1] - band[1])
        high = high + weight * (next_band[2] - band[2])
    return low * factors["low"], high * factors["high"]


def _compute_script_factors(data: bytes) -> tuple[float, float]:
    low = high = 1.0
    if non_latin := data.translate(None, _OTHER_BYTES):
        for lead_bytes, (_, width, low_factor, high_factor) in zip(
            _SCRIPT_LEAD_BYTES, SCRIPT_ADJUSTMENTS
        ):
            share = (
                width
                * (len(non_latin) - len(non_latin.translate(None, lead_bytes)))
                / len(data)
            )
            low += share * (low_factor - 1)
            high += (
                share * (high_factor - 1)
                + 4 * share * (1 - share) * MIXED_SCRIPT_TOLERANCE
            )
    return low, high


def _make_compressor(rules: QualityRules) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=rules.compression_level, write_content_size=False
    )


def _compute_metrics(
    rules: QualityRules, compressor: zstandard.ZstdCompressor, data: bytes, n_chars: int
) -> tuple:
    def compute_ratio(chunk: bytes) -> float:
        return len(compressor.compress(chunk)) / len(chunk)

    def count_occurrences(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    hashed_words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    # Align the last chunk to the end of the text so all chunks have the same size and band.
    last_start = len(data) - rules.chunk_bytes
    starts = (
        [*range(0, last_start, rules.chunk_bytes), last_start]
        if last_start >= 0
        else []
    )
    chunks = [data[start : start + rules.chunk_bytes] for start in starts]
    return (
        len(hashed_words),
        n_chars - count_occurrences(WHITE_SPACE.encode()),
        count_occurrences(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(hashed_words, rules.repeat_window),
        len(data),
        compute_ratio(data) if data else None,
        list(map(compute_ratio, chunks)),
        list(map(_compute_script_factors, [data, *chunks])),
    )


def _count_repeated_words(hashed_words: np.ndarray, shingle_size: int) -> int:
    shingles = shingle_hashes(hashed_words, shingle_size)
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(shingles), mode="clip") == shingles
    )
    return int(np.minimum(np.diff(starts), shingle_size).sum()) + shingle_size
