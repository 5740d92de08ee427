"""Detect passages that are exact or near duplicates of earlier passages in the corpus.

1. Identical texts are deduplicated, and each distinct text is reduced to its compact windows.
2. Windows are grouped by min-hash, and each is linked to the earliest text in its group. A passage
   shared by a million texts thus produces a million links instead of all pairs.
3. The windows linking a text to one source are merged as intervals. Where enough of them overlap,
   some subsequence shares that many min-hashes (votes) with the source, so the span is a candidate.
4. Both spans are extracted and aligned, and their Jaccard similarity is verified.

In a group of three or more, the earliest text may contain the min-hash but not the passage. Where
such groups could leave a subsequence with too few votes, it is also grouped by a hash of its full
content, so every exact duplicate is found. The shingles around such groups are indexed too, and
words not yet covered by a passage are compared with the first and the most recent earlier
occurrence of each of their shingles. These steps are linear and resolve most of a large group. The
remaining words are then compared with every earlier text that could be their source, however many
there are, so large groups cause no missed matches. For this, each group is collected into tiles of
bounded size and never expanded into one row per pair. For texts just below the similarity
threshold, only the bound computation within tiles remains quadratic, along with the number of tiles
once a group exceeds one. Every reported passage is verified.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.compact_windows import (
    WORD_CODE_BYTES,
    PassageRules,
    compact_windows,
    find_hot_start_ranges,
    exact_windows,
    placed_tokens,
    verified_passages,
    without_words,
    word_codes,
)
from citeloom.llm.contested import (
    PRUNING_HOLDER_THRESHOLD,
    adding_words,
    find_hot_token_ranges,
    probes,
    sifted_tokens,
)
from citeloom.llm.copies import DistinctTexts, document_key
from citeloom.llm.crowds import SKEW_SAMPLE_FRACTION, repeated_hashes
from citeloom.llm.documents import (
    pack_keyed_rows,
    build_text_updates,
    text_bytes,
    unpack_rows,
)
from citeloom.llm.passage_tiles import tile_passages
from citeloom.llm.shuffles import freeing_shuffles
from citeloom.llm.tasks import make_arrow_udf, expand, expand_batches
from citeloom.operators.skew import (
    SALT_COLUMN,
    replicate_per_salt,
    rows_per_slice,
    add_salt,
    salted_join,
)
from citeloom.sources.scratch import (
    broadcast_if_small,
    delete_materialized,
    materialize,
)

WINDOWS_SCHEMA = "hash long, first int, last int, place int, occurrences int"
TOKENS_SCHEMA = "hash long, place int"
POSITION_COLUMNS = ("start_word", "end_word", "source_start_word", "source_end_word")
PASSAGES_SCHEMA = f"source_id long, {', '.join(f'{name} int' for name in POSITION_COLUMNS)}, similarity double"
# Number of words counted as one row when sizing slices. Gives 1.3 MB per tile side by default.
WORDS_PER_ROW = 16


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that duplicates an earlier one in ``source_doc_id``.

    Both are given as zero-based word ranges from ``start_word`` up to ``end_word``, with the
    ``similarity`` of their shingles. Passages may overlap, even those from the same source. An
    exact duplicate document is reported as a single passage of its original. The source has a
    smaller id, or is the same document and starts at least the minimum passage length earlier. Null
    texts and texts below that length have no passages, and duplicate rows are ignored.
    """
    return _find_passages(docs, rules).drop("digest")


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove repeated passages from each row's ``text`` and add ``n_removed_words``.

    The first occurrence of a passage is kept. Other texts, including nulls, are unchanged.
    """
    spans = (
        _find_passages(docs, rules)
        .groupBy(F.struct("doc_id", "digest").alias("key"))
        .agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    )
    remove_words_udf = make_arrow_udf(
        docs.sparkSession, without_words, "text binary, removed long"
    )
    has_spans = F.col("spans").isNotNull()
    spans_or_empty = F.coalesce("spans", F.array())
    data = F.when(has_spans, text_bytes("row.text")).otherwise(F.lit(b""))
    df = pack_keyed_rows(docs, document_key()).join(spans, "key", "left")
    df = df.withColumn(
        "cut",
        remove_words_udf(data, spans_or_empty.start_word, spans_or_empty.end_word),
    )
    text = F.when(has_spans, F.col("cut.text").cast("string")).otherwise(
        F.col("row.text")
    )
    return unpack_rows(
        df, **build_text_updates(docs, text), n_removed_words=F.col("cut.removed")
    )


def _find_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    with freeing_shuffles(docs.sparkSession):
        distinct = DistinctTexts.of(docs)
        encode_udf = make_arrow_udf(docs.sparkSession, word_codes, "binary")
        encoded_texts = materialize(
            distinct.each(encode_udf(text_bytes()).alias("codes"))
        )
        duplicate_ids = distinct.texts.filter("copies > 1").select("text_id")
        with _find_shared_windows(encoded_texts, rules) as shared_windows:
            selected_texts = broadcast_if_small(
                _find_candidate_texts(shared_windows, rules).join(
                    duplicate_ids, "text_id", "full"
                )
            )
            candidate_texts = materialize(
                encoded_texts.join(
                    selected_texts.select("text_id", "crowded.*"), "text_id"
                )
            )
            delete_materialized(encoded_texts)
            exact_links = _find_exact_links(candidate_texts, rules)
            minhash_links = shared_windows.filter(_is_after_source(rules)).withColumn(
                "votes", F.lit(1)
            )
            candidate_pairs = materialize(
                _find_candidate_pairs(
                    exact_links.union(minhash_links.select(exact_links.columns)), rules
                )
            )
        passages = materialize(
            _verified(
                candidate_pairs, candidate_texts.select("text_id", "codes"), rules
            )
        )
        delete_materialized(exact_links, candidate_pairs)
        passages = _add_missed_passages(passages, candidate_texts, rules)
        exact_duplicates = _find_exact_duplicate_passages(
            distinct, candidate_texts, rules
        )
        delete_materialized(candidate_texts)
    source_lookup = distinct.texts.selectExpr(
        "text_id AS source_id", "first_doc_id AS source_doc_id"
    )
    doc_lookup = distinct.texts.selectExpr(
        "text_id", "first_doc_id AS doc_id", "digest"
    )
    doc_passages = passages.join(source_lookup, "source_id").join(doc_lookup, "text_id")
    return doc_passages.select(exact_duplicates.columns).union(exact_duplicates)


def _find_exact_duplicate_passages(
    distinct: DistinctTexts, encoded_texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return a full-text passage for each exact duplicate that meets the minimum length."""
    lengths = encoded_texts.selectExpr(
        "text_id", f"int(length(codes) div {WORD_CODE_BYTES}) AS n_words"
    )
    eligible = lengths.filter(F.col("n_words") >= rules.min_words)
    duplicates = distinct.per_holder(
        distinct.texts.filter("copies > 1").join(eligible, "text_id")
    )
    position_exprs = (
        f"{position} AS {name}"
        for position, name in zip(("0", "n_words") * 2, POSITION_COLUMNS)
    )
    return (
        duplicates.filter("NOT doc_id <=> first_doc_id")
        .selectExpr(
            "doc_id",
            "first_doc_id AS source_doc_id",
            *position_exprs,
            "1D AS similarity",
            "digest",
        )
        .distinct()
    )


def _find_shared_windows(
    encoded_texts: DataFrame, rules: PassageRules
) -> AbstractContextManager:
    """Find windows whose min-hash occurs more than once, linked to its earliest occurrence."""
    build_windows = partial(
        expand_batches, function=partial(compact_windows, rules), returns=WINDOWS_SCHEMA
    )
    return _find_shared_hashes(encoded_texts, build_windows, F.col("occurrences"))


def _find_shared_hashes(
    texts: DataFrame,
    compute_hashes: Callable[[DataFrame], DataFrame],
    weight: Column | int = 1,
) -> AbstractContextManager:
    sample = texts.sample(SKEW_SAMPLE_FRACTION, 0)
    return repeated_hashes(compute_hashes(texts), compute_hashes(sample), F.lit(weight))


def _is_after_source(rules: PassageRules) -> Column:
    return F.expr(
        f"source_id < text_id OR source_id = text_id AND shift >= {rules.min_words}"
    )


def _find_exact_links(candidate_texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Link exact duplicate subsequences in hot ranges. Each link alone meets the vote threshold."""
    hot_texts = candidate_texts.filter(F.size("at") > 0).select(
        "text_id", "codes", "at", "until"
    )
    schema = f"{TOKENS_SCHEMA}, back int, further int"
    build_windows = partial(
        expand, function=partial(exact_windows, rules), returns=schema
    )
    with _find_shared_hashes(hot_texts, build_windows) as duplicates:
        return materialize(
            duplicates.withColumn(
                "source_id", F.expr("if(back > 0, text_id, source_id)")
            )
            .withColumn("shift", F.expr("if(back > 0, back, shift)"))
            .filter(_is_after_source(rules))
            .groupBy(
                "text_id",
                "source_id",
                "shift",
                F.expr(f"place div {rules.span} AS piece"),
            )
            .agg(F.min("place").alias("first"), F.expr("max(place + further) AS last"))
            .withColumn("votes", F.lit(rules.votes))
            .drop("piece")
        )


def _add_missed_passages(
    passages: DataFrame, candidate_texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Add passages whose min-hashes were linked to the wrong source, if they cover new words."""
    hot_texts = candidate_texts.filter(F.size("lows") > 0).select(
        "text_id", "codes", "lows", "highs"
    )
    encoded_texts, known_ranges = hot_texts.select(
        "text_id", "codes"
    ), _collect_known_ranges(passages)

    def extract_tokens(texts: DataFrame) -> DataFrame:
        return expand(
            _join_known_ranges(texts, known_ranges),
            partial(placed_tokens, rules),
            TOKENS_SCHEMA,
        )

    with _find_shared_hashes(hot_texts, extract_tokens) as index:
        probes_df = materialize(_build_probes(index, known_ranges, rules))
        if probes_df.isEmpty():
            return passages
        candidate_pairs = materialize(
            _find_candidate_pairs(
                _link_first_and_previous(probes_df, index, rules), rules
            )
        )
        new_passages = _filter_new_passages(
            _verified(candidate_pairs, encoded_texts, rules), known_ranges
        )
        delete_materialized(candidate_pairs)
        passages = passages.unionByName(new_passages)
        if rules.exhaustive:
            known_ranges = _collect_known_ranges(passages)
            unresolved_spans = materialize(
                _find_unresolved_spans(
                    probes_df, new_passages, index, known_ranges, rules
                )
            )
            members = materialize(_build_hub_members(unresolved_spans, index, rules))
            missed_passages = _filter_new_passages(
                _verify_in_tiles(members, encoded_texts, known_ranges, rules),
                known_ranges,
            )
            passages = passages.unionByName(missed_passages)
            delete_materialized(unresolved_spans, members)
        delete_materialized(probes_df)
    return passages


def _build_probes(
    index: DataFrame, known_ranges: DataFrame, rules: PassageRules
) -> DataFrame:
    """Build ``probes`` for the words of each indexed text that lie outside ``known_ranges``."""
    occurrence = F.struct("place", "holders", "hash", "source_id", "shift")
    schema = (
        "first int, last int, is_sifted boolean, "
        "place int, holders long, hash long, source_id long, shift int"
    )
    queries = _join_known_ranges(
        _collect_by_text(index.filter(_is_after_source(rules)), occurrence),
        known_ranges,
    )
    return expand(queries, partial(probes, rules), schema)


def _filter_new_passages(passages: DataFrame, known_ranges: DataFrame) -> DataFrame:
    """Keep passages with words not covered by ``known_ranges`` or by earlier sources' passages."""
    passages_by_text = _join_known_ranges(
        _collect_by_text(
            passages, F.struct("source_id", *POSITION_COLUMNS, "similarity")
        ),
        known_ranges,
    )
    return materialize(expand(passages_by_text, adding_words, PASSAGES_SCHEMA))


def _link_first_and_previous(
    probes_df: DataFrame, index: DataFrame, rules: PassageRules
) -> DataFrame:
    """Link each probe to the first and the immediately preceding occurrence of its token.

    This only reduces work for the exhaustive search, so hot tokens can safely be split by text id.
    """
    join_keys = ["hash", "text_id", "place"]
    slice_size = rows_per_slice(index.sparkSession)
    occurrences = index.join(
        broadcast_if_small(probes_df.select("hash").distinct()), "hash", "left_semi"
    )
    slice_id = F.expr(
        f"if(holders > {slice_size}, text_id div {slice_size}, 0) AS slice"
    )
    window_spec = Window.partitionBy("hash", "slice").orderBy("text_id", "place")
    lag_cols = {
        "source_id": F.lag("text_id").over(window_spec),
        "source_place": F.lag("place").over(window_spec),
    }
    with_previous = occurrences.select(*join_keys, slice_id).withColumns(lag_cols)
    previous_links = probes_df.drop("source_id").join(with_previous, join_keys)
    previous_links = previous_links.withColumn(
        "shift", F.expr("place - source_place")
    ).filter(_is_after_source(rules))
    link_cols = ["text_id", "source_id", "first", "last", "shift"]
    links = (
        probes_df.select(link_cols).union(previous_links.select(link_cols)).distinct()
    )
    return links.withColumn("votes", F.lit(rules.votes))


def _find_unresolved_spans(
    probes_df: DataFrame,
    new_passages: DataFrame,
    index: DataFrame,
    known_ranges: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Return spans with unchecked sources, their ``probes`` and the most frequent one as ``hub``.

    Probes are rebuilt for texts with ``new_passages``. In other texts, a probe whose token occurs
    at most three times is resolved, as the first and previous occurrences are the only earlier ones.
    """
    changed_ids = broadcast_if_small(new_passages.select("text_id"))
    rebuilt_probes = _build_probes(
        index.join(changed_ids, "text_id", "left_semi"), known_ranges, rules
    )
    max_resolved_count = min(3, rows_per_slice(index.sparkSession))
    end_expr = f"last + {rules.min_words} AS end"
    probe = F.struct("place", "hash", "holders", "is_sifted", "source_id", "shift")
    return (
        probes_df.join(changed_ids, "text_id", "left_anti")
        .withColumn("is_unsettled", F.col("holders") > max_resolved_count)
        .unionByName(rebuilt_probes.withColumn("is_unsettled", F.lit(True)))
        .groupBy("text_id", "first", "last")
        .agg(
            F.max(F.struct("holders", "hash")).hash.alias("hub"),
            F.collect_list(probe).alias("probes"),
            F.bool_or("is_unsettled").alias("is_unsettled"),
        )
        .filter("is_unsettled")
        .selectExpr("hub", "text_id", "first AS start", end_expr, "probes")
    )


def _build_hub_members(
    spans: DataFrame, index: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each hub's query spans, flagged by ``seeks``, and their candidate source spans.

    The spans of a large group share few hubs, and a candidate is added once per hub, not per span.
    Token pruning costs about as much as that, so it is only applied to hot tokens.
    """
    is_hot = F.col("holders") > rows_per_slice(index.sparkSession)
    extent_cols = {"before": F.expr("place - start"), "after": F.expr("end - place")}
    probes_df = spans.select("*", F.inline("probes")).withColumns(extent_cols)
    latest_position = F.expr(
        f"max(struct(text_id, place - {rules.min_words} AS place)) AS latest"
    )
    probe_tokens = broadcast_if_small(
        probes_df.filter("holders > 2")
        .groupBy("hash", (F.col("is_sifted") & is_hot).alias("is_sifted"), "hub")
        .agg(*(F.max(name).alias(name) for name in extent_cols), latest_position)
    )
    postings = index.selectExpr("text_id", "hash", "place", "false AS is_sifted")
    if not (hot_tokens := probe_tokens.filter("is_sifted")).isEmpty():
        index_to_prune = _filter_index_by_texts(
            index, index.join(hot_tokens, "hash", "left_semi")
        )
        tokens = _collect_by_text(index_to_prune, F.struct("place", "holders", "hash"))
        pruned_index = expand(tokens, partial(sifted_tokens, rules), TOKENS_SCHEMA)
        postings = postings.union(pruned_index.selectExpr("*", "true"))
    # If a token occurs exactly twice, its probe already references the only earlier occurrence.
    direct_sources = probes_df.filter("holders = 2").selectExpr(
        "source_id", "hub", "place - shift", *extent_cols
    )
    candidate_sources = (
        postings.join(probe_tokens, ["hash", "is_sifted"])
        .filter("struct(text_id, place) <= latest")
        .select("text_id", "hub", "place", *extent_cols)
        .union(direct_sources)
        .groupBy("text_id", "hub")
        .agg(
            F.expr(f"greatest(min(place - before) - {rules.span}, 0) AS start"),
            F.expr(f"max(place + after) + {rules.span} AS end"),
        )
    )
    queries = spans.selectExpr(
        *candidate_sources.columns, "probes.place", "true AS seeks"
    )
    return queries.union(candidate_sources.selectExpr("*", "array()", "false"))


def _verify_in_tiles(
    members: DataFrame,
    encoded_texts: DataFrame,
    known_ranges: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Find new passages by matching each hub's query spans against its candidate sources.

    Both sides of a large hub are salted into slices, and each pair of slices forms one tile.
    """
    spark = members.sparkSession
    size_expr = f"length(codes) / {WORD_CODE_BYTES * WORDS_PER_ROW}"
    overlap_expr = "filter(arrays_zip(starts, ends), x -> seeks AND x.starts < end AND x.ends > start)"
    excerpts = materialize(
        _join_known_ranges(members.join(encoded_texts, "text_id"), known_ranges)
        .withColumns(
            {"codes": _slice_word_codes("start", "end"), "known": F.expr(overlap_expr)}
        )
        .drop("starts", "ends", "end")
    )
    large_hubs = (
        excerpts.groupBy("hub")
        .agg(
            F.expr(f"sum({size_expr}) FILTER (WHERE seeks) AS seeking"),
            F.expr(f"sum({size_expr}) FILTER (WHERE NOT seeks) AS holding"),
        )
        .filter(F.greatest("seeking", "holding") > rows_per_slice(spark))
    )
    with_hub_sizes = excerpts.join(broadcast_if_small(large_hubs), "hub", "left")
    salted = add_salt(
        with_hub_sizes, "if(seeks, seeking, holding)", ["text_id", "start"]
    )
    replicated = replicate_per_salt(
        salted.withColumnRenamed(SALT_COLUMN, "own"), "if(seeks, holding, seeking)"
    )
    tile_key = F.expr(
        f"if(seeks, array(own, {SALT_COLUMN}), array({SALT_COLUMN}, own))"
    )
    fields = ("seeks", "text_id", "start", "place", "starts", "ends", "codes")
    # Small partitions can be CPU-intensive here, so AQE must not coalesce them by size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        replicated.select("*", "known.starts", "known.ends", tile_key.alias("tile"))
        .repartition(n_partitions, "hub", "tile")
        .groupBy("hub", "tile")
        .agg(F.collect_list(F.struct(*fields)).alias("items"))
        .select("hub", *(f"items.{name}" for name in fields))
    )
    return expand(
        tiles, partial(tile_passages, rules), f"text_id long, {PASSAGES_SCHEMA}"
    )


def _filter_index_by_texts(index: DataFrame, df: DataFrame) -> DataFrame:
    """Keep the index entries whose ``text_id`` appears in ``df``."""
    return index.join(
        broadcast_if_small(df.select("text_id").distinct()), "text_id", "left_semi"
    )


def _collect_by_text(df: DataFrame, item: Column) -> DataFrame:
    """Collect sorted ``item`` structs into one row per ``text_id``, with one array per field."""
    items = F.sort_array(F.collect_list(item)).alias("items")
    grouped = df.repartition("text_id").groupBy("text_id").agg(items)
    field_names = grouped.schema["items"].dataType.elementType.names
    return grouped.select("text_id", *(f"items.{name}" for name in field_names))


def _collect_known_ranges(passages: DataFrame) -> DataFrame:
    """Collect the passage ``starts`` and ``ends`` for each ``text_id``."""
    ranges = _collect_by_text(
        passages, F.expr("struct(start_word AS starts, end_word AS ends)")
    )
    return broadcast_if_small(ranges)


def _join_known_ranges(texts: DataFrame, known_ranges: DataFrame) -> DataFrame:
    """Left-join the ranges from ``_collect_known_ranges``, placing them after ``text_id``."""
    range_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("starts", "ends")
    )
    return texts.join(known_ranges, "text_id", "left").select(
        "text_id", *range_cols, *texts.columns[1:]
    )


def _find_hot_ranges(
    rules: PassageRules, *windows: np.ndarray
) -> tuple[np.ndarray, ...] | None:
    start_ranges = find_hot_start_ranges(rules, *windows)
    return start_ranges and (*start_ranges, *find_hot_token_ranges(rules, *windows))


def _find_candidate_texts(shared_windows: DataFrame, rules: PassageRules) -> DataFrame:
    """Find texts that may contain a passage or its source, with their hot start and token ranges.

    Each text's windows are collected into one row, whose size is bounded by the text length.
    """
    schema = ", ".join(
        f"{name} array<int>" for name in ("at", "until", "lows", "highs")
    )
    hot_ranges_udf = make_arrow_udf(
        shared_windows.sparkSession, partial(_find_hot_ranges, rules), schema
    )
    is_hot = F.expr("holders > 2 OR occurrences > 1 AS is_crowded")
    return (
        shared_windows.repartition("text_id")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("first", "last", is_hot)).alias("own"))
        .filter(F.size("own") >= rules.votes)
        .select(
            "text_id",
            hot_ranges_udf("own.first", "own.last", "own.is_crowded").alias("crowded"),
        )
        .filter("crowded IS NOT NULL")
    )


def _find_candidate_pairs(links: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the ``seeds`` of each contiguous run of windows with enough votes, per text and source.

    The end and start events of adjacent windows cancel out, so few sweep-line events remain.
    """
    pair_keys = ["text_id", "source_id"]
    events = (
        links.repartition(*pair_keys)
        .selectExpr("*", "stack(2, first, votes, last + 1, -votes) AS (at, step)")
        .groupBy(*pair_keys, "shift", "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    window_spec = Window.partitionBy(*pair_keys).orderBy("at", "step", "shift")
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    # Windows belong to the same run as long as their subsequences overlap or are adjacent.
    is_new_run = F.expr(f"depth = step AND at - previous >= {rules.span}")
    max_depth = F.max("depth").alias("depth")
    return (
        events.withColumn("depth", F.sum("step").over(cumulative_window))
        .withColumn("previous", F.lag("at").over(window_spec))
        .withColumn("run", F.count_if(is_new_run).over(cumulative_window))
        .groupBy(*pair_keys, "run", "shift")
        .agg(F.min("at").alias("first"), (F.max("at") - 1).alias("last"), max_depth)
        .groupBy(*pair_keys, "run")
        .agg(
            F.collect_list(F.struct("first", "last", "shift")).alias("seeds"),
            F.min("first").alias("start"),
            (F.max("last") + rules.min_words).alias("end"),
            # Pad the source range, since it may contain words that the text omits.
            F.expr(f"greatest(min(first - shift) - {rules.span}, 0) AS source_start"),
            F.expr(f"max(last - shift) + {rules.min_words + rules.span} AS source_end"),
            max_depth,
        )
        .filter(F.col("depth") >= rules.votes)
        .drop("run", "depth")
    )


def _slice_word_codes(start_col: str, end_col: str) -> Column:
    length = (F.col(end_col) - F.col(start_col)) * WORD_CODE_BYTES
    return F.substring("codes", F.col(start_col) * WORD_CODE_BYTES + 1, length)


def _verified(
    candidate_pairs: DataFrame, encoded_texts: DataFrame, rules: PassageRules
) -> DataFrame:
    position_fields = ", ".join(f"{name}: int" for name in POSITION_COLUMNS)
    verify_udf = make_arrow_udf(
        candidate_pairs.sparkSession,
        partial(verified_passages, rules),
        f"array<struct<{position_fields}, similarity: double>>",
    )
    sources = encoded_texts.withColumnRenamed("text_id", "source_id")
    encoded_pairs = (
        salted_join(candidate_pairs, sources, ["source_id"], ["text_id"])
        .select(
            *candidate_pairs.columns,
            _slice_word_codes("source_start", "source_end").alias("source_codes"),
        )
        .join(encoded_texts, "text_id")
        .withColumn("codes", _slice_word_codes("start", "end"))
    )
    start = F.col("start")
    source_start = F.col("source_start")
    passages = verify_udf(
        "codes",
        "source_codes",
        F.transform("seeds", lambda seed: seed.first - start),
        F.transform("seeds", lambda seed: seed.last - start),
        F.transform("seeds", lambda seed: seed.shift - start + source_start),
        F.when(F.expr("source_id = text_id"), rules.min_words - start + source_start),
    )
    key_cols = ("text_id", "source_id", "start", "source_start")
    relative_passages = encoded_pairs.select(
        *key_cols, passages.alias("passages")
    ).select(*key_cols, F.inline("passages"))
    offsets = zip(POSITION_COLUMNS, (start, start, source_start, source_start))
    absolute_passages = relative_passages.withColumns(
        {name: F.col(name) + offset for name, offset in offsets}
    )
    return absolute_passages.drop("start", "source_start")
