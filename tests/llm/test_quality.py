"""Tests for the document quality rules. The spam and noise inputs are synthetic."""

import base64
import random
import textwrap
from pydoc_data.topics import topics

from citeloom.llm import queries, queries_sql
from citeloom.llm.quality import assess_quality, filter_by_quality
from tests.llm.support import (
    index_by_id,
    query_documents,
    kept_clashes,
    make_documents_df,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict, plan

ENGLISH = (
    "The harbour froze early that winter, and the ferries stayed in their berths until March. "
    "People walked across to the island instead, pulling sledges loaded with flour, paraffin and "
    "letters, and on Sundays somebody swept a rink for the children near the lighthouse."
)
RUSSIAN = (
    "В ту зиму гавань замёрзла рано, и паромы простояли у причалов до самого марта. Люди ходили на "
    "остров пешком и тянули за собой сани с мукой, керосином и письмами, а по воскресеньям возле "
    "маяка кто-нибудь расчищал для детей каток."
)
HINDI = (
    "उस साल सर्दियों में बंदरगाह जल्दी जम गया और नावें मार्च तक किनारे पर खड़ी रहीं। लोग आटा, तेल और "
    "चिट्ठियाँ लेकर पैदल ही टापू तक जाते थे, और रविवार को कोई बच्चों के लिए बर्फ़ साफ़ कर देता था।"
)
CHINESE = (
    "那年 冬天 港口 很早 就 结了冰， 渡船 一直 停到 三月。 人们 只好 拉着 装满 面粉、 煤油 和 "
    "信件 的 雪橇 步行 上岛， 每逢 星期天 总有人 在 灯塔 旁边 为 孩子 扫出 一片 溜冰场。"
)


def make_base64_noise(seed, n_lines):
    return base64.encodebytes(random.Random(seed).randbytes(57 * n_lines)).decode()


def base_metrics(rows):
    return bag(row[:7] for row in rows)


def test_sample_matches_sql_and_keeps_documents_labelled_good(spark, sample_dir):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert base_metrics(rows) == bag(
        query_documents(sample_dir, queries_sql.BASE_QUALITY_MEASURES)
    )
    labels = collect_as_dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
    )
    assert all(
        row.kept != row.base_failed for row in rows if labels.get(row.doc_id) == 1
    )


def test_random_texts_match_sql(spark, tmp_path):
    rng, fragments = random.Random(2), [
        *"aaab😀#|<\n\t\x0b\xa0\x1c",
        " ",
        " ",
        "a a a a ",
        "b\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    docs_df = make_documents_df(spark, [None, *texts])
    docs_df.toPandas().to_parquet(tmp_path / "documents.parquet")
    rows = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert base_metrics(rows) == bag(
        query_documents(tmp_path, queries_sql.BASE_QUALITY_MEASURES)
    )


def test_each_rule_sets_reject_reason(spark):
    repetitive_text = " ".join(
        word for word in make_text(1, 400).split() for _ in range(7)
    )
    expected = {
        None: "too_short",
        "": "too_short",
        make_text(2, 19): "too_short",
        make_text(2, 20): None,
        ENGLISH: None,
        RUSSIAN: None,
        make_text(3, 300_000): None,
        f"{ENGLISH} {ENGLISH}": "repeated_words",
        repetitive_text: "repetitive",
        make_base64_noise(4, 100): "incompressible",
        f"{repetitive_text}\n{make_base64_noise(4, 200)}": "bad_chunks",
        f"{make_text(5, 3_000)}\n{make_base64_noise(4, 40)}": None,
    }
    actual = index_by_id(
        assess_quality(make_documents_df(spark, expected)).drop("text").collect()
    )
    assert [actual[n].reject_reason for n in sorted(actual)] == list(expected.values())
    assert all(row.kept == (row.reject_reason is None) for row in actual.values())


def test_rejects_short_junk_and_keeps_short_prose(spark):
    def repeat_words(text, n_words):
        return " ".join(word for word in text.split()[:n_words] for _ in range(4))

    expected = dict.fromkeys([ENGLISH, RUSSIAN, HINDI, CHINESE, f"{ENGLISH} {RUSSIAN}"])
    expected |= dict.fromkeys([f"{ENGLISH} {CHINESE}", f"{ENGLISH} {HINDI}"])
    expected |= {
        repeat_words(text, n): "repetitive"
        for text in (ENGLISH, RUSSIAN)
        for n in (10, 20)
    }
    expected |= {
        " ".join(textwrap.wrap(make_base64_noise(1, n), 12)): "incompressible"
        for n in (6, 12, 20)
    }
    actual = index_by_id(assess_quality(make_documents_df(spark, expected)).collect())
    assert {row.text: row.reject_reason for row in actual.values()} == expected


def test_rejects_long_documents_labelled_bad(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    bad_df = spark.read.parquet(f"{sample_dir}/labels.parquet").where("quality = 0")
    long_df = assess_quality(docs_df.join(bad_df, "doc_id")).where(
        "n_bytes >= 4096 AND NOT base_failed"
    )
    assert {row.kept for row in long_df.collect()} == {False}


def test_keeps_highly_compressible_technical_prose(spark):
    texts = [
        " ".join(topics[name].split())
        for name in ("naming", "objects", "types", "import")
    ]
    assert all(
        row.kept for row in assess_quality(make_documents_df(spark, texts)).collect()
    )


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    rows = [(None, ENGLISH), (1, ENGLISH), (1, ENGLISH), (2, None)]
    docs_df = with_conflicting_columns(table(spark, rows), "kept", "n_words")
    filtered_df = filter_by_quality(docs_df)
    assert plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == docs_df.columns
    assert [kept_clashes(row, "kept", "n_words") for row in filtered_df.collect()] == [
        True
    ] * 3
    assert bag(assess_quality(docs_df).select("kept")) == bag(
        [(True,)] * 3 + [(False,)]
    )
