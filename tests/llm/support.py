"""Helpers and small synthetic corpora for testing the text operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ärn éch ost ilm".split()
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row lines spans size digest text_id serial queue data codes hash a.b".split()
)

# Tokenizer edge cases: whitespace, suffixes, combining marks, special tokens, new Unicode letters.
EDGE_CASE_FRAGMENTS = (
    *" \t\n\r\x0b\x00\x1c\x85\xa0 　'.,!<|>_▁",
    *"aeSßİΣ19٣Ⅷ龘한😀̖́가�՘\U00011de0\U00010d50",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "tion",
        "<|endoftext|>",
        "</s>",
        "<unk>",
        "111",
        "aaaa",
    ),
)


def words(rng, count):
    """Generate random words from a vocabulary large enough to avoid accidental 5-gram matches."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed, word_count):
    return " ".join(words(random.Random(seed), word_count))


def apply_random_edits(rng, original, num_edits):
    """Return a copy of a word list with random substitutions, deletions and insertions."""
    result = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return result


def make_edge_case_texts(seed, count, max_fragments):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def table(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs, *more):
    """Add ``CONFLICTING_COLUMNS`` and ``more`` as columns, each with its own name as the value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *more))
    )


def kept_clashes(row, *more):
    return all(row[name] == name for name in (*CONFLICTING_COLUMNS, *more))


def index_by_id(rows):
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def query_documents(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{Path(data_dir) / 'documents.parquet'}'"
        )
        return connection.execute(sql).fetchall()


def load_sample_texts(data_dir):
    return dict(query_documents(data_dir, "SELECT doc_id, text FROM documents"))


def plain_words(text):
    """Split text on whitespace into byte strings, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def runs(items, window_size):
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]
