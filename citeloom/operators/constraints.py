"""Integrity constraints. Parquet enforces none, so rows are validated and invalid ones rejected."""

import operator
from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS, Table
from citeloom.session import run_concurrently
from citeloom.sources.scratch import materialize

# Valid publication year range, inclusive.
FIRST_YEAR, LAST_YEAR = 1900, 2100

# (rule name, column, violation predicate) tuples per table. Nulls pass range checks.
VALUE_RULES = {
    PAPERS.name: (
        ("not_null", "title", lambda title: title.isNull()),
        (
            "valid_year",
            "publication_year",
            lambda year: ~year.between(FIRST_YEAR, LAST_YEAR),
        ),
        ("valid_citation_count", "cited_by_count", lambda count: count < 0),
        ("valid_reference_count", "referenced_works_count", lambda count: count < 0),
    ),
    AUTHORS.name: (("not_null", "display_name", lambda name: name.isNull()),),
    PAPER_AUTHORS.name: (
        ("valid_sequence", "author_sequence", lambda sequence: sequence < 1),
    ),
}

VIOLATIONS_COLUMN = "broken_rules"


def row_violation_conditions(
    table: Table, columns: Collection[str], get_column: Callable[[str], Column] = F.col
) -> dict[str, Column]:
    """Map each row-level rule on the given columns to its violation condition.

    ``get_column`` resolves a column by name, so the same rules can apply to structs in an array.
    """
    conditions = {
        name: is_violated(get_column(column))
        for name, column, is_violated in VALUE_RULES[table.name]
        if column in columns
    }
    limits = {
        name: limit for name, limit in table.length_limits.items() if name in columns
    }
    too_long = (F.length(get_column(name)) > limit for name, limit in limits.items())
    return {**conditions, "too_long": reduce(operator.or_, too_long)}


def violated_rule_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the rule names whose violation condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def check_constraints(corpus: Corpus) -> Corpus:
    """Add ``broken_rules``, listing each row's value, length, primary and foreign key violations.

    Links must reference valid parent rows, so the valid rows retain referential integrity.
    """
    spark = corpus.papers.sparkSession
    papers, authors, links = run_concurrently(
        spark,
        lambda: _check_table(corpus.papers, PAPERS),
        lambda: _check_table(corpus.authors, AUTHORS),
        lambda: _check_table(corpus.paper_authors, PAPER_AUTHORS),
    )
    orphan_paper_ids, orphan_author_ids = run_concurrently(
        spark,
        lambda: _find_orphan_keys(corpus.paper_authors, valid_rows(papers), "paper_id"),
        lambda: _find_orphan_keys(
            corpus.paper_authors, valid_rows(authors), "author_id"
        ),
    )
    links = _flag_violating_keys(links, "paper_fk", orphan_paper_ids)
    return Corpus(
        papers, authors, _flag_violating_keys(links, "author_fk", orphan_author_ids)
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows with no violations, dropping the violations column."""
    return checked.filter(F.size(VIOLATIONS_COLUMN) == 0).drop(VIOLATIONS_COLUMN)


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Return the rows with at least one violation."""
    return checked.filter(F.size(VIOLATIONS_COLUMN) > 0)


def list_violations(rejected: DataFrame, table: Table) -> DataFrame:
    """Explode rejected rows into one row per violation."""
    return rejected.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws("|", *table.key).alias("row_key"),
        F.explode(VIOLATIONS_COLUMN).alias("rule"),
    )


def _check_table(df: DataFrame, table: Table) -> DataFrame:
    has_null_key = reduce(operator.or_, (F.isnull(column) for column in table.key))
    conditions = {
        **row_violation_conditions(table, df.columns),
        "primary_key": has_null_key,
    }
    duplicate_keys = materialize(
        df.groupBy(*table.key).count().filter("count > 1").drop("count")
    )
    checked = df.withColumn(VIOLATIONS_COLUMN, violated_rule_names(conditions))
    return _flag_violating_keys(checked, "primary_key", duplicate_keys)


def _find_orphan_keys(links: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    return materialize(links.select(key).distinct().join(parents, key, "left_anti"))


def _flag_violating_keys(checked: DataFrame, rule: str, keys: DataFrame) -> DataFrame:
    """Append ``rule`` to the violations of rows that match ``keys``.

    Violating keys are computed from the key columns alone and are usually few enough to
    broadcast, which avoids shuffling the wide rows.
    """
    flagged = checked.join(keys.withColumn("_rule", F.lit(rule)), keys.columns, "left")
    violations = F.array_compact(F.array_append(VIOLATIONS_COLUMN, F.col("_rule")))
    return flagged.withColumn(VIOLATIONS_COLUMN, violations).select(*checked.columns)
