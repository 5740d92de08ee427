"""Data quality check execution: violations, failure counts, samples and the quality gate."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.numbers import exact_percentage, sum_or_zero
from citeloom.operators.checks import (
    AUTHOR_COUNT_MISMATCH,
    NO_AUTHORS,
    NO_FIRST_AUTHOR,
    SHARED_DOI,
    Check,
    all_papers,
    papers_with_link_counts,
)
from citeloom.operators.ranking import top_per_group
from citeloom.session import run_concurrently
from citeloom.sources.tables import create_literal_df

log = logging.getLogger(__name__)

OVERALL = "Overall"

_SORT_KEY_TYPE = "decimal(38,10)"
_CHECKS_SCHEMA = "check_id string, category string, name string, error string"
_SAMPLES_SCHEMA = "check_id string, place int, offender string, details string"
# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class CheckResult:
    """A check's violation count and top-ranked samples, or the error if it could not run."""

    check: Check
    count: int | None
    samples: Sequence[Row] = ()
    error: str | None = None


def find_violations(corpus: Corpus, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check violation, with a ``sort_key``. Unused columns are pruned."""
    violation_dfs = (
        _failures_with_sort_key(corpus, subject_checks).select(
            "_check", "_offender", "_sort_key"
        )
        for subject_checks in _group_by_subject(checks)
    )
    return reduce(DataFrame.union, violation_dfs).toDF(
        "check_id", "offender", "sort_key"
    )


def evaluate_checks(
    corpus: Corpus, checks: Sequence[Check], sample_size: int
) -> list[CheckResult]:
    """Run the checks eagerly, counting and sampling violations in a single pass per subject.

    Nothing is written, and each task emits no more violations per check than the sample size. If a
    pass raises, its checks are retried individually so that a broken check does not fail the rest.
    """

    def evaluate_with_fallback(subject_checks: Sequence[Check]) -> list[CheckResult]:
        try:
            return _evaluate_subject_checks(corpus, subject_checks, sample_size)
        except Exception as error:
            if len(subject_checks) > 1:
                return [
                    result
                    for check in subject_checks
                    for result in evaluate_with_fallback([check])
                ]
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            log.error("check %s could not run: %s", subject_checks[0].check_id, reason)
            return [CheckResult(subject_checks[0], None, error=reason)]

    jobs = (
        partial(evaluate_with_fallback, subject_checks)
        for subject_checks in _group_by_subject(checks)
    )
    return list(
        chain.from_iterable(run_concurrently(corpus.papers.sparkSession, *jobs))
    )


def results_to_dataframes(
    spark: SparkSession, results: Sequence[CheckResult]
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of results (as in ``check_results``) and samples (with JSON ``details``)."""
    result_rows = [
        _described(result.check)
        | {
            "error": result.error,
            "failure_count": result.count,
            "passed": result.count == 0,
        }
        for result in results
    ]
    sample_rows = [sample.asDict() for result in results for sample in result.samples]
    schema = f"{_CHECKS_SCHEMA}, failure_count bigint, passed boolean"
    return create_literal_df(spark, result_rows, schema), create_literal_df(
        spark, sample_rows, _SAMPLES_SCHEMA
    )


def check_results(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. A check passes if it ran and found no violations."""
    checks_df = create_literal_df(
        violations.sparkSession, list(map(_described, checks)), _CHECKS_SCHEMA
    )
    return checks_df.join(
        violations.groupBy("check_id").count(), "check_id", "left"
    ).select(
        *checks_df.columns,
        F.zeroifnull("count").alias("failure_count"),
        F.isnull("count").alias("passed"),
    )


def sample_violations(violations: DataFrame, sample_size: int) -> DataFrame:
    """Return each check's top violations by ``sort_key``, with their rank in ``place``."""
    samples = top_per_group(
        violations, ["check_id"], ["sort_key", "offender"], sample_size
    )
    return samples.select("check_id", "place", "offender")


def with_duplicate_doi_details(
    samples: DataFrame, papers: DataFrame, max_papers: int = 100
) -> DataFrame:
    """Add paper ids and titles to the ``details`` of each sampled duplicate DOI.

    Lists the first ``max_papers`` by id; ``duplicates.papers_with_duplicate_doi`` returns them all.
    """
    key_cols = ["check_id", "offender"]
    dois = samples.filter(F.col("check_id") == SHARED_DOI.check_id).select(key_cols)
    matched = papers.join(F.broadcast(dois), F.col("doi") == F.col("offender"))
    papers_by_doi = (
        top_per_group(
            matched.select(*key_cols, "paper_id", "title"),
            key_cols,
            ["paper_id"],
            max_papers,
        )
        .groupBy(key_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("paper_id", "title"))).alias("papers")
        )
    )
    paper_count = F.from_json("details", "paper_count bigint")["paper_count"].alias(
        "paper_count"
    )
    details = F.when(F.isnull("papers"), F.col("details")).otherwise(
        F.to_json(F.struct(paper_count, "papers"))
    )
    joined = samples.join(F.broadcast(papers_by_doi), key_cols, "left")
    return joined.withColumn("details", details).select(samples.columns)


def summarize(results: DataFrame) -> DataFrame:
    """Aggregate ``check_results`` per category and overall. Any failed check fails its group."""
    run_count = F.count("*")
    passed_count = F.count_if("passed")
    return (
        results.withColumn("category", F.explode(F.array("category", F.lit(OVERALL))))
        .groupBy("category")
        .agg(
            run_count.cast("int").alias("checks_run"),
            passed_count.cast("int").alias("checks_passed"),
            (run_count - passed_count).cast("int").alias("checks_failed"),
            sum_or_zero("failure_count").alias("issues"),
            exact_percentage(passed_count, run_count).alias("pass_percentage"),
            F.when(run_count == passed_count, "PASS").otherwise("FAIL").alias("status"),
        )
    )


def passes_quality_gate(summary: DataFrame | None, force: bool = False) -> bool:
    """Return True if all checks passed, checks were skipped (no summary), or ``force`` is set."""
    if summary is None or force:
        return True
    return summary.filter(F.col("category") == OVERALL).first()["status"] == "PASS"


def get_failing_rows(corpus: Corpus, check: Check) -> DataFrame:
    """Return all rows that fail a check, with the check's details flattened into columns."""
    failures = check.subject(corpus).filter(check.condition)
    select_exprs = (
        f"string({check.offender}) AS offender",
        f"struct({check.details}) AS details",
    )
    return failures.selectExpr(*select_exprs).select("offender", "details.*")


def paper_violations(papers: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per paper and failed row-level check, for remediation."""
    paper_checks = [check for check in checks if check.subject is all_papers]
    gap = _case_by_check(paper_checks, lambda check: f"bigint({check.gap})").alias(
        "gap"
    )
    return _explode_failures(papers, paper_checks).select(
        "paper_id", _check_id(), "doi", "title", gap
    )


def find_authorship_mismatches(corpus: Corpus) -> DataFrame:
    """Return papers whose author columns do not match their links, with a flag per mismatch type."""
    checks_by_flag = {
        "no_authors": NO_AUTHORS,
        "no_first_author": NO_FIRST_AUTHOR,
        "count_mismatch": AUTHOR_COUNT_MISMATCH,
    }
    return (
        papers_with_link_counts(corpus)
        .selectExpr(
            "paper_id",
            "author_count",
            "first_author_name",
            "link_count",
            *(
                f"({check.condition}) IS TRUE AS {name}"
                for name, check in checks_by_flag.items()
            ),
        )
        .filter(" OR ".join(checks_by_flag))
    )


def _described(check: Check) -> dict[str, str]:
    return {"check_id": check.check_id, "category": check.category, "name": check.name}


def _group_by_subject(checks: Sequence[Check]) -> list[list[Check]]:
    checks_by_subject = defaultdict(list)
    for check in checks:
        checks_by_subject[check.subject].append(check)
    return list(checks_by_subject.values())


def _evaluate_subject_checks(
    corpus: Corpus, checks: Sequence[Check], sample_size: int
) -> list[CheckResult]:
    """Evaluate checks that share a subject. Details are computed only for the sampled rows."""
    failures = _failures_with_sort_key(corpus, checks)
    observation = Observation()
    checks_by_alias = {f"check_{index}": check for index, check in enumerate(checks)}
    counts = [
        F.count_if(F.col("_check") == c.check_id).alias(alias)
        for alias, c in checks_by_alias.items()
    ]
    observed = failures.withColumn("_serial", F.monotonically_increasing_id()).observe(
        observation,
        *counts,
        F.count_if(F.col("_serial") % 2**_ROW_BITS == 0).alias("task_runs"),
        F.size(F.collect_set(F.shiftright("_serial", _ROW_BITS))).alias("tasks"),
    )
    top_failures = top_per_group(
        observed, ["_check"], ["_sort_key", "_offender"], max(sample_size, 1)
    )
    details = _case_by_check(
        checks, lambda check: f"to_json(struct({check.details}))"
    ).alias("details")
    samples = top_failures.select(
        _check_id(), "place", F.expr("_offender AS offender"), details
    ).collect()
    if not samples:
        return [CheckResult(check, 0) for check in checks]
    metrics = observation.get
    # A task rerun after executor loss is double-counted in the observed metrics, so recount.
    if metrics["task_runs"] != metrics["tasks"]:
        metrics = failures.agg(*counts).first()
    limited_samples = [row for row in samples if row.place <= sample_size]
    return [
        CheckResult(
            check,
            metrics[alias],
            [row for row in limited_samples if row.check_id == check.check_id],
        )
        for alias, check in checks_by_alias.items()
    ]


def _explode_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Emit each row once per failed check, with the check id in ``_check``, in a single pass."""
    failed_check_ids = (
        F.when(F.expr(check.condition), check.check_id) for check in checks
    )
    return (
        df.filter(" OR ".join(f"({check.condition})" for check in checks))
        .withColumn("_check", F.explode(F.array(*failed_check_ids)))
        .filter("_check IS NOT NULL")
    )


def _failures_with_sort_key(corpus: Corpus, checks: Sequence[Check]) -> DataFrame:
    record_key = _case_by_check(checks, lambda check: f"string({check.offender})")
    failures = _explode_failures(checks[0].subject(corpus), checks)
    return failures.withColumns(
        {"_offender": record_key, "_sort_key": _case_by_check(checks, _sort_key)}
    )


def _case_by_check(
    checks: Sequence[Check], build_expr: Callable[[Check], str]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("_check") == c.check_id, F.expr(build_expr(c))) for c in checks)
    )


def _check_id() -> Column:
    return F.col("_check").alias("check_id")


def _sort_key(check: Check) -> str:
    """Build an ascending SQL sort key with the same type for all checks. Null counts as largest."""
    parts = [
        f"-CAST({sort_expr} AS {_SORT_KEY_TYPE})" for sort_expr in check.largest_first
    ]
    for sort_expr in check.smallest_first:
        parts += [
            f"CAST({expr} AS {_SORT_KEY_TYPE})"
            for expr in (f"isnull({sort_expr})", sort_expr)
        ]
    return f"CAST(array({', '.join(parts)}) AS array<{_SORT_KEY_TYPE}>)"
