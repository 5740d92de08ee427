"""The command line: ``python -m citeloom <job> ...``. The exit status is 0 only on success."""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.stemming import ANALYZERS, ENGLISH
from citeloom.operators import index_search, search
from citeloom.operators.checks import Check
from citeloom.operators.institutions import look_up_links
from citeloom.operators.views import run_sql
from citeloom.plans import (
    audit,
    crediting,
    daily,
    dashboard,
    deploy,
    fetch,
    importing,
    indexing,
    mending,
    upkeep,
)
from citeloom.queries import (
    authors,
    models,
    network,
    quality,
    discover_queries,
    reports,
)
from citeloom.queries.store import normalize_institutions
from citeloom.schemas import (
    AUTHORS,
    CITATION_UPDATES,
    CONCEPTS,
    PAPER_AUTHORS,
    PAPERS,
    RAW_WORKS,
    REMOVALS,
    SEARCH_REQUESTS,
)
from citeloom.session import get_session
from citeloom.settings import Settings
from citeloom.sources import work_files
from citeloom.sources.key_ranges import PARTITION_ROWS_SETTING
from citeloom.sources.paths import SharedPath
from citeloom.sources.scratch import materialize
from citeloom.sources.staging import read_in_rank_order
from citeloom.sources.store import Store, empty_corpus
from citeloom.sources.tables import (
    create_literal_df,
    read_corpus,
    read_table,
    stream_table,
)
from citeloom.sources.versioned import VersionedTables
from citeloom.streaming.citations import AuthorCitations
from citeloom.streaming.counts import RelevantCounts
from citeloom.streaming.ingest import watch_folder
from citeloom.streaming.retractions import RetractionAlerts

Arguments = argparse.Namespace
# A job returns False if it failed in a way that is no exception.
Job = Callable[[SparkSession, Arguments, Settings], bool | None]

REPORTS = discover_queries(reports, authors, network, quality, models)

_POSITIONAL_ARG_HELP = {
    "data": "folder that holds the input tables as <name>.parquet",
    "store": "location of the store",
    "source": "a store, or a folder of input tables",
    "output": "folder for what the job writes",
    "index": "output folder of the job that built the index",
    "path": "a JSON file, or a folder of them",
    "query": "Spark SQL over the tables and views",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citeloom").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    settings = _load_settings(args)
    return 1 if args.job(get_session(args.master), args, settings) is False else 0


def _fetch(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Select, score and rank recent works on AI and stage them as JSON."""
    result = fetch.fetch_works(
        *_load_works_and_concepts(spark, args), args.output, settings.fetch
    )
    print(f"retrieved {result.retrieved}, kept {result.kept}, dropped {result.dropped}")
    print(result.folder)


def _import(spark: SparkSession, args: Arguments, settings: Settings) -> bool:
    """Import JSON files into the store; fail if a file or record did."""
    store = Store(spark, args.store)
    if args.staged:
        records = read_in_rank_order(spark, args.path)
        result = importing.import_records(records, store, settings.imports)
    elif args.dry_run:
        statuses = materialize(
            work_files.validate_files(work_files.read_folder(spark, args.path))
        )
        _write_or_print(statuses.orderBy("file_name"), args.output)
        return work_files.unusable_files(statuses).isEmpty()
    else:
        files = work_files.read_folder(spark, args.path)
        result = importing.import_files(files, store, settings.imports)
    print(json.dumps(result.totals))
    return result.succeeded


def _watch(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Import the files that land in a folder, resuming where the last run stopped."""
    store = Store(spark, args.store)
    watch_folder(args.path, store, settings.imports, args.every).awaitTermination()


def _follow(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Keep live counts, retraction alerts or author citations current from a growing table."""
    table = CITATION_UPDATES if args.stream == "citations" else RAW_WORKS
    rows = stream_table(spark, args.data, table, args.files_per_batch)
    stored = Store.open(spark, args.store).current()
    if args.stream == "counts":
        query = RelevantCounts(spark, args.output).start(
            rows, settings.fetch.min_score, args.every
        )
    elif args.stream == "retractions":
        query = RetractionAlerts(stored, args.output).start(rows, args.every)
    else:
        totals = AuthorCitations(stored, args.output)
        # The store may have moved on since the stream last ran.
        totals.rebase()
        query = totals.start(rows, args.every)
    query.awaitTermination()


def _daily(spark: SparkSession, args: Arguments, settings: Settings) -> bool:
    """Fetch, import and check; store the result only if the checks pass."""
    result = daily.run_daily(
        *_load_works_and_concepts(spark, args),
        Store(spark, args.store),
        args.output,
        settings,
        dry_run=args.dry_run,
        skip_checks=args.skip_checks,
        check_batch=args.check_batch,
        force_store=args.force_store,
        extra_checks=args.checks,
    )
    _write_or_print(result.metrics())
    return result.succeeded


def _deploy(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Create or replace the store, empty or from existing tables."""
    rows = read_corpus(spark, args.data) if args.data else empty_corpus(spark)
    if args.partition_rows:
        spark.conf.set(PARTITION_ROWS_SETTING, args.partition_rows)
    _write_or_print(deploy.deploy_store(rows, Store(spark, args.store), args.dry_run))


def _check(spark: SparkSession, args: Arguments, settings: Settings) -> bool:
    """Run the data checks and write a report; fail unless all pass."""
    corpus = Store.open(spark, args.store).corpus()
    output = VersionedTables(spark, args.output)
    report = audit.run_checks(corpus, output, settings.quality, args.checks)
    text = report.as_text()
    SharedPath(
        spark, f"{args.output}/report-{output.current().number}.txt"
    ).create_text(text)
    print(text)
    return report.passed


def _dashboard(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Write the datasets of the dashboard."""
    corpus = Store.open(spark, args.store).corpus()
    output = VersionedTables(spark, args.output)
    dashboard.refresh_dashboard(corpus, output, settings.quality.today, args.look_back)


def _sql(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Run SQL with bound values; print every row as a line of JSON, or write them as Parquet."""
    _write_or_print(
        run_sql(Store.open(spark, args.store).corpus(), args.query, args.values),
        args.output,
    )


def _report(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Run one report; print every row as a line of JSON, or write them as Parquet."""
    report = REPORTS[args.name]
    taken = inspect.signature(report).parameters
    known = {"today": settings.quality.today, "settings": settings}
    arguments = {
        name: value for name, value in known.items() if name in taken
    } | args.arguments
    _write_or_print(report(spark, args.source, **arguments), args.output)


def _refresh_citations(
    spark: SparkSession, args: Arguments, settings: Settings
) -> None:
    """Apply the table citation_updates to the store."""
    updates = read_table(spark, args.data, CITATION_UPDATES)
    upkeep.refresh_citations(updates, Store.open(spark, args.store))


def _delete(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Delete the papers and authors of the table removals, with their links."""
    upkeep.cascade_delete(
        read_table(spark, args.data, REMOVALS), Store.open(spark, args.store)
    )


def _enforce(spark: SparkSession, args: Arguments, settings: Settings) -> bool:
    """Split the store into valid and rejected rows; fail if any is rejected."""
    corpus = Store.open(spark, args.store).corpus()
    output = VersionedTables(spark, args.output)
    violations = upkeep.enforce_constraints(corpus, output)
    _write_or_print(violations.groupBy("table_name", "rule").count())
    return violations.isEmpty()


def _merge_papers(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Merge the papers that are one work under several ids."""
    mending.merge_duplicate_papers(Store.open(spark, args.store), settings.imports)


def _merge_authors(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Merge the author profiles that share an ORCID."""
    mending.merge_split_authors(Store.open(spark, args.store))


def _merge_journals(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Give journal names that differ only in case or white space their usual spelling."""
    mending.merge_journal_spellings(Store.open(spark, args.store))


def _profile(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Write the statistics of every stored column, and print them as lines of JSON."""
    corpus = Store.open(spark, args.store).corpus()
    output = VersionedTables(spark, args.output)
    _write_or_print(audit.profile_store(corpus, output))


def _affiliations(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Find known institutions in affiliation texts; print how well that went on newer links."""
    links = Store.open(spark, args.store).read(PAPER_AUTHORS.name)
    output = VersionedTables(spark, args.output)
    written = crediting.publish_affiliation_matches(links, output, args.train_before)
    _write_or_print(written.read(crediting.MATCH_QUALITY_TABLE))


def _repair(spark: SparkSession, args: Arguments, settings: Settings) -> bool:
    """Mend years, counts and author lists, then check again; fail unless all checks pass."""
    _, report = mending.repair_store(Store.open(spark, args.store), settings)
    print(report.as_text())
    return report.passed


def _institutions(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Write the tables of institutions and of affiliations, or refresh those of a store."""
    if (stored := VersionedTables(spark, args.source).current()).number:
        indexing.refresh_institutions(stored, VersionedTables(spark, args.output))
    else:
        normalize_institutions(spark, args.source, args.output)


def _abstracts(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Rebuild the abstracts of the table raw_works and index them."""
    works = read_table(spark, args.data, RAW_WORKS)
    indexing.import_abstracts(
        works, VersionedTables(spark, args.output), settings.imports
    )


def _index(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Build the search index of titles, or refresh it from the partitions that have changed."""
    stored = Store.open(spark, args.store).current()
    output = VersionedTables(spark, args.output)
    indexing.refresh_title_index(stored, output, ANALYZERS[args.terms])


def _search(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Search titles or author names; print every match as a line of JSON."""
    stored = Store.open(spark, args.store).current()
    analyzer = ANALYZERS[args.terms]
    requests = _build_search_requests(spark, args.text)
    if args.authors:
        matches = search.search_authors(stored.read(AUTHORS.name), requests)
    elif args.index:
        index = indexing.read_title_index(
            VersionedTables(spark, args.index).current(), analyzer
        )
        matches = index_search.search_titles(
            index, partial(stored.read, PAPERS.name), requests
        )
    else:
        matches = search.search_titles(stored.read(PAPERS.name), requests, analyzer)
    _write_or_print(matches.orderBy("search_id", "place"))


def _search_abstracts(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """Search the imported abstracts; print the best matches as lines of JSON."""
    index = indexing.read_abstract_index(VersionedTables(spark, args.index).current())
    matches = index_search.search_abstracts(
        index, _build_search_requests(spark, args.text)
    )
    _write_or_print(matches.orderBy("search_id", "place"))


def _look_up(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    """List the links of some countries or institutions, from the output of institutions."""
    written = VersionedTables(spark, args.index).current()
    indexes = map(
        written.read, (indexing.AFFILIATIONS_TABLE, indexing.LINK_COUNTRIES_TABLE)
    )
    _write_or_print(
        look_up_links(*indexes, args.countries, args.institutions), args.output
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citeloom", description="Scholarly metadata on Spark."
    )
    parser.add_argument(
        "--settings", metavar="FILE", help="TOML settings; options override them"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    parser.add_argument("-v", "--verbose", action="store_true")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *positionals: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        command = jobs.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional, help=_POSITIONAL_ARG_HELP[positional])
        return command

    _add_fetch_options(add(_fetch, "data", "output"))

    command = add(_import, "path", "store")
    command.add_argument("--output", help="new folder for the result of a dry run")
    modes = command.add_mutually_exclusive_group()
    modes.add_argument(
        "--dry-run", action="store_true", help="only list each file's status"
    )
    modes.add_argument(
        "--staged", action="store_true", help="the path was written by fetch"
    )

    _add_stream_options(add(_watch, "path", "store"))

    command = add(_follow, "data", "store", "output")
    command.add_argument(
        "--stream", choices=("counts", "retractions", "citations"), required=True
    )
    command.add_argument("--files-per-batch", type=int)
    _add_stream_options(command)

    command = add(_daily, "data", "store", "output")
    command.add_argument(
        "--dry-run", action="store_true", help="stage and validate only"
    )
    command.add_argument("--skip-checks", action="store_true")
    command.add_argument(
        "--check-batch", action="store_true", help="check only what is written"
    )
    command.add_argument(
        "--force-store", action="store_true", help="store even if checks fail"
    )
    _add_fetch_options(command)
    _add_quality_options(command)

    command = add(_deploy, "store")
    command.add_argument("--data", help=_POSITIONAL_ARG_HELP["data"])
    command.add_argument("--partition-rows", type=int, help="mean rows of a partition")
    command.add_argument(
        "--dry-run", action="store_true", help="describe it and write nothing"
    )

    _add_quality_options(add(_check, "store", "output"))

    command = add(_dashboard, "store", "output")
    command.add_argument("--today", type=date.fromisoformat)
    command.add_argument("--look-back", type=int, default=730, metavar="DAYS")

    command = add(_sql, "store", "query")
    command.add_argument(
        "--values", type=json.loads, help="JSON object for :name, or list for ?"
    )
    command.add_argument("--output", help="new folder for the result")

    command = add(_report, "source")
    command.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    command.add_argument(
        "--arguments", type=json.loads, default={}, help='e.g. {"author": "A1"}'
    )
    command.add_argument("--today", type=date.fromisoformat)
    command.add_argument("--output", help="new folder for the result")

    add(_refresh_citations, "data", "store")
    add(_delete, "data", "store")
    add(_enforce, "store", "output")
    add(_merge_papers, "store")
    add(_merge_authors, "store")
    add(_merge_journals, "store")
    add(_profile, "store", "output")
    add(_institutions, "source", "output")
    add(_abstracts, "data", "output")

    command = add(_affiliations, "store", "output")
    command.add_argument(
        "--train-before", type=date.fromisoformat, required=True, metavar="DAY"
    )

    command = add(_repair, "store")
    command.add_argument("--max-citations", type=int, help="the cap on citation counts")
    command.add_argument("--today", type=date.fromisoformat)

    command = add(_index, "store", "output")
    command.add_argument("--terms", choices=ANALYZERS, default=ENGLISH.name)

    command = add(_search, "store")
    command.add_argument("text", nargs="+", help="one or more searches")
    command.add_argument(
        "--authors", action="store_true", help="search names instead of titles"
    )
    command.add_argument("--index", metavar="FOLDER", help="output of the index job")
    command.add_argument("--terms", choices=ANALYZERS, default=ENGLISH.name)

    add(_search_abstracts, "index").add_argument(
        "text", nargs="+", help="one or more searches"
    )

    command = add(_look_up, "index")
    command.add_argument("--countries", nargs="+", default=(), metavar="CODE")
    command.add_argument("--institutions", nargs="+", default=(), metavar="ID")
    command.add_argument("--output", help="new folder for the result")
    return parser


def _add_fetch_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--since", type=date.fromisoformat, help="skip runs before this day"
    )
    command.add_argument("--days-back", type=int)
    command.add_argument("--min-score", type=float)


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", help='keep running and look this often, e.g. "1 minute"'
    )


def _add_quality_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--today", type=date.fromisoformat)
    command.add_argument("--citation-threshold", type=int)
    command.add_argument("--retraction-days", type=int)
    command.add_argument("--sample-size", type=int)
    command.add_argument(
        "--checks",
        type=_read_checks,
        default=(),
        metavar="FILE",
        help="TOML file of own checks",
    )


def _read_checks(path: str) -> list[Check]:
    entries = tomllib.loads(Path(path).read_text(encoding="utf-8"))["check"]
    return [
        Check.from_sql(entry["id"], entry["name"], entry["query"]) for entry in entries
    ]


def _load_settings(args: Arguments) -> Settings:
    """The settings file, or the defaults, overridden by the options of the same name."""
    settings = Settings.load(args.settings) if args.settings else Settings()
    given = {name: value for name, value in vars(args).items() if value is not None}
    sections = {}
    for name, section in vars(settings).items():
        overrides = {f.name: given[f.name] for f in fields(section) if f.name in given}
        sections[name] = replace(section, **overrides)
    return Settings(**sections)


def _load_works_and_concepts(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    works = read_table(spark, args.data, RAW_WORKS)
    if args.since:
        works = works.filter(f"fetched_at >= TIMESTAMP_NTZ '{args.since}'")
    return works, read_table(spark, args.data, CONCEPTS)


def _build_search_requests(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    typed = [
        {"search_id": n, "search_text": text} for n, text in enumerate(texts, start=1)
    ]
    return create_literal_df(spark, typed, SEARCH_REQUESTS.ddl)


def _write_or_print(rows: DataFrame, folder: str | None = None) -> None:
    if folder:
        rows.write.parquet(folder)
        return
    for row in rows.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False))
