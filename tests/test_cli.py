"""Tests for CLI options, settings files and exit codes."""

import json
from datetime import date

import pytest

from citeloom.cli import main
from citeloom.schemas import CITATION_UPDATES, CONCEPTS, REMOVALS
from citeloom.settings import Settings
from citeloom.sources.store import Store
from citeloom.sources.versioned import VersionedTables
from citeloom.streaming.citations import TOTALS
from tests.support import RUN_TIMESTAMP, create_df, collect_as_dict, work, works

AI = {"id": "C", "display_name": "Artificial intelligence"}


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command, asserts its exit code and returns its stdout lines."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def data(spark, tmp_path):
    update = {
        "paper_id": "W1",
        "cited_by_count": 7,
        "received_at": RUN_TIMESTAMP,
        "updated_date": RUN_TIMESTAMP,
    }
    abstract = {"abstract_inverted_index": {"flood": [1], "Rivers": [0]}}
    tables = {
        "raw_works": works(
            spark,
            work("W1", title="Optimization of rivers", concepts=[AI | {"score": 0.5}])
            | abstract,
            work("W2", concepts=[AI | {"score": 0.2}]),
        ),
        "concepts": create_df(spark, CONCEPTS, [AI]),
        "citation_updates": create_df(spark, CITATION_UPDATES, [update]),
        "removals": create_df(
            spark, REMOVALS, [{"entity": "paper", "entity_id": "W2"}]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/data/{name}.parquet")
    return tmp_path / "data"


def test_commands_run_end_to_end(spark, run, data, tmp_path):
    store_dir = tmp_path / "store"
    index_dir = tmp_path / "index"
    counts, staged_dir = run("fetch", data, tmp_path / "staging", "--min-score", 0.3)
    assert counts == "retrieved 2, kept 2, dropped 0"
    counts, _ = run("fetch", data, tmp_path / "staging", "--since", "2025-06-21")
    assert counts == "retrieved 0, kept 0, dropped 0"
    run("deploy", store_dir)
    assert (
        json.loads(*run("import", "--staged", staged_dir, store_dir))["papers_inserted"]
        == 2
    )
    run("follow", data, store_dir, tmp_path / "live", "--stream", "citations")
    assert VersionedTables(spark, tmp_path / "live").read(TOTALS).collect() == [
        ("A1", 7, 1)
    ]
    run("refresh-citations", data, store_dir)
    run("delete", data, store_dir)
    query = "SELECT total_papers, total_citations FROM authors WHERE author_id = :id"
    (author,) = run("sql", store_dir, query, "--values", '{"id": "A1"}')
    assert json.loads(author) == {"total_papers": 1, "total_citations": 7}
    (paper,) = run(
        "report", store_dir, "papers_by_author", "--arguments", '{"author": "A1"}'
    )
    assert json.loads(paper)["cited_by_count"] == 7
    (violation,) = run("report", store_dir, "paper_violations", "--today", "2025-06-17")
    assert json.loads(violation).items() >= {"check_id": "6.1", "gap": 2}.items()
    run("enforce", store_dir, tmp_path / "valid")
    run("dashboard", store_dir, tmp_path / "dashboard", "--today", "2025-06-30")
    overview = (
        VersionedTables(spark, tmp_path / "dashboard").read("overview_metrics").first()
    )
    assert overview.recent_papers == 1
    run("index", store_dir, index_dir)
    assert (
        json.loads(*run("search", store_dir, "optimize", "--index", index_dir))[
            "paper_id"
        ]
        == "W1"
    )
    assert (
        json.loads(*run("search", store_dir, "name, sume", "--authors"))["author_id"]
        == "A1"
    )
    run("abstracts", data, tmp_path / "abstracts")
    search_result = json.loads(
        *run("search-abstracts", tmp_path / "abstracts", "flooding")
    )
    assert search_result["abstract"] == "Rivers flood"
    run("institutions", store_dir, tmp_path / "institutions")
    assert not run("look-up", tmp_path / "institutions", "--countries", "XA")
    run("merge-papers", store_dir)
    run("merge-authors", store_dir)
    run("merge-journals", store_dir)
    assert len(run("profile", store_dir, tmp_path / "profiles")) == 40 + 12 + 10
    quality = run(
        "affiliations", store_dir, tmp_path / "matches", "--train-before", "2025-01-01"
    )
    assert json.loads(*quality)["held_out_links"] == 0
    run("repair", store_dir, "--max-citations", 5)
    assert collect_as_dict(
        Store(spark, store_dir).corpus().authors, "author_id", "total_citations"
    ) == {"A1": 5}


def test_quality_checks_determine_exit_code(run, data, tmp_path):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "output"
    settings_file = tmp_path / "settings.toml"
    checks_file = tmp_path / "checks.toml"
    settings_file.write_text("[quality]\ntoday = 2025-01-01")
    checks_file.write_text(
        '[[check]]\nid = "7.1"\nname = "Any"\nquery = "SELECT paper_id FROM papers"'
    )
    run("--settings", settings_file, "daily", data, store_dir, output_dir, status=1)
    run(
        "--settings",
        settings_file,
        "daily",
        data,
        store_dir,
        output_dir,
        "--today",
        "2025-06-30",
    )
    run("check", store_dir, output_dir)
    assert "7.1 Any: 1 found" in run(
        "check", store_dir, output_dir, "--checks", checks_file, status=1
    )
    assert "Overall: FAIL" in max(output_dir.glob("report-*.txt")).read_text()


def test_import_fails_on_invalid_file_but_loads_valid_files(spark, run, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps([work()]))
    (tmp_path / "empty.json").write_text("")
    store = Store(spark, tmp_path / "store")
    run("import", "--dry-run", tmp_path / "good.json", store.location)
    run("import", "--dry-run", tmp_path, store.location, status=1)
    assert store.corpus().papers.isEmpty()
    run("import", tmp_path, store.location, status=1)
    assert store.corpus().papers.count() == 1


def test_dry_run_reports_status_of_every_file(spark, run, tmp_path):
    expected = {f"{n:03d}.json": "ok" if n < 150 else "not_array" for n in range(151)}
    for name, status in expected.items():
        (tmp_path / name).write_text("[]" if status == "ok" else "{}")
    args = ("import", "--dry-run", tmp_path, tmp_path / "store")
    output_rows = map(json.loads, run(*args, status=1))
    assert {row["file_name"]: row["status"] for row in output_rows} == expected
    run(*args, "--output", tmp_path / "statuses", status=1)
    assert (
        collect_as_dict(
            spark.read.parquet(f"{tmp_path}/statuses"), "file_name", "status"
        )
        == expected
    )


def test_settings_apply_defaults_and_reject_unknown_keys(tmp_path):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text("[fetch]\ndays_back = 7\n[quality]\ntoday = 2025-06-30")
    settings = Settings.load(settings_file)
    assert (settings.fetch.days_back, settings.fetch.min_score) == (7, 0.7)
    assert settings.quality.today == date(2025, 6, 30)
    for invalid_config in ("[fech]", "[fetch]\ndays = 7"):
        settings_file.write_text(invalid_config)
        with pytest.raises(ValueError):
            Settings.load(settings_file)
