"""Compare incrementally updated author metrics with a full recompute."""

from pyspark.sql import functions as F

from citeloom.operators.metric_updates import apply_metric_deltas, compute_link_deltas
from citeloom.operators.metrics import recompute_author_metrics
from citeloom.plans.deploy import deploy_store
from citeloom.plans.importing import import_records
from citeloom.plans.upkeep import cascade_delete, refresh_citations
from citeloom.queries import SETTINGS
from citeloom.schemas import AUTHOR_PAPERS, CITATION_UPDATES, RAW_WORKS, REMOVALS
from citeloom.sources.store import Store
from citeloom.sources.tables import read_corpus, read_table
from tests.support import bag, corpus, collect_as_dict


def test_incremental_metrics_match_full_recompute(spark, odd_dir, tmp_path, at_scale):
    store = Store(spark, tmp_path)
    deploy_store(read_corpus(spark, odd_dir), store)
    works_df, updates_df = (
        read_table(spark, odd_dir, table) for table in (RAW_WORKS, CITATION_UPDATES)
    )
    steps = (
        lambda: import_records(
            works_df.filter(F.day("fetched_at") == 19), store, SETTINGS.imports
        ),
        lambda: refresh_citations(updates_df, store),
        lambda: cascade_delete(read_table(spark, odd_dir, REMOVALS), store),
        lambda: import_records(
            works_df.filter(F.day("fetched_at") > 19), store, SETTINGS.imports
        ),
    )
    for step in steps:
        step()
        assert bag(store.corpus().authors) == bag(
            recompute_author_metrics(store.corpus())
        )
        links_df = store.corpus().paper_authors.select(*AUTHOR_PAPERS.key)
        assert bag(store.read(AUTHOR_PAPERS.name)) == bag(links_df)


def test_flags_authors_for_recompute_only_when_deltas_are_insufficient(spark):
    """Each author starts with an h-index of 2; their ID describes the change to one paper."""
    baseline_papers = [(9, "2020-01-01"), (2, "2021-01-01"), (0, "2022-01-01")]
    changes = {
        "top paper gains": (0, 50, "2020-01-01"),
        "weak paper draws level": (2, 2, "2022-01-01"),
        "middle paper is redated": (1, 2, "2030-01-01"),
        "DOUBT weak paper overtakes": (2, 3, "2022-01-01"),
        "DOUBT counted paper falls": (1, 1, "2021-01-01"),
        "DOUBT first paper is redated": (0, 9, "2021-06-01"),
    }

    def build_corpus(changed):
        papers, links = [], []
        for author, (index, *new_values) in changes.items():
            for n, old_values in enumerate(baseline_papers):
                citations, pub_date = (
                    new_values if changed and n == index else old_values
                )
                links.append({"paper_id": f"{author} {n}", "author_id": author})
                papers.append(
                    links[-1]
                    | {"cited_by_count": citations, "publication_date": pub_date}
                )
        return corpus(
            spark, papers, [{"author_id": author} for author in changes], links
        )

    before = build_corpus(changed=False)
    after = build_corpus(changed=True)._replace(
        authors=recompute_author_metrics(before)
    )
    deltas_df = compute_link_deltas(
        after, before.papers, after.papers, after.paper_authors.limit(0)
    )
    updated_df = apply_metric_deltas(after.authors, deltas_df)
    assert collect_as_dict(updated_df, "author_id", "in_doubt") == {
        a: "DOUBT" in a for a in changes
    }
