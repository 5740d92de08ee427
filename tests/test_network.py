"""Compare the graph jobs with in-memory reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from citeloom.operators import groups, influence, network
from citeloom.operators.collaboration import coauthor_network
from citeloom.operators.duplicates import find_duplicate_groups
from citeloom.operators.groups import resolve_merge_targets, research_groups
from citeloom.queries import network as queries
from citeloom.schemas import PAPERS
from tests.support import (
    bag,
    corpus,
    create_df,
    links,
    collect_as_dict,
    plan,
    fetch_duckdb_rows,
)

HUB_AUTHOR_ID = "A90000000001"


def load_authors_by_paper(data_dir):
    return dict(
        fetch_duckdb_rows(
            data_dir, "SELECT paper_id, list(author_id) FROM paper_authors GROUP BY 1"
        )
    )


def compute_edge_weights(authors_by_paper):
    graph = {
        author: Counter() for authors in authors_by_paper.values() for author in authors
    }
    for authors in authors_by_paper.values():
        for src, dst in combinations(authors, 2):
            graph[src][dst] += 1 / (len(authors) - 1)
            graph[dst][src] += 1 / (len(authors) - 1)
    return graph


def compute_distances(graph, source):
    distances, queue = {source: 0}, [source]
    for author in queue:
        for neighbor in graph[author].keys() - distances.keys():
            distances[neighbor] = distances[author] + 1
            queue.append(neighbor)
    return distances


def find_connected_components(graph):
    components = {}
    for author in sorted(graph):
        if author not in components:
            members = compute_distances(graph, author)
            components |= dict.fromkeys(members, (author, len(members)))
    return components


def compute_pagerank(graph, damping=0.85):
    index = {author: n for n, author in enumerate(graph)}
    adjacency = np.zeros((len(index), len(index)))
    for author, neighbors in graph.items():
        for neighbor, weight in (neighbors or dict.fromkeys(index, 1)).items():
            adjacency[index[neighbor], index[author]] = weight
    coefficients = np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(index), (1 - damping) / len(index))
    return dict(zip(index, np.linalg.solve(coefficients, teleport)))


def compute_modularity(graph, group_by_author):
    internal_weight, degrees = 0, Counter()
    for author, neighbors in graph.items():
        degrees[group_by_author[author]] += sum(neighbors.values())
        internal_weight += sum(
            w
            for neighbor, w in neighbors.items()
            if group_by_author[neighbor] == group_by_author[author]
        )
    total_degree = degrees.total()
    return internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees.values()
    )


def make_coauthor_chain(length):
    return {f"W{n}": [f"A{n:04d}", f"A{n + 1:04d}"] for n in range(length)}


def test_connected_components_match_reference(spark, folder):
    components_df = queries.coauthor_components(spark, folder)
    expected = find_connected_components(
        compute_edge_weights(load_authors_by_paper(folder))
    )
    assert (
        collect_as_dict(components_df, "author_id", "component_id", "component_size")
        == expected
    )


def test_long_chain_forms_single_component(spark):
    authors_by_paper = make_coauthor_chain(1000) | {"solo": ["B"], "pair": ["C", "D"]}
    components_df = network.coauthor_components(links(spark, authors_by_paper))
    assert collect_as_dict(
        components_df, "author_id", "component_id", "component_size"
    ) == find_connected_components(compute_edge_weights(authors_by_paper))


def test_distances_match_reference_bfs(spark, folder):
    graph = compute_edge_weights(load_authors_by_paper(folder))
    distances = collect_as_dict(
        queries.collaboration_distance(spark, folder), "author_id", "distance"
    )
    assert distances == dict.fromkeys(graph) | compute_distances(graph, HUB_AUTHOR_ID)


def test_distances_have_no_depth_limit(spark):
    authors_by_paper = make_coauthor_chain(14) | {"apart": ["B", "C"]}
    distances_df = network.collaboration_distance(
        links(spark, authors_by_paper), "https://works.example/A0000"
    )
    expected = {f"A{n:04d}": n for n in range(15)} | {"B": None, "C": None}
    assert collect_as_dict(distances_df, "author_id", "distance") == expected


def test_distances_are_null_for_unknown_source_author(spark):
    distances_df = network.collaboration_distance(
        links(spark, make_coauthor_chain(1)), "nobody"
    )
    assert collect_as_dict(distances_df, "author_id", "distance") == {
        "A0000": None,
        "A0001": None,
    }


def assert_influence_scores(influence_df, authors_by_paper):
    scores = collect_as_dict(influence_df, "author_id", "influence")
    assert scores == pytest.approx(
        compute_pagerank(compute_edge_weights(authors_by_paper)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_influence_matches_reference_pagerank(spark, folder):
    assert_influence_scores(
        queries.author_influence(spark, folder), load_authors_by_paper(folder)
    )


def test_pagerank_converges_on_bipartite_graphs(spark):
    star = {f"S{n}": ["hub", f"leaf{n}"] for n in range(200)}
    authors_by_paper = (
        star | make_coauthor_chain(30) | {"solo": ["alone"], "own": ["hub"]}
    )
    assert_influence_scores(
        influence.author_influence(links(spark, authors_by_paper)), authors_by_paper
    )


def test_pagerank_recovers_from_lost_cached_blocks(spark, monkeypatch):
    """Simulate executor loss by evicting all cached blocks after every step."""
    sc = spark.sparkContext
    original_materialize = influence.materialize
    evicted_rdd_ids = []
    block_manager_master = sc._jsc.sc().env().blockManager().master()

    def materialize_and_evict_blocks(df):
        materialized_df = original_materialize(df)
        for rdd_id in sc._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return materialized_df

    monkeypatch.setattr(influence, "materialize", materialize_and_evict_blocks)
    authors_by_paper = {"W1": ["A", "B", "C"], "W2": ["A", "B"]}
    assert_influence_scores(
        influence.author_influence(links(spark, authors_by_paper)), authors_by_paper
    )
    assert evicted_rdd_ids


def test_blockwise_coauthor_pairing_matches_reference(spark):
    authors_by_paper = {
        "big": [f"A{n}" for n in range(40)],
        "small": ["A1", "A2"],
        "solo": ["A3"],
    }
    edges_df = coauthor_network(links(spark, authors_by_paper), block_size=6).drop(
        "shared_papers"
    )
    graph = compute_edge_weights(authors_by_paper)
    assert bag(edges_df) == bag(
        (a, b, w) for a in graph for b, w in graph[a].items() if a < b
    )


def test_duplicates_are_grouped_transitively_across_doi_and_title_keys(spark):
    papers = [
        {
            "paper_id": f"W{n:02d}",
            "doi": f"10.1/{n // 2}",
            "title": f"Part {(n + 1) // 2}",
        }
        | {"first_author_name": "Ybe Nol", "cited_by_count": min(n, 40)}
        for n in range(60)
    ]
    papers += [
        {"paper_id": f"P{n}", "doi": "10.0000/pending", "title": "?"} for n in range(3)
    ]
    duplicates_df = find_duplicate_groups(create_df(spark, PAPERS, papers))
    assert bag(duplicates_df) == bag(
        (f"W{n:02d}", "W00", 60, n == 40, "W40") for n in range(60)
    )


def test_detects_planted_communities_despite_hub_and_cross_group_edges(spark):
    rng = random.Random(3)
    planted_groups = [[f"G{group:02d}-{n}" for n in range(8)] for group in range(30)]
    authors_by_paper = {}
    for paper in range(450):
        extra_authors = [rng.choice(rng.choice(planted_groups))] * (paper % 7 == 0) + [
            HUB_AUTHOR_ID
        ] * (paper % 2)
        authors_by_paper[f"W{paper}"] = {
            *rng.sample(planted_groups[paper // 15], rng.randint(2, 5)),
            *extra_authors,
        }
    groups_df = research_groups(
        corpus(spark)._replace(paper_authors=links(spark, authors_by_paper))
    )
    members = defaultdict(set)
    for author, group in collect_as_dict(groups_df, "author_id", "group_id").items():
        members[group] |= {author} - {HUB_AUTHOR_ID}
    assert sum(set(group) in members.values() for group in planted_groups) >= 27


def test_merge_chains_resolve_to_root(spark):
    chain_df = spark.range(1, 12).selectExpr(
        "string(id) AS label", "string(id - 1) AS host"
    )
    merge_targets = collect_as_dict(
        resolve_merge_targets(chain_df.filter("label != '9'")), "label", "host"
    )
    assert merge_targets == {
        str(n): "0" if n < 9 else "9" for n in range(1, 12) if n != 9
    }


def test_chained_groups_merge_transitively_at_low_threshold(spark):
    authors_by_paper = {}
    for level in range(5):
        members, paper_count = [f"T{level}-{n}" for n in range(3)], 4 + level
        authors_by_paper |= {f"own{level}-{n}": members for n in range(paper_count)}
        for n, bridge_author in enumerate(members * (level < 4)):
            authors_by_paper[f"visit{level}-{n}"] = [
                bridge_author,
                *(f"T{level + 1}-{m}" for m in range(3)),
            ]
    authors_by_paper |= {f"elsewhere{n}": [f"X{n}", f"Y{n}"] for n in range(2_000)}
    tables = corpus(spark)._replace(paper_authors=links(spark, authors_by_paper))
    for min_tie, expected_size in ((1.0, 3), (0.05, 15)):
        groups_df = research_groups(tables, settled=0, min_tie=min_tie).filter(
            "author_id LIKE 'T%'"
        )
        assert bag(groups_df.select("group_size")) == {(expected_size,): 15}


def test_sample_groups_have_high_modularity_and_correct_totals(spark, sample_dir):
    groups_df = queries.research_groups(spark, sample_dir)
    authors_by_paper = load_authors_by_paper(sample_dir)
    group_by_author = collect_as_dict(groups_df, "author_id", "group_id")
    assert (
        compute_modularity(compute_edge_weights(authors_by_paper), group_by_author)
        > 0.5
    )

    citations = dict(
        fetch_duckdb_rows(
            sample_dir, "SELECT paper_id, greatest(cited_by_count, 0) FROM papers"
        )
    )
    papers = defaultdict(set)
    sizes = Counter(group_by_author.values())
    for paper in authors_by_paper.keys() & citations.keys():
        for author in authors_by_paper[paper]:
            papers[group_by_author[author]].add(paper)
    assert bag(groups_df) == bag(
        (
            author,
            group,
            sizes[group],
            len(papers[group]),
            sum(map(citations.get, papers[group])),
        )
        for author, group in group_by_author.items()
    )
    assert all(
        group <= author and group_by_author[group] == group
        for author, group in group_by_author.items()
    )


def capture_write_plans(monkeypatch, module, column):
    """Return a list that records the plan of each DataFrame `module` materializes with `column`."""
    original_materialize = module.materialize
    plans = []

    def record_and_materialize(df):
        if column in df.columns:
            plans.append(plan(df))
        return original_materialize(df)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return plans


def test_label_propagation_avoids_shuffling_link_rows(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch, groups, "moved")
    authors_by_paper = {
        "W1": "ABC",
        "W2": "ABC",
        "W3": "XY",
        "W4": "Z",
        "unnamed": [None, None],
    }
    groups_df = research_groups(
        corpus(spark)._replace(paper_authors=links(spark, authors_by_paper))
    )
    assert collect_as_dict(groups_df, "author_id", "group_id") == dict(
        zip("ABCXYZ", "AAAXXZ")
    )
    assert plans and not re.search(
        r"hashpartitioning\([^)]*(_id|label)#", "".join(plans)
    )


def test_pagerank_avoids_shuffling_by_id_on_skewed_graph(spark, at_scale, monkeypatch):
    plans = capture_write_plans(monkeypatch, influence, "walked")
    authors_by_paper = {f"W{n}": ["hub", f"A{n}", f"A{n + 1}"] for n in range(20)}
    authors_by_paper["large"] = ["hub", *(f"A{n}" for n in range(25))]
    assert_influence_scores(
        influence.author_influence(links(spark, authors_by_paper)), authors_by_paper
    )
    assert plans and not re.search(r"hashpartitioning\([^)]*_id#", "".join(plans))
