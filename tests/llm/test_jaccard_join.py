"""Tests for the Jaccard join and its connected components against an all-pairs reference."""

import random
from itertools import combinations

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_similar_docs,
    generate_text,
)
from yieldloom.llm import jaccard_join, queries
from yieldloom.llm.components import connected_components
from yieldloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from yieldloom.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + size]) for pos in range(max(len(words) - size, 0) + 1)
    ) - {()}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_join(rows, shingle_size, threshold_percent):
    """Return edges between distinct shingle sets, and each document's shingle count and component."""
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    set_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set_ids.values()), 2)
    )
    edges = [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]
    roots = reference_connected_components(shingle_sets, edges)
    return edges, [
        (doc_id, len(shingles), roots[set_ids.get(shingles, doc_id)])
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return words


@pytest.mark.parametrize(
    ("size", "percent", "fan_out"), [(5, 80, 4096), (2, 55, 4096), (5, 80, 4)]
)
def test_edited_variants_near_threshold_match_brute_force(
    spark, monkeypatch, many_tasks, size, percent, fan_out
):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 8)
    rng = random.Random(size)
    texts = [*EDGE_CASE_TEXTS, "ONE", "", "a b", "A\nb"]
    for length in (12, 30, 60, 150):
        variants = [generate_words(rng, length)]
        for _ in range(70):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 4))
            )
        texts += map(" ".join, variants)
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))

    join = JaccardJoin(
        documents(spark, rows), size, percent, slice_ngrams=1_000, fan_out=fan_out
    )
    expected_edges, expected_components = brute_force_jaccard_join(rows, size, percent)
    assert_rows_equal(join.links(), expected_edges)
    assert_rows_equal(join.components(), expected_components)


def test_threshold_is_inclusive_and_null_or_conflicting_ids_stay_singletons(spark):
    long_text = generate_text(9, 40_000)
    rows = [
        (1, generate_text(1, 14)),
        (2, generate_text(1, 12)),
        (3, generate_text(2, 103)),
        (4, generate_text(2, 83)),
        (2, generate_text(1, 12)),
    ]
    rows += [
        (None, generate_text(1, 14)),
        (0, generate_text(1, 14)),
        (0, "other"),
        (5, long_text),
        (6, f"{long_text} more"),
        (5, long_text),
    ]
    docs = documents(spark, rows)
    components_df = JaccardJoin(docs).components()
    assert_rows_equal(
        components_df,
        [(1, 10, 1), (2, 8, 1), (3, 99, 3), (4, 79, 4), (5, 39_996, 5), (6, 39_997, 5)]
        + [(None, 10, None), (0, 10, 0), (0, 1, 0)],
    )
    deduped_df = drop_near_duplicates(docs, components_df)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"), [(1,), (3,), (4,), (5,), (None,), (0,), (0,)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``_verify`` call."""
    original_verify = JaccardJoin._verify
    candidate_counts = []

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    return candidate_counts


def test_prunes_candidates_for_long_texts_with_shared_passages(spark, compared):
    rows = generate_similar_docs(300)
    rows += [(1000 + n, f"{text} {generate_text(n, 100)}") for n, text in rows[:10]]
    rows += [(2000 + n, " ".join(text.split()[:1000])) for n, text in rows[:10]]
    expected_edges, expected_components = brute_force_jaccard_join(rows, 5, 80)
    assert len(expected_edges) >= 20
    assert_rows_equal(
        JaccardJoin(documents(spark, rows)).components(), expected_components
    )
    assert sum(compared) < 30 * len(rows)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, compared):
    rng = random.Random(4)
    original = generate_words(rng, 200)
    rows = [
        (n, " ".join([*original[: n % 200], f"own{n}", *original[n % 200 :]]))
        for n in range(3_000)
    ]
    components_df = JaccardJoin(
        documents(spark, rows), slice_ngrams=10_000
    ).components()
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 3_000)])
    assert sum(compared) < 10 * len(rows)


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(5)
    path = rng.sample(range(1_000, 2_000), 40)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(490, 510)), (7, 7)]
    edges += [(n, n + 1) for n in range(30)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long")),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_sample_documents_match_reference_sql(spark, data_dir, corpus):
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result_df, corpus, NEAR_DUPLICATE_COMPONENTS_SQL)
