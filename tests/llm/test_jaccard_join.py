from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    TextsById,
    documents,
    apply_random_edits,
    prose,
    make_repetitive_texts,
    read_texts,
)
from tierline.llm import jaccard_join, queries
from tierline.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)


def build_shingle_sets(corpus: TextsById, width: int) -> dict[int, frozenset]:
    shingle_sets = {}
    for doc_id, text in sorted(corpus.items()):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + width]) for start in starts
        )
    return shingle_sets


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int, int]]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def brute_force_clusters(
    corpus: TextsById, width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = build_shingle_sets(corpus, width)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def make_similarity_chain_texts() -> dict[int, str | None]:
    """Generate a corpus of similarity chains, short texts and small-vocabulary texts.

    Within a chain, only neighbouring documents are similar.
    """
    corpus = make_repetitive_texts()
    text = prose(7, 80)
    for step in range(30):
        corpus[1000 + 7 * step % 30] = text = apply_random_edits(text, step, 1)
    corpus |= {2000 + seed: prose(seed, 2 + seed % 30, 1) for seed in range(90)}
    return corpus | {
        3000: "Two WORDS",
        3001: "two\nwords",
        3002: "É",
        3003: "é",
        3004: "\n",
    }


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 70)])
def test_clusters_match_brute_force(spark, as_if_large, width, percent):
    corpus = make_similarity_chain_texts()
    result_df = cluster_near_duplicates(
        documents(spark, corpus), width, percent / 100, fragments=3
    )
    assert_same_rows(result_df, brute_force_clusters(corpus, width, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    corpus = make_similarity_chain_texts()
    shingle_sets = build_shingle_sets(corpus, 3)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, corpus), words=3, similarity=0.6
    )
    distinct_sets = {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    assert_same_rows(
        pairs_df.select("a", "b", "overlap"),
        brute_force_similar_pairs(distinct_sets, 60),
    )
    expected = [
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(members_df, expected)


def test_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_clusters(read_texts(sample_folder), 4, 85)
    assert_same_rows(queries.similar_documents(spark, sample_folder), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._PrefixFilterJoin.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "links", links_spy)
    corpus = {
        doc_id: apply_random_edits(prose(1, 300), doc_id, doc_id % 12)
        for doc_id in range(600)
    }
    assert_same_rows(
        cluster_near_duplicates(documents(spark, corpus)),
        brute_force_clusters(corpus, 5, 80),
    )
    assert sum(pair_counts) < 5 * 600


def test_handles_threshold_boundary_long_texts_duplicate_ids_and_column_collisions(
    spark,
):
    words = [f"w{i}" for i in range(20)]
    long_text = prose(1, 100_000, 10**6)
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    rows += [
        (4, long_text),
        (5, apply_random_edits(long_text, 1, 500)),
        (6, long_text[:500_000]),
    ]
    rows += [(7, None), (7, None), (8, ""), (None, "no id")]
    input_df = documents(spark, rows).withColumns(
        {"component_id": F.lit("own"), "size": F.lit(0)}
    )
    deduped_df = drop_near_duplicates(input_df, words=1, similarity=0.85)
    assert deduped_df.columns == input_df.columns
    expected = [(doc_id, "own") for doc_id in (1, 3, 4, 6, 7, 8)]
    assert_same_rows(deduped_df.select("doc_id", "component_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, {})).isEmpty()
