import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from footfall.llm import links
from footfall.llm.components import connected_components
from footfall.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from footfall.llm.links import WorkloadLimits
from footfall.llm.minhash import Banding
from footfall.llm.queries import near_duplicate_classes
from footfall.llm.ragged import Ragged
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import to_sorted_rows

# Low limits let a few hundred documents exercise the code paths meant for millions.
SMALL_BLOCKS = SimilarityConfig(workload=WorkloadLimits(crowd=4, block_nodes=8))


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, class_id, class_size, n_links)`` rows using exact n-gram Jaccard similarity."""
    words = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words
    ]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if min(len(a), len(b)) >= 0.7 * max(len(a), len(b)) and not a.isdisjoint(b):
            if 5 * len(a & b) >= 4 * len(a | b):
                n_links.update([i, j])
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return to_sorted_rows(
        (doc_id, min(member_ids[i], default=None), len(clusters[i]), n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def perturb_text(text: str, n_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"changed{seed}"
    return " ".join(words)


def test_sample_clusters_and_link_counts_match_brute_force(spark, sample):
    expected = brute_force_jaccard_join(
        read_sample_rows(sample, "documents", "doc_id", "text")
    )
    assert sum(n_links > 0 for *_, n_links in expected) > 100
    expected_without_sizes = to_sorted_rows(
        (doc_id, class_id, n_links) for doc_id, class_id, _, n_links in expected
    )
    assert (
        to_sorted_rows(near_duplicate_classes(spark, str(sample)))
        == expected_without_sizes
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_blocks_match_brute_force_on_large_clusters_chains_and_edge_cases(spark):
    base_text = random_text(150, seed=1)
    chain_words = random_text(400, seed=2).split()
    cluster = [perturb_text(base_text, 1 + seed % 3, seed) for seed in range(70)] + [
        base_text,
        base_text.upper(),
    ] * 20
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    boundary_words = random_text(104, seed=3).split()
    at_and_below_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    rows = [
        *enumerate(cluster + chain + at_and_below_threshold),
        *EDGE_CASE_DOCUMENTS,
        (None, base_text),
    ]

    assert to_sorted_rows(
        jaccard_join(create_documents_df(spark, rows), SMALL_BLOCKS)
    ) == brute_force_jaccard_join(rows)


def test_skew_from_near_duplicates_and_boilerplate_needs_few_block_comparisons(spark):
    base_text = random_text(150, seed=5)
    boilerplate = random_text(120, seed=6)
    near_duplicates = [perturb_text(base_text, 1, seed) for seed in range(300)] + [
        perturb_text(base_text, 1, 0)
    ]
    boilerplate_texts = [
        f"{boilerplate} {random_text(40, seed)}" for seed in range(100, 600)
    ]
    rows = list(
        enumerate(
            [*near_duplicates, *boilerplate_texts, f"{boilerplate_texts[0]} more"]
        )
    )
    with patch.object(links, "_compare", wraps=links._compare) as compare_spy:
        result_df = jaccard_join(create_documents_df(spark, rows), SMALL_BLOCKS)
    assert to_sorted_rows(result_df) == brute_force_jaccard_join(rows)
    assert compare_spy.call_args.args[0].count() < len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    base_text = random_text(200, seed=4)
    rows = [
        (5, base_text),
        (3, perturb_text(base_text, 1, 1)),
        (None, base_text),
        (4, base_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [3, 900, 903, 904, 905, 906, 907, 908, 908, None, -(2**63)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(create_documents_df(spark, [])).count() == 0


def test_lsh_banding_achieves_target_recall():
    banding = Banding.for_recall(threshold=0.8, recall=0.95, max_hashes=64)
    shingles = np.random.default_rng(0).integers(
        2**64, size=(4000, 100), dtype=np.uint64
    )
    left_hashes, right_hashes = (
        banding.band_hashes(
            Ragged(subset.ravel(), np.arange(4001) * 90)
        ).values.reshape(4000, -1)
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    assert banding.bands * banding.rows <= 64 and banding.recall(0.8) >= 0.95
    assert (left_hashes == right_hashes).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.015
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(threshold=0.1, recall=0.9999, max_hashes=4)


def test_randomly_ordered_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (7, 7)]
    components_df = connected_components(
        create_literal_table(spark, edges, "a BIGINT, b BIGINT")
    )
    assert dict(components_df.collect()) == {node: 0 for node in range(1, 40)} | {
        101: 100
    }
