import random
import re
import time
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from footfall.llm.queries import benchmark_contamination
from footfall.llm.tables import SCHEMAS
from footfall.llm.tiling import greedy_string_tiling
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import to_sorted_rows

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def brute_force_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i, token in enumerate(item):
            for j in (j for j, text_token in enumerate(text) if text_token == token):
                pairs = zip(
                    [*item[i:], "item ends"], [*text[j : j + len(item)], "text ends"]
                )
                length = next(k for k, (a, b) in enumerate(pairs) if a != b)
                longest_match = max(
                    longest_match, (i, j, length), key=lambda tile: tile[2]
                )
        i, j, length = longest_match
        if length < min_match:
            return tiles
        item[i : i + length] = ["item used"] * length
        text[j : j + length] = ["text used"] * length
        tiles.append(longest_match)


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[list[str], set]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return words, set(zip(*(words[offset:] for offset in range(5))))

    overlaps = []
    tokenized_items = [(item_id, *tokenize(text)) for item_id, text in set(items)]
    for doc_id, text in docs:
        words, ngrams = tokenize(text)
        for item_id, item_words, item_ngrams in tokenized_items:
            tiles = (
                []
                if ngrams.isdisjoint(item_ngrams)
                else brute_force_tiling(item_words, words, 5)
            )
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item_words))
                >= 0.5
            ):
                overlaps.append((doc_id, item_id, coverage, sorted(tiles)))
    return overlaps


def create_benchmark_df(spark, items):
    return create_literal_table(spark, items, SCHEMAS["benchmark"])


@settings(max_examples=500, deadline=None)
@given(item=TOKENS, text=TOKENS, min_match=st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == brute_force_tiling(
        item, text, min_match
    )


@settings(max_examples=200, deadline=None)
@given(item=TOKENS, text=TOKENS, min_match=st.integers(1, 4))
def test_hash_collisions_do_not_affect_tiling(item, text, min_match):
    with patch("footfall.llm.tiling._MODULUS", 5):
        assert greedy_string_tiling(item, text, min_match) == brute_force_tiling(
            item, text, min_match
        )


@pytest.mark.parametrize("period", [[1], [1, 2]])
def test_tiling_avoids_quadratic_runtime_on_periodic_input(period):
    repeated_tokens = period * 1000
    start_time = time.process_time()
    assert greedy_string_tiling([7, *repeated_tokens], period * 100_000, 5) == [
        (1, 0, len(repeated_tokens))
    ]
    assert time.process_time() - start_time < 20


def test_sample_contamination_flags_match_brute_force(spark, sample):
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    overlaps = brute_force_overlaps(
        docs, read_sample_rows(sample, "benchmark", "item_id", "text")
    )
    rows = benchmark_contamination(spark, str(sample)).collect()
    assert (
        len(rows) == len(docs) and sum(row.n_items for row in rows) == len(overlaps) > 0
    )
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, *_ in overlaps
    }


@pytest.mark.usefixtures("as_if_large")
def test_reordered_partial_and_templated_overlaps_match_brute_force(spark):
    words = random_text(40, seed=1).split()
    template = random_text(10, seed=2)
    chunks = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    items = [(1, " ".join(words))] * 2 + [
        (None, random_text(30, seed=907)),
        (2, None),
        (3, "one"),
    ]
    items += [(10 + n, f"{template} {random_text(20, seed=10 + n)}") for n in range(12)]
    items += [(30, f"{template} {random_text(4, seed=30)}")]
    docs = [
        (1, f"{random_text(50, seed=3)} {' unrelated words '.join(reversed(chunks))}"),
        (2, ",\n".join(words).upper()),
        (3, " ".join(words[:20])),
        (4, " ".join(words[:19])),
        (5, " ".join([chunks[0]] * 10)),
        (6, template),
        (7, f"{random_text(5, seed=10)} between {template}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    overlaps = find_benchmark_overlaps(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    ).collect()
    assert {row.doc_id for row in overlaps} == {1, 2, 3, 6, 7, 907}
    actual = [(*row[:3], list(map(tuple, row.tiles))) for row in overlaps]
    assert to_sorted_rows(actual) == to_sorted_rows(brute_force_overlaps(docs, items))


def test_locates_every_item_in_document_containing_entire_benchmark(spark):
    items = [(n, random_text(40, seed=n)) for n in range(3000)]
    docs_df = create_documents_df(spark, [(1, "\n".join(text for _, text in items))])
    overlaps = find_benchmark_overlaps(
        docs_df, create_benchmark_df(spark, items)
    ).collect()
    tiles_by_item = {row.item_id: list(map(tuple, row.tiles)) for row in overlaps}
    assert tiles_by_item == {n: [(0, 40 * n, 40)] for n, _ in items}


def test_small_vocabulary_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("012", k=rng.randrange(60))) for _ in range(60)]
    docs = list(enumerate(texts[:40]))
    items = list(enumerate(texts[40:]))
    overlaps = find_benchmark_overlaps(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.tiles))) for row in overlaps]
    assert overlaps and to_sorted_rows(actual) == to_sorted_rows(
        brute_force_overlaps(docs, items)
    )


def test_drops_only_contaminated_rows_when_item_is_suffix_of_long_text(spark):
    suffix = " ".join(dict(EDGE_CASE_DOCUMENTS)[905].split()[-20:])
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, suffix)]))
    expected = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 905]
    assert to_sorted_rows(clean_df.select("doc_id", "text")) == to_sorted_rows(expected)
    assert_columns_preserved(clean_df)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contamination(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), create_benchmark_df(spark, [])
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        (doc_id, False, 0, None, 0.0) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
