import numpy as np
import pytest

from footfall.llm.fingerprints import Fingerprinter, as_hex
from footfall.sources.formats import create_literal_table
from footfall.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    assert_native_plan,
    create_documents_df,
    get_executed_plan,
    random_text,
)


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, bits):
    pairs = []
    for n_shingles in (6, 60, 1200):
        for shift in (n_shingles // 6, n_shingles // 2):
            for seed in range(60):
                words = random_text(n_shingles + 4 + shift, seed).split()
                true_similarity = (n_shingles - shift) / (n_shingles + shift)
                pairs.append(
                    (" ".join(words[:-shift]), " ".join(words[shift:]), true_similarity)
                )
    fingerprinter = Fingerprinter(bits=bits)
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    pairs_df = create_literal_table(spark, pairs, "a STRING, b STRING, truth DOUBLE")
    errors = np.array(pairs_df.select(similarity - pairs_df.truth).collect()).reshape(
        6, 60
    )
    assert np.abs(errors.mean(axis=1)).max() < 0.025
    assert errors.std(axis=1).max() < (0.08 if bits == 1 else 0.05)


def test_unrelated_single_word_texts_have_low_similarity(spark):
    pairs_df = create_literal_table(
        spark, [(f"a{n}", f"b{n}") for n in range(200)], "a STRING, b STRING"
    )
    fingerprinter = Fingerprinter()
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    assert all(0 <= value < 0.1 for (value,) in pairs_df.select(similarity).collect())


def test_edge_case_fingerprints_match_iff_normalized_words_match(spark):
    long_text = dict(EDGE_CASE_DOCUMENTS)[905]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " ONE\n"),
        (2, f"{long_text} {random_text(20_000, seed=2)}"),
    ]
    result_df = Fingerprinter().add_fingerprints(
        stage(create_documents_df(spark, rows))
    )
    assert_native_plan(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
    assert_columns_preserved(result_df)

    fingerprints = result_df.select("text", as_hex("fingerprint")).collect()
    pairs = {
        (tuple((text or "").lower().split()), digest) for text, digest in fingerprints
    }
    assert len(fingerprints) == len(rows) and {
        len(digest) for _, digest in fingerprints
    } == {256}
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert (
        Fingerprinter().add_fingerprints(create_documents_df(spark, [])).collect() == []
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)
