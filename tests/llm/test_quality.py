import math
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pytest import approx

from footfall.llm import quality
from footfall.llm.boosting import fit_ensemble
from footfall.llm.quality import drop_low_quality, fit_quality_model, quality_score
from footfall.llm.queries import quality_scores
from footfall.llm.tables import SCHEMAS
from footfall.llm.text_statistics import STATISTICS, text_statistics
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import to_sorted_rows, write_parquet


def create_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id BIGINT, quality INT")


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = read_sample_rows(sample, "labels", "doc_id", "quality", "toxic")
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, str(sample)).collect()
    }
    assert all(
        r.held_out == (zlib.crc32(str(d).encode()) % 3 == 1)
        for d, r in rows_by_id.items()
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        for r in rows_by_id.values()
    )
    for label in (0, 1):
        predictions = [
            rows_by_id[d].predicted
            for d, q, _ in labels
            if q == label and rows_by_id[d].held_out
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (d, 1 - q if rows_by_id[d].held_out else q, toxic) for d, q, toxic in labels
    ]
    write_parquet(tmp_path / "labels.parquet", flipped_labels, SCHEMAS["labels"])
    (tmp_path / "documents.parquet").symlink_to(sample / "documents.parquet")
    assert to_sorted_rows(quality_scores(spark, str(tmp_path))) == to_sorted_rows(
        rows_by_id.values()
    )


def test_ensemble_learns_xor_and_matches_reference_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)
    model = fit_ensemble(rows[:2000], labels[:2000].astype(float))
    probabilities = model.probability(rows[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.98

    def predict_by_traversal(row: np.ndarray) -> float:
        log_odds = 0.0
        for features, thresholds, leaves in zip(*model):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        return 1 / (1 + math.exp(-log_odds))

    assert probabilities[:50] == approx(
        [predict_by_traversal(row) for row in rows[2000:2050]]
    )


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["", "Go go on.\n\n## 42\n## 42", " "], pa.large_string())
    empty_stats, example_stats, _ = text_statistics(texts)
    expected = {
        "n_bytes": 22,
        "symbol_share": 4 / 22,
        "upper_case_share": 1 / 22,
        "n_words": 7,
        "mean_word_length": 15 / 7,
        "distinct_word_share": 4 / 7,
        "top_word_share": 2 / 7,
        "repeated_2gram_share": 1 / 6,
        "sentence_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: example_stats[STATISTICS.index(name)] for name in expected} == approx(
        expected
    )
    assert not empty_stats.any()


def test_drops_low_quality_docs_and_respects_max_examples_with_dirty_labels(spark):
    good_docs = [(n, random_text(20 + n, seed=n)) for n in range(40)]
    spam_docs = [(n, "BUY $$$ " * n) for n in range(40, 80)]
    labels = [(n, int(n < 40)) for n in range(80)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (3, 7),
        (99, 0),
    ]
    docs_df = create_documents_df(spark, good_docs + good_docs[:3] + spam_docs)
    with patch.object(quality, "fit_ensemble", wraps=fit_ensemble) as fit_spy:
        model = fit_quality_model(
            docs_df, create_labels_df(spark, labels), max_examples=50
        )
    assert len(fit_spy.call_args.args[0]) == 50

    filtered_df = drop_low_quality(docs_df, model)
    assert to_sorted_rows(filtered_df.select("doc_id", "text")) == to_sorted_rows(
        good_docs + good_docs[:3]
    )
    assert_columns_preserved(filtered_df)
    scores = dict(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
        .select("doc_id", quality_score(model))
        .collect()
    )
    assert scores[900] == scores[901] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scores_df = docs_df.select(
        quality_score(fit_quality_model(docs_df, create_labels_df(spark, [])))
    )
    assert to_sorted_rows(scores_df) == [(0.5,)] * len(EDGE_CASE_DOCUMENTS)
