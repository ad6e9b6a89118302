import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import bpe
from footfall.llm.pair_index import MergeTable
from footfall.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    token_digests,
    tokenizer_path,
)
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    read_sample_rows,
)
from tests.support import to_sorted_rows

FRAGMENTS = [
    *"aaeths AZ09 \n\t\r'.,-!<|>ßİΣé世😀\x00\x1c\x85\xa0\u0301\u180e\u2003\u2028\u3000\ufeff",
    *(
        "'s",
        "'ll",
        "  ",
        " \n",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(
    max_size=40
)


@cache
def both(name: str) -> tuple[bpe.BpeCodec, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return bpe.BpeCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    tokenizer = both(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec = both(name)[0]
    ids = codec.encode(pa.array(texts, pa.large_string()))
    actual = list(zip(ids.to_lists().to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(name, text) for text in texts]


def test_sample_digests_match_reference_tokenizer(spark, sample):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids, decoded = reference_round_trip(WORD_TOKENIZER, text)
        payloads = np.array(ids, "<u4").tobytes(), decoded.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    result_df = token_digests(spark, str(sample))
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    assert to_sorted_rows(result_df) == to_sorted_rows(
        compute_digests(*row) for row in rows
    )


def test_round_trip_uses_single_arrow_udf_pass_without_shuffle(spark, sample):
    plan = get_executed_plan(token_digests(spark, str(sample)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_byte_level_tokenizer_round_trips_edge_cases(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    result_df = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_DOCUMENTS).coalesce(2), path),
        path,
    )
    expected = [
        (doc_id, reference_round_trip(BYTE_TOKENIZER, t)[0], t or "")
        for doc_id, t in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_rows(
        result_df.select("doc_id", "ids", "decoded")
    ) == to_sorted_rows(expected)
    assert_columns_preserved(result_df)
    assert bpe.round_trip(create_documents_df(spark, []), path).collect() == []


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    rows = [(0, None), (1, []), (2, [64, None, -5, 10**6, 65]), (3, [127])]
    ids_df = create_literal_table(
        spark, rows, "doc_id BIGINT, ids ARRAY<INT>"
    ).coalesce(1)
    result_df = bpe.decode(ids_df, tokenizer_path(BYTE_TOKENIZER))
    assert [row.decoded for row in result_df.collect()] == ["", "", "ab", "\ufffd"]


def test_codec_supports_add_prefix_space_and_rejects_dropout():
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    tokenizer_json = json.dumps(config)
    ids = bpe.BpeCodec(tokenizer_json).encode(pa.array([text], pa.large_string()))
    assert ids.values.tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids

    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(config))


def test_merge_table_rejects_dependency_on_later_merge():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable(np.array([(3, 2, 4), (0, 1, 3)]))
