import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from footfall.llm.bit_packing import pack_blocks, unpack_blocks
from footfall.llm.files import read_index
from footfall.llm.queries import BYTE_TOKENIZER, packed_tokens, tokenizer_path
from footfall.llm.token_files import read_tokens, slice_token_index, write_tokens
from footfall.session import session_settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, read_sample_rows
from tests.support import to_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(
    path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 32))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    values = np.random.default_rng(bits).integers(2**bits, size=150, dtype=np.int32)
    expected_int = sum(int(value) << (i * bits) for i, value in enumerate(values))
    packed = pack_blocks(values, bits)
    assert packed == expected_int.to_bytes(3 * 8 * bits, "little")
    assert unpack_blocks(packed, bits)[:150].tolist() == values.tolist()


def test_pack_blocks_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="4 bits"):
        pack_blocks(np.array([16]), 4)


def test_sample_tokens_round_trip_in_doc_id_order(spark, sample):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample, "documents", "doc_id", "text"))
    )
    ids = reference_token_ids(tokenizer_path(BYTE_TOKENIZER), texts, 2)
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    checksums = (zlib.crc32(np.array(row, "<u4")) for row in ids)
    with session_settings(spark, NO_COALESCE_CONF):
        actual = to_sorted_rows(packed_tokens(spark, str(sample)))
    assert actual == to_sorted_rows(zip(doc_ids, offsets, map(len, ids), checksums))


def test_edge_cases_round_trip_and_large_end_id_increases_bit_width(spark, tmp_path):
    path = tokenizer_path(BYTE_TOKENIZER)
    output_dir = str(tmp_path / "with space")
    index_df = write_tokens(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), output_dir, path, end_id=70_000
    )
    rows = sorted(
        read_tokens(index_df, output_dir).collect(), key=lambda row: row.start
    )

    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    assert to_sorted_rows((r.doc_id, r.ids) for r in rows) == to_sorted_rows(
        zip(doc_ids, reference_token_ids(path, texts, 70_000))
    )
    assert [row.doc_id for row in rows] == [
        *sorted(d for d in doc_ids if d is not None),
        None,
    ]
    assert [row.start + len(row.ids) for row in rows[:-1]] == [
        row.start for row in rows[1:]
    ]
    assert index_df.first().bits == 17
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, []), output_dir, path, end_id=2)


@pytest.mark.usefixtures("as_if_large")
def test_reads_token_range_with_small_vocabulary(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({word: n for n, word in enumerate("?abcd")}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(3)
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    ids = np.random.default_rng(0).integers(1, 5, size=(40, 99))
    rows = [
        (doc_id, " ".join("?abcd"[n] for n in row)) for doc_id, row in enumerate(ids)
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        write_tokens(
            create_documents_df(spark, rows),
            output_dir := str(tmp_path / "tokens"),
            path,
            end_id=7,
        )

    index_slice_df = slice_token_index(read_index(spark, output_dir), 1234, 3210)
    actual = [
        n
        for row in read_tokens(index_slice_df, output_dir).orderBy("start").collect()
        for n in row.ids
    ]
    assert (
        actual
        == np.pad(ids, ((0, 0), (0, 1)), constant_values=7).ravel()[1234:3210].tolist()
    )
    files = list((tmp_path / "tokens").glob("*.tokens"))
    assert sum(file.stat().st_size for file in files) < 4000 * 3 / 8 + 24 * len(files)


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_tokens(read_index(spark, str(tmp_path)), str(tmp_path)).collect() == []
