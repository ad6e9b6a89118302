"""Tests for file formats, the table store and the shared scratch directory."""

import gzip
import random
from types import SimpleNamespace

import pytest

from footfall.sources import formats, schemas, store
from footfall.sources.folders import Folder
from footfall.sources.formats import create_literal_table
from footfall.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from footfall.sources.store import Append, Replace, TableStore, Upsert
from tests.support import to_sorted_rows, stopped_at_commit


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_table(spark, rows, "key STRING, n INT")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


def test_geo_release_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        "é",
        "N",
        "null",
        "\x00",
    ]

    def generate_field():
        return rng.choice(
            [None, "", "".join(rng.choices(tokens, k=rng.randrange(1, 5)))]
        )

    records = [(n, *(generate_field() for _ in range(6))) for n in range(2000)]
    path = str(tmp_path / "release")
    formats.write_release_csv(
        create_literal_table(spark, records, schemas.GEO_RELEASE_SCHEMA), path
    )
    assert to_sorted_rows(formats.read_release_csv(spark, path)) == to_sorted_rows(
        records
    )


def test_log_reader_supports_gzip_and_preserves_blank_lines(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\r\n\n two \n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"three"))
    lines_df = formats.read_log_text(spark, str(tmp_path))
    assert sorted(row.value for row in lines_df.collect()) == [
        "",
        " two ",
        "one",
        "three",
    ]


def test_interrupted_commit_leaves_tables_unchanged(reopen, pairs):
    reopen().commit(
        "first", {"a": Replace(pairs(("x", 1))), "b": Append(pairs(("x", 1)))}
    )
    changes = {"a": Replace(pairs(("y", 2))), "b": Append(pairs(("y", 2)))}
    with stopped_at_commit():
        reopen().commit("second", changes, step=2)
    assert (
        to_sorted_rows(reopen().read("a"))
        == to_sorted_rows(reopen().read("b"))
        == [("x", 1)]
    )
    assert not reopen().has_commit("second") and reopen().properties == {}

    reopen().commit("second", changes, step=2)
    assert to_sorted_rows(reopen().read("a")) == [("y", 2)]
    assert to_sorted_rows(reopen().read("b")) == [("x", 1), ("y", 2)]
    assert reopen().has_commit("second") and reopen().properties == {"step": 2}
    assert [len(reopen().unused_folders(table)) for table in "ab"] == [2, 1]


def test_commit_from_stale_writer_is_rejected(reopen, pairs):
    stale_store = reopen()
    reopen().commit("fast", {"t": Append(pairs(("x", 1)))})
    with pytest.raises(FileExistsError):
        stale_store.commit("slow", {"t": Append(pairs(("y", 2)))})
    assert to_sorted_rows(reopen().read("t")) == [("x", 1)]


def test_overwrites_only_specified_partitions(reopen, pairs):
    reopen().commit("empty", {"t": Append(pairs(), "n")})
    assert reopen().read("t").columns == ["key", "n"] and reopen().read("t").isEmpty()
    reopen().commit("fill", {"t": Append(pairs(("a", 1), ("b", 2), ("c", 12)), "n")})
    snapshot_df = reopen().read("t")
    reopen().commit("swap", {"t": Append(pairs(("d", 1)), "n", replacing=["2"])})
    assert to_sorted_rows(reopen().read("t")) == [("a", 1), ("c", 12), ("d", 1)]
    assert to_sorted_rows(snapshot_df) == [("a", 1), ("b", 2), ("c", 12)]


def test_upsert_keeps_latest_record_before_and_after_compaction(
    reopen, pairs, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 3)
    expected = {}
    for n in range(5):
        update = {"always": n, f"key-{n % 4}": n}
        reopen().commit(str(n), {"t": Upsert(pairs(*update.items()), "key")})
        expected |= update
        assert to_sorted_rows(reopen().read("t")) == to_sorted_rows(expected.items())
    assert len(reopen().unused_folders("t")) == 3
    lookup_keys_df = pairs(("key-0", 9), ("absent", 9)).select("key")
    assert to_sorted_rows(reopen().read("t", only=lookup_keys_df)) == [("key-0", 4)]


@pytest.mark.parametrize("partition_by", [None, "n"])
def test_compaction_preserves_rows_and_reduces_file_count(reopen, pairs, partition_by):
    for key in "abc":
        reopen().commit(key, {"t": Append(pairs((key, 1)), partition_by)})
    reopen().compact("t")
    assert to_sorted_rows(reopen().read("t")) == [("a", 1), ("b", 1), ("c", 1)]
    assert len(reopen().read("t").inputFiles()) == 1


def test_scratch_folders_are_unique_and_under_scratch_root(spark):
    first_path = create_scratch_folder(spark)
    second_path = create_scratch_folder(spark)
    assert (
        first_path != second_path
        and get_scratch_root(spark).removeprefix("file:") in first_path
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def exists(path):
        return path.rpartition("/")[2] in Folder(spark, get_scratch_root(spark)).names()

    unscoped_path = create_scratch_folder(spark)
    with scratch_scope():
        scoped_path = create_scratch_folder(spark)
        assert exists(scoped_path)
    assert (
        exists(unscoped_path)
        and not exists(scoped_path)
        and exists(create_scratch_folder(spark))
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_commit_labels_are_retained_and_numeric_labels_do_not_grow_metadata(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for label in ["history", *range(200), "history"]:
        store.commit(label, {})
    reopened_store = TableStore(spark, str(tmp_path))
    assert all(
        map(reopened_store.has_commit, ["history", 0, 199])
    ) and not reopened_store.has_commit(200)
    assert max(file.stat().st_size for file in tmp_path.glob("_commits/*.json")) < 200


def test_staged_rows_are_readable_but_not_visible_in_table_until_commit(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.commit("first", {"t": Append(spark.range(1))})
    staged_write = store.write_ahead("t", Append(spark.range(1, 3)))
    assert to_sorted_rows(staged_write.rows) == [(1,), (2,)]
    assert to_sorted_rows(TableStore(spark, str(tmp_path)).read("t")) == [(0,)]
    store.commit("second", {"t": staged_write})
    assert to_sorted_rows(TableStore(spark, str(tmp_path)).read("t")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert not store.unused_folders("t")
