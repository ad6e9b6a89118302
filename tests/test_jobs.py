"""Tests for batch job outputs, failure recovery, idempotency and incremental loads."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall import cli
from footfall.jobs import geo_release, ingest, profiles, run_all, sessions, training
from footfall.jobs.outcomes import read_with_outcomes
from footfall.models.forecast import LoadModel
from footfall.operators.parsing import LINE_KEY, parse_requests, get_rejected_lines
from footfall.operators.sessions import session_table
from footfall.plans import steps
from footfall.session import session_settings
from footfall.sources import replay, schemas, tables
from footfall.sources.formats import create_literal_table, read_ranges
from footfall.sources.store import TableStore
from tests.awkward_data import write_awkward_data
from tests.support import (
    Request,
    assert_same_rows,
    create_requests_df,
    to_sorted_rows,
    stopped_at_commit,
    write_data_dir,
    write_parquet,
)

DAY = 86_400


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_awkward_data(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def log_path(spark, data_dir):
    return replay.write_temp_log_files(tables.raw_log(spark, data_dir))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda name="store": TableStore(spark, str(tmp_path / name))


def test_ingest_parses_or_quarantines_every_line(spark, data_dir, log_path, tmp_path):
    lines = tables.raw_log(spark, data_dir).select("value")
    requests = ingest.ingest_log(spark, log_path, str(tmp_path))
    quarantine = spark.read.text(str(tmp_path / "quarantine"))
    assert requests.count() + quarantine.count() == lines.count()
    assert to_sorted_rows(quarantine) == to_sorted_rows(get_rejected_lines(lines))
    expected_partitions = {f"log_date={row.log_date}" for row in requests.collect()}
    assert {
        folder.name for folder in tmp_path.glob("requests/log_date=*")
    } == expected_partitions


def test_log_text_is_scanned_once(spark, log_path, tmp_path, monkeypatch):
    lines = spark.read.text(log_path)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = lines.mapInArrow(count_rows, lines.schema)
    monkeypatch.setattr(ingest, "read_log_text", lambda *_: instrumented_df)
    ingest.ingest_log(spark, log_path, str(tmp_path / "ingest")).collect()
    assert rows_read.value == lines.count()

    settings = run_all.PipelineSettings(log_path, "unused", "unused")
    store = run_all.run_all(spark, settings, str(tmp_path / "all"), until="requests")
    assert (
        store.read("requests").count() + store.read("rejects").count() == lines.count()
    )
    run_all.run_all(spark, settings, store.root, until="sessions")
    assert rows_read.value == 2 * lines.count()


def test_ingest_is_exactly_once_across_partial_failed_and_replayed_batches(
    spark, data_dir, reopen
):
    lines = tables.raw_log(spark, data_dir)
    ingest.import_requests(reopen(), create_requests_df(spark, [Request(0)]), "history")
    old_files = reopen().read(ingest.REQUESTS).inputFiles()

    ingest.ingest_batch(reopen(), lines.filter("line_no % 5 < 3"), "pieces")
    with stopped_at_commit():
        ingest.ingest_batch(reopen(), lines, "whole")
    for label in ("whole", "whole", "redelivered"):
        ingest.ingest_batch(reopen(), lines, label)

    requests = reopen().read(ingest.REQUESTS)
    distinct_lines = lines.drop("delivered_at").distinct()
    expected = parse_requests(distinct_lines, keep=LINE_KEY)
    assert to_sorted_rows(
        requests.filter("ts_sec > 0").select(*expected.columns)
    ) == to_sorted_rows(expected)
    assert to_sorted_rows(reopen().read(ingest.QUARANTINE)) == to_sorted_rows(
        get_rejected_lines(distinct_lines)
    )
    assert [
        name for name in requests.inputFiles() if "=1970-01-01" in name
    ] == old_files


def test_lines_are_numbered_across_input_splits_and_loaded_once(
    spark, tmp_path, reopen
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("a.log", "b.log"):
        (inbox / name).write_text(
            "".join(f"{Request(n).as_line()}\n" for n in range(1, 301))
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
            cli.main(["load", "--log", str(inbox), "--store", reopen().root])
    name = F.regexp_extract("log_file", r"(\w+\.log)#", 1)
    loaded = reopen().read(ingest.REQUESTS).select(name, "line_no", "ts_sec")
    expected = [(name, n, n) for name in ("a.log", "b.log") for n in range(1, 301)]
    assert to_sorted_rows(loaded) == to_sorted_rows(expected)
    line_ranges = reopen().read(ingest.LOADED_FILES).withColumn("log_file", name)
    assert to_sorted_rows(line_ranges) == [("a.log", 1, 300), ("b.log", 1, 300)]


def test_same_name_rotated_and_appended_files_load_each_line_once(
    spark, tmp_path, reopen
):
    for day, seconds in [
        ("day0", [1, 2]),
        ("day1", [3, 4]),
        ("day1", [3, 4, 5]),
        ("day1", [6]),
    ]:
        (tmp_path / day).mkdir(exist_ok=True)
        lines = (f"{Request(second).as_line()}\n" for second in seconds)
        (tmp_path / day / "access.log").write_text("".join(lines))
        cli.main(["load", "--log", str(tmp_path / day), "--store", reopen().root])
    time_range = "1970-01-01T00:00:00Z", "1970-01-02T00:00:00Z"
    output_path = str(tmp_path / "found")
    cli.main(
        [
            "lookup",
            "192.0.2.1",
            *time_range,
            "--store",
            reopen().root,
            "--save",
            output_path,
        ]
    )
    assert sorted(row.ts_sec for row in spark.read.parquet(output_path).collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_session_report_registers_views_and_writes_avg_hits(spark, log_path, tmp_path):
    report = sessions.report_sessions(spark, log_path, str(tmp_path)).first()
    assert spark.table("log_sessions").count() == report.n_sessions
    assert spark.sql("SELECT sum(n_requests) FROM log_sessions").first()[0] == (
        spark.table("log_requests").count()
    )
    expected = spark.sql(
        "SELECT client_ip, avg(url_hits) FROM log_sessions GROUP BY client_ip"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "avg_hits")), expected)


def test_late_request_merges_sessions_without_rewriting_old_partitions(spark, reopen):
    midnight = 9 * DAY
    history = [
        Request(0),
        Request(midnight - 1700, url="/a"),
        Request(midnight + 1700, url="/a"),
    ]
    history += [Request(midnight, client_ip="other")]
    batch = [Request(midnight, url="/b"), Request(midnight + 9000)]
    batch += [Request(midnight - 5, client_ip="other")]
    merge_args = create_requests_df(spark, batch), "late"

    sessions.merge_session_batch(
        reopen(), create_requests_df(spark, history), "history"
    )
    before = reopen().read(sessions.SESSIONS)
    with stopped_at_commit():
        sessions.merge_session_batch(reopen(), *merge_args)
    assert to_sorted_rows(reopen().read(sessions.SESSIONS)) == to_sorted_rows(before)
    for _ in range(2):
        sessions.merge_session_batch(reopen(), *merge_args)

    after = read_with_outcomes(reopen(), sessions.SESSIONS, "unchanged")
    assert sorted(
        after.select("start_sec", "session_length", "url_hits", "outcome").collect()
    ) == [
        (0, 1, 1, "unchanged"),
        (midnight - 1700, 3400, 2, "joined"),
        (midnight - 5, 5, 1, "extended"),
        (midnight + 9000, 1, 1, "new"),
    ]
    unchanged_files = set(before.inputFiles()) & set(after.inputFiles())
    assert [Path(name).parent.name for name in unchanged_files] == [
        "end_date=1970-01-01"
    ]


@pytest.mark.usefixtures("as_if_large")
def test_multi_day_session_counts_distinct_pages_since_session_start(spark, reopen):
    long_session = [
        Request(second, url=f"/{second // DAY}") for second in range(9000, 3 * DAY, 900)
    ]
    history = [
        Request(0, url="/earlier"),
        Request(DAY, client_ip="other"),
        *long_session,
    ]
    history += [
        Request(second, client_ip="older") for second in range(-900, 3 * DAY, 900)
    ]
    batch = [Request(3 * DAY, url="/0"), Request(3 * DAY, url="/new")]
    batch += [Request(3 * DAY, client_ip="older")]
    sessions.merge_session_batch(
        reopen(), create_requests_df(spark, history), "history"
    )
    for label in ("delivery", "the same under another name"):
        sessions.merge_session_batch(reopen(), create_requests_df(spark, batch), label)
    merged = reopen().read(sessions.SESSIONS).select("start_sec", "url_hits")
    assert sorted(merged.collect()) == [(-900, 1), (0, 1), (9000, 4), (DAY, 1)]


def generate_history_and_batches():
    rng = random.Random(0)

    def random_requests(count, start, end):
        seconds = rng.choices(range(start, end), k=count)
        return [
            Request(second, client_ip=rng.choice("ABCDEFGH"), url=rng.choice("uvwxyz"))
            for second in seconds
        ]

    history = random_requests(150, DAY - 9000, DAY + 4000)
    first_batch = random_requests(60, DAY + 2000, DAY + 9000)
    return history, [
        first_batch,
        [],
        random_requests(9, DAY - 500, 3 * DAY),
        random_requests(3, 0, 99) + random_requests(60, 0, DAY),
    ]


def test_incremental_session_merge_matches_full_rebuild(spark, reopen):
    history, batches = generate_history_and_batches()
    sessions.merge_session_batch(
        reopen(), create_requests_df(spark, history), "history", gap=900
    )
    for batch_id, batch in enumerate(batches):
        history += batch
        for _ in range(2):
            sessions.merge_session_batch(
                reopen(), create_requests_df(spark, batch), str(batch_id)
            )
        merged = reopen().read(sessions.SESSIONS).drop("end_date")
        rebuilt = session_table(create_requests_df(spark, history), gap=900)
        assert to_sorted_rows(merged) == to_sorted_rows(rebuilt.select(*merged.columns))


def test_incremental_training_set_matches_full_rebuild(spark, reopen):
    history, batches = generate_history_and_batches()
    training.store_training_set(reopen(), create_requests_df(spark, history), "history")
    for batch_id, batch in enumerate(batches):
        history += batch
        batch_df = create_requests_df(spark, batch)
        full_df = create_requests_df(spark, history)
        for _ in range(2):
            training.update_training_set(reopen(), batch_df, full_df, str(batch_id))
        training.store_training_set(reopen("rebuilt"), full_df, "all")
        updated, rebuilt = (
            reopen(n).read(training.TRAINING_SET) for n in ("store", "rebuilt")
        )
        assert to_sorted_rows(updated) == to_sorted_rows(rebuilt)


def test_build_training_set_overwrites_previous_output(spark, log_path, tmp_path):
    output = str(tmp_path / "training")
    wide = training.build_training_set(
        spark, log_path, str(tmp_path / "first"), output, window=3
    )
    narrow = training.build_training_set(
        spark, log_path, str(tmp_path / "next"), output, window=2
    )
    assert "users_3" in wide.columns and "users_3" not in narrow.columns
    assert (
        TableStore(spark, output).read(training.TRAINING_SET).count()
        == wide.count() + 1
    )


def test_profiles_are_plain_parquet_and_overwrite_is_opt_in(
    spark, data_dir, log_path, tmp_path
):
    ranges = tables.geo_ranges(spark, data_dir)
    output = str(tmp_path / "profiles")

    def build(work_dir, geo_ranges, **options):
        paths = str(tmp_path / work_dir), output
        return profiles.build_profiles(spark, log_path, geo_ranges, *paths, **options)

    original_rows = to_sorted_rows(build("first", ranges))
    all_ips = (
        parse_requests(tables.raw_log(spark, data_dir)).select("client_ip").distinct()
    )
    stored_ips = spark.read.parquet(output, f"{output}_unlocated").select("client_ip")
    assert to_sorted_rows(stored_ips) == to_sorted_rows(all_ips)
    with pytest.raises(FileExistsError):
        build("second", ranges.limit(0))

    build("third", ranges.withColumn("city", F.lit("New")), overwrite=True)
    overwritten = spark.read.parquet(output)
    assert overwritten.columns == list(schemas.columns(schemas.PROFILES_SCHEMA))
    assert to_sorted_rows(overwritten) == to_sorted_rows(
        (*row[:4], "New", *row[5:]) for row in original_rows
    )
    assert to_sorted_rows(spark.read.parquet(f"{output}.replaced-*")) == original_rows
    assert build("fourth", ranges.limit(0), overwrite=True).isEmpty()


@pytest.mark.parametrize(
    "second", [(0, 9), (9, 20), (3, 4)], ids=["repeat", "touch", "nested"]
)
def test_read_ranges_rejects_overlapping_ranges(spark, tmp_path, second):
    rows = [
        (*bounds, "X", "Y", 0.0, 0.0)
        for bounds in [(0, 9), second, (21, 30), (31, 2**32)]
    ]
    write_parquet(tmp_path / "ranges.parquet", rows, schemas.GEO_RANGES_SCHEMA)
    with pytest.raises(ValueError, match="2 location ranges overlap or repeat"):
        read_ranges(spark, str(tmp_path / "ranges.parquet"))


def test_default_city_fills_null_and_empty_values(spark, tmp_path):
    ranges = [
        (n, n, None, city, None, 1.0) for n, city in enumerate([None, "", " ", "Ys"])
    ]
    result = steps.default_city(spark, write_data_dir(tmp_path, geo_ranges=ranges))
    assert [row.city for row in sorted(result.collect())] == ["NONE", "NONE", " ", "Ys"]


def test_prediction_raises_when_profiles_are_missing(spark, data_dir, tmp_path):
    probes = tables.probes(spark, data_dir)
    ranges = tables.geo_ranges(spark, data_dir)
    with pytest.raises(FileNotFoundError, match="no finished table 'ip_profiles'"):
        profiles.predict_from_saved(str(tmp_path), probes, ranges)


def test_upsert_is_atomic_and_idempotent(spark, reopen):
    def create_profiles_df(*rows):
        profile_rows = [
            (ip, None, None, country, "NONE", 1.0, 1) for ip, country in rows
        ]
        return create_literal_table(spark, profile_rows, schemas.PROFILES_SCHEMA)

    existing_df = create_profiles_df(("1.1.1.1", "X"), ("2.2.2.2", "X"))
    updates_df = create_profiles_df(("2.2.2.2", None), ("01.1.1.1", "Y"))
    profiles.import_profiles(reopen(), existing_df, "history")
    with stopped_at_commit():
        profiles.upsert_profiles(reopen(), updates_df, "new")
    assert to_sorted_rows(reopen().read(profiles.PROFILES)) == to_sorted_rows(
        existing_df
    )

    profiles.upsert_profiles(reopen(), updates_df, "new")
    result = read_with_outcomes(reopen(), profiles.PROFILES, "kept")
    assert to_sorted_rows(result.select("client_ip", "country", "outcome")) == [
        ("01.1.1.1", "Y", "inserted"),
        ("1.1.1.1", "X", "kept"),
        ("2.2.2.2", None, "updated"),
    ]
    profiles.upsert_profiles(reopen(), updates_df, "again")
    assert to_sorted_rows(reopen().read(profiles.PROFILES)) == to_sorted_rows(
        result.drop("outcome")
    )


def test_geo_release_loads_disjoint_ranges_and_quarantines_rejects(
    spark, data_dir, tmp_path
):
    release = tables.geo_release(spark, data_dir)
    geo_release.load_release(
        spark, replay.write_temp_release_files(release), str(tmp_path)
    )
    accepted = spark.read.parquet(str(tmp_path / "geo_ranges"))
    assert accepted.dtypes == tables.geo_ranges(spark, data_dir).dtypes
    ranges = accepted.orderBy("ip_start").collect()
    assert ranges and all(a.ip_end < b.ip_start for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(
        str(tmp_path / "quarantine")
    ).count() == release.count() - len(ranges)


def test_resumed_pipeline_matches_uninterrupted_run(spark, data_dir, log_path, reopen):
    inputs = log_path, f"{data_dir}/geo_ranges.parquet", f"{data_dir}/probes.parquet"
    settings = run_all.PipelineSettings(*inputs, gap=600, window=2)
    baseline_store = run_all.run_all(spark, settings, reopen("unbroken").root)

    command = ["run-all", "--output", reopen().root, "--gap", "600", "--window", "2"]
    command += [
        f"--{name}={path}" for name, path in zip(["log", "ranges", "probes"], inputs)
    ]
    cli.main([*command, "--until", "sessions"])
    session_files = reopen().read("sessions").inputFiles()
    with stopped_at_commit():
        cli.main(command)
    assert "training_set" not in reopen() and reopen().unused_folders("training_set")
    cli.main(command)

    assert reopen().read("sessions").inputFiles() == session_files
    for name in run_all.OUTPUTS:
        assert_same_rows(reopen().read(name), baseline_store.read(name))

    cli.main([*command, "--window", "3"])
    assert reopen().read("sessions").inputFiles() == session_files
    cli.main(["train", "--store", reopen().root, "--model", reopen("model").root])
    assert len(LoadModel.load(spark, reopen("model").root).linear.weights) == 12


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["query", "unique_ips", "--data", str(tmp_path)])
    assert "web_requests.parquet" in capsys.readouterr().err


def test_cli_runs_streaming_job(spark, data_dir, tmp_path, reopen):
    write_parquet(
        tmp_path / "inbox" / "a.parquet",
        [Request(7), Request(3)],
        schemas.REQUESTS_SCHEMA,
    )
    command = ["stream", "new-addresses", "--inbox", str(tmp_path / "inbox")]
    command += ["--output", reopen().root]
    with pytest.raises(SystemExit, match="1"):
        cli.main(command)
    cli.main([*command, "--profiles", f"{data_dir}/stored_profiles.parquet"])
    assert to_sorted_rows(reopen().read("register")) == [("192.0.2.1", 3, 7, 2)]


def test_cli_runs_named_queries_and_sql(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "session_report" in capsys.readouterr().out
    cli.main(
        ["query", "unique_ips", "--data", data_dir, "--save", str(tmp_path / "named")]
    )
    statement = "SELECT DISTINCT client_ip FROM sessions"
    cli.main(["sql", statement, "--data", data_dir, "--save", str(tmp_path / "asked")])
    query_df, sql_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("named", "asked")
    )
    assert to_sorted_rows(query_df.select("client_ip")) == to_sorted_rows(sql_df)
