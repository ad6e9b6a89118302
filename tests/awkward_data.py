"""Generate a small dataset of edge cases. All values, including malformed lines, are synthetic."""

import random
from pathlib import Path

from tests.support import (
    Request,
    int_to_ip,
    to_utc_datetime,
    format_log_time,
    ip_to_int,
    write_data_dir,
)

MIDNIGHT_EPOCH_SEC = 1_741_132_800

# Gaps on both sides of every threshold: bucket width, idle periods, timeouts and the session gap.
_REQUEST_GAPS_SEC = [0, 0, 1, 1, 2, 7, 20, 30, 59, 60, 61] * 6 + [
    119,
    120,
    299,
    300,
    1799,
    1800,
    3600,
]

_ADDRESSES = [
    *(f"10.{b}.0.{d}" for b in (0, 1, 3, 6, 9) for d in (0, 10, 20, 255)),
    *(
        "10.0.0.010",
        "010.0.0.10",
        "200.0.0.1",
        "255.255.255.255",
        "unknown",
        "10.0.0",
        "1.2.3.256",
    ),
]
_URLS = [
    "/a",
    "/A",
    "/a?x=1",
    "/\u00e9",
    "/e\u0301",
    "/\U0001f600",
    "/\uff5e",
    "/" + "x" * 3000,
]
_LOG_LINE_SUFFIXES = [
    ' "One" c t',
    ' "Two \\"2\\"" - - more',
    ' "" c t',
    ' "-" - -',
    "",
    ' "cut',
    ' "One" c',
]
_LOG_METRIC_FIELDS = [
    *(
        f"0.1 {time} 0.1 200 200 0 9"
        for time in ("0", "0.25", "0.5", "3", "9999.5", "1e3", ".5")
    ),
    "-1 -1 -1 504 0 0 0",
    "0.1 0.25 0.1 99999999999 500 99999999999999999999 1",
]
_LOCATIONS = [
    ("X", "Alpha", 10.0, 179.5),
    ("X", "Alpha", 10.0, -179.5),
    ("X", "alpha", 10.0, 180.0),
    ("Y", "Alpha", -90.0, 0.0),
    ("X", None, 0.0, 0.0),
    ("X", "", None, 5.0),
    ("Y", "NONE", 1.0, 0.0),
    (None, "Beta", -1.0, 0.0),
    ("", "Beta", 0.0, 1.0),
    ("Z", "Gamma", None, None),
]


def write_awkward_data(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    stored_requests = _generate_requests(rng, MIDNIGHT_EPOCH_SEC - 20_000, 500)
    new_requests = _generate_requests(
        rng, max(request.ts_sec for request in stored_requests) - 9_000, 300
    )
    ranges = _generate_geo_ranges(rng)
    return write_data_dir(
        data_dir,
        web_requests=stored_requests,
        raw_log=_generate_log_lines(rng, new_requests),
        geo_ranges=ranges,
        geo_release=_generate_geo_release(rng, ranges),
        stored_profiles=_profiles(rng),
        probes=_generate_probes(rng),
        ip_lookups=_generate_lookups(rng, stored_requests),
    )


def _generate_requests(rng: random.Random, ts_sec: int, count: int) -> list[Request]:
    """Generate skewed requests: a third from one proxy IP, and a quarter duplicates of one row."""
    rows = []
    for _ in range(count):
        ts_sec += rng.choice(_REQUEST_GAPS_SEC)
        rows.append(
            Request(
                ts_sec,
                rng.choice(["e1", "e1", "e2", "E1"]),
                "10.0.0.10" if rng.random() < 1 / 3 else rng.choice(_ADDRESSES),
                rng.choice([0, 9, 80, 99_999]),
                rng.choice(["b:1", "b:1", "b:2", "-"]),
                rng.choice(["GET", "GET", "get", "HEAD", "POST"]),
                rng.choice(_URLS),
                rng.choice(["HTTP/1.1", "HTTP/1.1", "HTTP/2.0"]),
            )
        )
    rows += [rng.choice(rows)] * (count // 3)
    rng.shuffle(rows)
    return rows


def _generate_log_lines(rng: random.Random, requests: list[Request]) -> list[tuple]:
    rows = []
    for index, request in enumerate(requests):
        line = request.as_line(
            rng.choice(_LOG_LINE_SUFFIXES), rng.choice(_LOG_METRIC_FIELDS)
        )
        malformed_lines = [
            "",
            " \t",
            " " + line,
            line[:60],
            line.replace("Z", "", 1),
            line + line,
        ]
        line = rng.choice(
            [line] * 30 + malformed_lines + [line.replace("Z", "+00:01", 1)]
        )
        delay = rng.choice([5, 30, 200, 600, 600.9, 601, 4000, -50, -40_000])
        log_file = rng.choice(["a.log", "A.log", "b.log"])
        row = (
            log_file,
            index * 13 // 10 + 1,
            to_utc_datetime(request.ts_sec + delay),
            line,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return [
        *rows,
        ("junk.log", 5000, to_utc_datetime(MIDNIGHT_EPOCH_SEC), "not a log line"),
    ]


def _generate_geo_ranges(rng: random.Random) -> list[tuple]:
    bounds = [
        (f"10.{b}.0.{d}", f"10.{b}.0.{d + 10}")
        for b in range(5)
        for d in (0, 11, 30, 245)
    ]
    bounds += [("10.5.0.0", "10.7.255.255"), ("200.0.0.1", "200.0.0.1")]
    bounds += [("250.0.0.0", "255.255.255.255")]
    locations = [
        _LOCATIONS[0],
        *rng.sample(_LOCATIONS * 2 + _LOCATIONS[:2] * 2, len(bounds) - 1),
    ]
    return [
        (ip_to_int(first), ip_to_int(last), *location)
        for (first, last), location in zip(bounds, locations)
    ]


def _generate_geo_release(rng: random.Random, ranges: list[tuple]) -> list[tuple]:
    names = [
        "X",
        "X",
        "Alpha",
        "",
        None,
        ' pad "quoted", \\',
        "two\nlines",
        "\\N",
        "#x",
        '""',
    ]
    coordinates = ["1.5", "-90", "007", "", None] * 6
    coordinates += ["90.01", "-181", "NaN", "1,5", " 1", "1.", "+1"]
    rows = [("first_ip", "last_ip", "country", "city", "latitude", "longitude")]
    for start, end, *_ in ranges:
        location = (*rng.choices(names, k=2), *rng.choices(coordinates, k=2))
        first, last = int_to_ip(start), int_to_ip(end)
        edge_case_bounds = [
            (first, last),
            (last, first),
            (last, last),
            (None, last),
            (first, f"{last} "),
        ]
        rows += [(first, last, *location), (*rng.choice(edge_case_bounds), *location)]
    rows += [("20.0.0.0", "29.0.0.0", *[None] * 4), ("25.0.0.0", "25.0.0.9", *[""] * 4)]
    rows += [("28.0.0.0", "28.0.0.9", *[""] * 4), (None,) * 6]
    return [
        (line_no, *row) for line_no, row in zip(rng.sample(range(999), len(rows)), rows)
    ]


def _random_ip_address(rng: random.Random, step: int) -> str:
    return (
        f"10.{rng.randrange(9)}.0.{rng.randrange(0, 45, step):0{rng.choice([1, 3])}d}"
    )


def _profiles(rng: random.Random) -> list[tuple]:
    addresses = sorted({_random_ip_address(rng, 10) for _ in range(60)})
    return [
        (
            address,
            latitude,
            longitude,
            country,
            city or "NONE",
            rng.random() * 900,
            rng.randrange(50),
        )
        for address in addresses
        for country, city, latitude, longitude in [
            rng.choice(_LOCATIONS[:-1] + _LOCATIONS[:2])
        ]
    ]


def _generate_probes(rng: random.Random) -> list[tuple]:
    probe_ips = (
        [_random_ip_address(rng, 5) for _ in range(150)]
        + ["10.0.0.5"] * 80
        + _ADDRESSES
    )
    probe_ips += [
        None,
        None,
        "",
        " 10.0.0.10",
        "10.0.0.10\n",
        "10.0.0.10:80",
        "::1",
        "\u0661.0.0.1",
    ]
    rows = [
        (probe_id, ip, to_utc_datetime(MIDNIGHT_EPOCH_SEC + rng.randrange(9999)))
        for probe_id, ip in enumerate(probe_ips)
    ]
    return rows + rng.sample(rows, 30)


def _generate_lookups(rng: random.Random, requests: list[Request]) -> list[tuple]:
    rows = [("10.0.0.10", "0001-01-01T00:00:00Z", "9999-12-31T23:59:59-08:00")]
    for request in rng.sample(requests, 60):
        start = format_log_time(request.ts_sec - rng.choice([0, 0, 1, 900, 86_400, -5]))
        end = format_log_time(request.ts_sec + rng.choice([0, 0, 299, 900]))
        start = rng.choice(
            [start] * 6 + [f"  {start} ", f"\t{start}", start[:-1], None]
        )
        rows.append((rng.choice([request.client_ip] * 9 + [None]), start, end))
    return [(lookup_id, *row) for lookup_id, row in enumerate(rows)]
