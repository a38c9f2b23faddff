"""Fleet tables for tests. All hosts, addresses and corrupted lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from fleetweave.functions.times import epoch_millis
from fleetweave.sources.tables import SCHEMAS
from tests.support import graphs

START = datetime(2025, 3, 7, 2, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

# A basic connection, a second socket to the same service, a second port, the server side of the first
# line, a connection reversed by lexical port order, equal ports, a self-loop and a truncated line.
SMALL_LOG = [
    "web1,192.0.2.10,50001,192.0.2.20,1521,java",
    "web1,192.0.2.10,50002,192.0.2.20,1521,java",
    "web1,192.0.2.10,50003,192.0.2.20,443,java",
    "db1,192.0.2.20,1521,192.0.2.10,50001,database-listener",
    "web1,192.0.2.10,50004,192.0.2.30,8080,curl",
    "db1,192.0.2.20,123,192.0.2.30,123,ntpd",
    "db1,127.0.0.1,1521,127.0.0.1,50005,backup",
    "web1,192.0.2.10,50006,192.0.2.20",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The emoji and the full-width letter sort differently by code point than by UTF-16 code unit.
_EMOJI = "\N{GRINNING FACE}"
_WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
_LINE_SEPARATOR = "\N{LINE SEPARATOR}"
_PLAIN_ADDRESSES = [f"10.{subnet}.0.{host}" for subnet in (1, 2) for host in (1, 2, 10)]
_EDGE_CASE_ADDRESSES = [
    *(
        "010.001.0.3",
        "10.1.0.256",
        "10.1.0.1274",
        f"10.1.0.4{_LINE_SEPARATOR}",
        "255.255.255.255",
    ),
    *(
        "192.0.2.1",
        "fe80::1",
        "FE80::1",
        "fe80::1%eth0",
        "a:b",
        "db_1",
        "db-1",
        "db_d",
        "_",
    ),
    *(_EMOJI, _WIDE, 'q"<&>'),
]
_PLAIN_PORTS = ["22", "80", "81", "443", "50000", "50001"]
_EDGE_CASE_PORTS = [
    "080",
    "0",
    "82",
    "84",
    "65535",
    "65536",
    "123456",
    "https",
    "+80",
    f"80{_LINE_SEPARATOR}",
]
_PROCESSES = [
    *(
        "java",
        "JAVA.EXE",
        "java.exe.exe",
        ".exe",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}.exe",
    ),
    *(
        "pool(2)",
        "a",
        "a!",
        "p,",
        "it's\"<&>\\",
        "&amp;",
        "bell\a",
        _EMOJI * 31,
        _WIDE,
        _LINE_SEPARATOR,
    ),
]
_AGES = [
    *(
        0 * HOUR,
        HOUR,
        HOUR + TICK,
        12 * HOUR,
        12 * HOUR - TICK,
        24 * HOUR,
        24 * HOUR + TICK,
    ),
    *(48 * HOUR, 72 * HOUR, 72 * HOUR + TICK, -TICK, -400 * DAY),
]


def table(schema: str, rows) -> pa.Table:
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, schema: str, rows):
    """Create a DataFrame from rows. ``schema`` is a fleet table name or a DDL string."""
    return spark.createDataFrame(table(schema, rows), SCHEMAS.get(schema, schema))


def log_rows(runs: dict[datetime, list[str]]) -> list[tuple]:
    """Build ``socket_lines`` rows with host ID 1 and the run time as the collection time."""
    entries = [(run_time, line) for run_time, lines in runs.items() for line in lines]
    return [
        (line_id, run_time, 1, run_time, line)
        for line_id, (run_time, line) in enumerate(entries)
    ]


def log(spark, lines: list[str]):
    return frame(spark, "socket_lines", log_rows({START: lines}))


def links(spark, pairs):
    return frame(
        spark, "client string, server string, label string", [(*p, "") for p in pairs]
    )


def write(output_dir, tables: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def awkward(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a low-cardinality, edge-case fleet with ties, boundary values, nulls and duplicates."""
    rng = random.Random(seed)
    relationships = _generate_relationships(rng)
    return {
        "socket_lines": _generate_socket_lines(rng),
        "stored_nodes": _generate_nodes(rng, relationships),
        "stored_relationships": relationships,
        "host_inventory": _generate_inventory(rng),
        "listening_sockets": [
            (
                rng.randrange(14),
                rng.choice(["0.0.0.0", "::", "127.0.0.1", None]),
                rng.choice([22, 80, 443, 8443, 9000, 50000]),
                rng.choice([None, _EMOJI, _WIDE]),
            )
            for _ in range(70)
        ],
        "subnets": [
            (1, "0.0.0.0/0", None, "world"),
            (2, "10.9.9.9/08", "north", "campus"),
            (4, "10.1.0.0/16", "north", "newer"),
            (3, "10.1.0.0/16", "north", "older"),
            (5, "10.1.0.2/31", "north", None),
            (6, "10.2.0.10/32", "south", "vault"),
            *[(7, "10.2.0.1/33", None, "bad"), (8, "10.2.0.0/24 ", None, "bad")],
            *[
                (9, "fe80::/10", None, "bad"),
                (10, None, None, "bad"),
                (11, "10.2.0/24", "", "bad"),
            ],
        ],
        "port_registry": [
            (443, "https"),
            (443, "https"),
            (443, "a"),
            (8443, "https"),
            (80, None),
        ],
    }


def borderline() -> dict[str, list[tuple]]:
    """Build a fleet with one case just below and one at each report's threshold."""
    runs = {START + day * DAY: [] for day in range(6)}

    def add_connections(day, client, server, *ports):
        runs[START + day * DAY] += [
            f"h,{client},9999,{server},{port},p" for port in ports
        ]

    for num_targets in (19, 20):
        add_connections(0, f"scan{num_targets}", "scanned", 100)
        add_connections(
            1, f"scan{num_targets}", "scanned", *range(100, 101 + num_targets)
        )
    for days in ((0, 1, 2, 5), (0, 1, 3, 4, 5)):
        for day in days:
            add_connections(day, "tunnel", f"held{len(days)}", 22)
    for server in range(11):
        add_connections(0, "browser", f"mirror{server}", 30)
    for i in range(380):
        ports = (41, 42) if i < 4 else (43, 44) if i < 7 else (45,)
        add_connections(2, f"desk{i}", "office", *ports)
    # "web" loses its last server in wave 2; "safe" has one at another site; r1 and r2 serve each other.
    add_connections(3, "app", "10.1.0.1", 51, 50)
    for client, fallback_server in (
        ("web", "app"),
        ("safe", "10.2.0.1"),
        ("r1", "r2"),
        ("r2", "r1"),
    ):
        add_connections(3, client, "10.1.0.1", 52)
        add_connections(3, client, fallback_server, 52)
    add_connections(
        4, "filler", "office", *[45] * (5000 - sum(map(len, runs.values())))
    )
    return {
        "socket_lines": log_rows(runs),
        "stored_nodes": [
            (f"due{n}_s", None, None, None, 1739671200000 + n) for n in (0, 1)
        ],
        "stored_relationships": [
            ("tunnel_s", "held4_d", "p(22)-1"),
            ("tunnel_s", "held5_d", "old(22)-1"),
            *[(f"due{n}_s", "never stored_d", "old(1)-1") for n in (0, 1)],
        ],
        "subnets": [(1, "10.1.0.0/16", "east", None), (2, "10.2.0.0/16", "west", None)],
    }


FLEET_BUILDERS = {"awkward": awkward, "borderline": borderline, "empty": dict}
FLEET_BUILDERS |= {
    generator.__name__: partial(graphs.as_tables, generator)
    for generator in graphs.GRAPH_GENERATORS
}


def _generate_socket_lines(rng: random.Random) -> list[tuple]:
    def generate_endpoint() -> str:
        address = rng.choice(
            _PLAIN_ADDRESSES if rng.random() < 0.8 else _EDGE_CASE_ADDRESSES
        )
        return f"{address},{rng.choice(_PLAIN_PORTS if rng.random() < 0.8 else _EDGE_CASE_PORTS)}"

    def generate_line() -> str | None:
        host = rng.choice(["web", "WEB.example.org", "db", ".hidden", _WIDE, "dc,zone"])
        line = f"{host},{generate_endpoint()},{generate_endpoint()},{rng.choice(_PROCESSES)}"
        malformed_lines = [
            None,
            "",
            line[:14],
            f"{line}\r",
            f"{line}\v",
            f"x\t{line} {line}",
            f"{line},7",
        ]
        return line if rng.random() < 0.8 else rng.choice(malformed_lines)

    days = (0, 1, 2, 2.5, 3, 7, 9, 10, 45, 52)
    runs = {
        START + day * DAY: [generate_line() for _ in range(rng.choice((40, 300)))]
        for day in days
    }
    runs[START + 4 * DAY] = ["collection failed"]
    runs[START + 52 * DAY + 1500 * TICK] = ["lone,10.1.0.1,1,10.1.0.1,2,loop"]
    runs[START + 9 * DAY] += [
        f"web,10.1.0.1,60000,db_1,{port},scan" for port in range(100, 190)
    ]
    for run_time in list(runs)[:6]:
        runs[run_time].append("web,10.1.0.1,50000,db_1,22,tunnel")

    rows = []
    for line_id, run_time, _, _, line in log_rows(runs):
        host_id = rng.choice([None, 1, 1, 1, rng.randrange(12)])
        collected_at = None if rng.random() < 0.05 else run_time - rng.choice(_AGES)
        rows += [(line_id, run_time, host_id, collected_at, line)] * rng.choice(
            (1, 1, 1, 2, 3)
        )
    rng.shuffle(rows)
    return rows


def _generate_relationships(rng: random.Random) -> list[tuple]:
    addresses = _PLAIN_ADDRESSES + _EDGE_CASE_ADDRESSES
    desktops = [f"desk{i}" for i in range(55)]
    edges = {(rng.choice(addresses), rng.choice(addresses)) for _ in range(45)}
    edges |= set(pairwise(["10.1.0.1", *(f"chain{i}" for i in range(14))]))
    edges |= set(pairwise(f"ring{i % 9}" for i in range(10)))
    edges |= {
        *combinations(["", " ", "mesh\t1", "mesh\n2", "null"], 2),
        ("ring3", "ring1"),
    }
    edges |= {(desktop, "proxy") for desktop in desktops} | {
        ("proxy", "10.2.0.1"),
        ("proxy", "desk0"),
    }
    for desktop in desktops[:25]:
        edges |= {
            (desktop, server) for server in rng.sample(addresses[:7], rng.randint(3, 7))
        }
    name_pairs = [(f"{client}_s", f"{server}_d") for client, server in sorted(edges)]
    name_pairs += [("10.1.0.1_d", "10.1.0.2_s"), ("d", "bare"), ("x_s", "y_D")]
    labels = [
        *(
            "a(1521,443),b(22)-3",
            "pool(2)(80,81),b(22)-3",
            "p,(1,,1),(),q()-2",
            "a(1)",
            "-5",
            "",
        ),
        *("a(1)-1\n", "two\r\nlines(1),rest-12", f' <&">\a{_EMOJI}{_EMOJI}(1)-1 '),
    ]
    return [(*pair, rng.choice(labels)) for pair in name_pairs]


def _generate_nodes(rng: random.Random, relationships: list[tuple]) -> list[tuple]:
    names = sorted({name for row in relationships for name in row[:2]} | {"alone_s"})
    timestamps_ms = [
        epoch_millis(START + days * DAY) for days in (-40, -30, -28, -19, 22, 60)
    ]
    return [
        (
            name,
            rng.choice([name[:-2], "stale", None]),
            rng.choice(["SOURCE", "TARGET", None]),
            rng.choice(["01-02-2025", None]),
            rng.choice([None, *(ts + rng.randrange(3) for ts in timestamps_ms)]),
        )
        for name in names
        if rng.random() < 0.9
    ]


def _generate_inventory(rng: random.Random) -> list[tuple]:
    addresses = [
        *_PLAIN_ADDRESSES,
        *_PLAIN_ADDRESSES[:3],
        None,
        None,
        *_EDGE_CASE_ADDRESSES[6:],
        "proxy",
    ]
    addresses += [*(f"chain{i}" for i in range(14)), "ring0", "ring5", "", "mesh\n2"]
    return [
        (
            host_id,
            None,
            address,
            rng.choice(
                [None, "", "shop", "SHOP", "unknown", "../a=b*\a", _EMOJI * 90, "007"]
            ),
            rng.choice([None, "prod", "prod", "dev"]),
            rng.choice([None, "web", "database", "cache"]),
            rng.choice([None, "active", "active", "Active", "retiring", "retired"]),
        )
        for host_id, address in enumerate(addresses)
    ]
