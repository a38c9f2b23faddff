"""Test log reading, record parsing and connection orientation."""

import time
from itertools import product

from hypothesis import given, settings, strategies

from fleetweave.functions.lines import FIELDS, contains_record
from fleetweave.operators.connections import parse_log_traffic, orient_connections
from fleetweave.operators.records import parse_records, parse_valid_records
from fleetweave.sources.logs import read_log
from tests.support.brute_force import RECORD_PATTERN
from tests.support.compare import assert_rows, rows
from tests.support.fleets import log


def parse_with_spark(spark, lines):
    """Map each line to its parsed fields joined by ``|``, or to ``None`` if it is invalid."""
    records = parse_records(log(spark, lines))
    parsed = {}
    for line, is_valid, has_record, *fields in rows(
        records.select("line", "is_valid", contains_record(records["line"]), *FIELDS)
    ):
        assert is_valid == bool(has_record) == any(fields)
        parsed[line] = "|".join(fields) if is_valid else None
    return parsed


def parse_with_regex(lines):
    matches = {line: RECORD_PATTERN.search(line) for line in lines}
    return {line: match and "|".join(match.groups()) for line, match in matches.items()}


def test_parses_irregular_lines(spark):
    expected = {
        "h,a,1,b,2,p": "h|a|1|b|2|p",
        "h,a,1,b,2,p\r": "h|a|1|b|2|p",
        "h,a,1,b,2,My App": "h|a|1|b|2|My",
        "h,a,1,b,2,wide\N{IDEOGRAPHIC SPACE}gap": "h|a|1|b|2|wide\N{IDEOGRAPHIC SPACE}gap",
        "junk h,a,1,b,2,p h,c,3,d,4,q": "h|a|1|b|2|p",
        "dc,h,a,1,b,2,p": "dc,h|a|1|b|2|p",
        "h,a,1,b,2,p,": "h|a|1|b|2|p,",
        "host,ip,port,peer,pport,proc": "host|ip|port|peer|pport|proc",
        "h,a,1,b,2": None,
        "h,a,,b,2,p": None,
        "h,a,1,b,2,": None,
        "h, a, 1, b, 2, p": None,
        "": None,
        None: None,
    }
    assert parse_with_spark(spark, list(expected)) == expected


def test_parser_matches_regex_for_all_comma_positions(spark):
    lines = [
        "".join(chars) for size in range(10, 15) for chars in product("a,", repeat=size)
    ]
    assert parse_with_spark(spark, lines) == parse_with_regex(lines)


FIELD = strategies.text(
    "ab,\r \v\f\n\x00\x1c\x85(\N{LINE SEPARATOR}\N{GRINNING FACE}", max_size=2
)
LINE = strategies.lists(strategies.just("x") | FIELD, min_size=5, max_size=13).map(
    ",".join
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(lines=strategies.lists(LINE, min_size=40, max_size=60))
def test_parser_matches_regex_for_arbitrary_lines(spark, lines):
    assert parse_with_spark(spark, lines) == parse_with_regex(lines)


def test_parses_long_malformed_lines_in_linear_time(spark):
    junk = "x" * 1_000_000
    lines = [
        junk,
        ",".join([junk] * 5),
        f"{junk} h,a,1,b,2,p",
        "x," * 200_000 + "a,1,b,2,p",
    ]
    start_time = time.monotonic()
    parsed = parse_with_spark(spark, lines)
    assert time.monotonic() - start_time < 60
    assert [parsed[line] for line in lines[:3]] == [None, None, "h|a|1|b|2|p"]
    assert parsed[lines[3]].endswith("x,x|a|1|b|2|p")


def test_orients_connections_by_lexical_or_numeric_port_order(spark):
    lines = ["h,a,50000,b,80,p", "h,a,7,b,7,p", "h,a,080,b,80,p", "h,a,9,b,https,p"]
    records = parse_valid_records(log(spark, lines))

    def orient(order):
        return orient_connections(records, order).select(
            "line_id", "ip_s", "ip_d", "port"
        )

    common_rows = [(1, "a", "b", "7"), (3, "b", "a", "9")]
    assert_rows(
        orient("lexical"), [(0, "b", "a", "50000"), (2, "b", "a", "080"), *common_rows]
    )
    assert_rows(
        orient("numeric"), [(0, "a", "b", "80"), (2, "a", "b", "80"), *common_rows]
    )


def test_traffic_requires_distinct_addresses_and_valid_numeric_ports(spark):
    lines = ["h,a,080,b,50000,p", "h,a,1,a,2,p", "h,a,+1,b,2,p", "h,a,1,b,123456,p"]
    traffic = parse_log_traffic(log(spark, lines))
    assert_rows(
        traffic.select("client", "client_port", "server", "port", "side_1_serves"),
        [("b", 50000, "a", 80, True)],
    )


def test_read_log_splits_on_lf_and_strips_one_trailing_cr(spark, tmp_path):
    (tmp_path / "host1").mkdir()
    (tmp_path / "host1" / "sockets.log").write_bytes(b"one\r\n\r\ntwo\rthree\r\r\n")
    (tmp_path / "sockets.log").write_bytes(b"four\nfive")
    expected = ["one", "", "two\rthree\r", "four", "five"]
    assert_rows(read_log(spark, str(tmp_path)), [(line,) for line in expected])
