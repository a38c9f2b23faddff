"""Test reports on small, hand-verifiable logs with rows on both sides of each threshold."""

from fleetweave.operators.connections import parse_log_traffic
from fleetweave.operators.records import parse_valid_records
from fleetweave.reports import hosts, quality, rollups, services, trends
from tests.support.compare import assert_rows
from tests.support.fleets import DAY, START, TICK, frame, log_rows


def day(offset):
    return START + offset * DAY


def make_traffic(spark, lines_by_day):
    runs = {day(offset): lines for offset, lines in lines_by_day.items()}
    return parse_log_traffic(frame(spark, "socket_lines", log_rows(runs)))


def records(spark, reports):
    """Parse ``(day, host_id, line)`` tuples into a DataFrame of valid records."""
    lines = [
        (n, day(offset), host, None, line)
        for n, (offset, host, line) in enumerate(reports)
    ]
    return parse_valid_records(frame(spark, "socket_lines", lines))


def test_collection_gaps_exclude_runs_that_failed_for_all_hosts(spark):
    line = "h,a,9,b,1,p"
    reports = [
        (0, 1, line),
        (1, 9, line),
        (2, 1, "junk"),
        (3, 9, line),
        (4, 1, line),
        (5, 9, line),
    ]
    inventory_rows = [(1, "active"), (2, "active"), (3, "retired")]
    inventory = frame(spark, "host_id bigint, lifecycle string", inventory_rows)
    assert_rows(
        quality.find_collection_gaps(records(spark, reports), inventory),
        [
            (1, day(1), day(3), 2, False),
            (1, day(5), day(5), 1, True),
            (2, day(0), day(5), 5, True),
        ],
    )


def test_reversed_connection_is_not_false_edge_when_reverse_edge_exists(spark):
    lines = ["h,a,50000,web,80,p", "h,b,50000,web,80,p", "h,web,50000,b,22,p"]
    audit = quality.audit_port_order(make_traffic(spark, {0: lines}))
    assert_rows(audit, [(80, 2, 2, 1), (22, 1, 0, 0)])


def test_connection_exactly_one_week_old_is_not_recent(spark):
    inventory_rows = [(1, "a", "active"), (2, "db", "retired")]
    inventory = frame(
        spark, "host_id bigint, ip string, lifecycle string", inventory_rows
    )
    traffic = make_traffic(spark, {0: ["h,a,9,db,1,p"]})
    assert_rows(
        hosts.build_decommission_review(traffic, inventory, day(7)),
        [(1, 0, 0, START, "idle"), (2, 0, 0, START, "ok")],
    )
    assert_rows(
        hosts.build_decommission_review(traffic, inventory, day(7) - TICK),
        [(1, 0, 1, START, "ok"), (2, 1, 0, START, "still_used")],
    )


def test_address_reassigned_to_previous_host_starts_new_period(spark):
    day_hosts = [(0, 2), (1, 2), (3, 2), (3, 1), (4, 1), (4, 2), (4, 2)]
    history = hosts.build_address_history(
        records(spark, [(*pair, "h,a,9,b,1,p") for pair in day_hosts])
    )
    assert_rows(
        history,
        [
            ("a", 2, day(0), day(3), 2),
            ("a", 1, day(3), day(4), 1),
            ("a", 2, day(4), None, 1),
        ],
    )


def test_process_is_rare_on_at_most_one_percent_of_hosts_in_role(spark):
    host_processes = [(host, "web") for host in range(200)]
    host_processes += [
        (0, "Two.EXE"),
        (1, "two"),
        (0, "three"),
        (1, "three"),
        (2, "three"),
    ]
    reports = [(0, host, f"h,a,9,b,1,{process}") for host, process in host_processes]
    inventory = frame(spark, "host_id bigint, host_role string", host_processes[:200])
    assert_rows(
        hosts.find_rare_processes(records(spark, reports), inventory),
        [(0, "two", "web", 2, 200), (1, "two", "web", 2, 200)],
    )


def test_address_resolves_to_latest_hostname_as_of_run_time(spark):
    lines = {
        0: ["Web.example.org,a,9,x,1,p"],
        1: ["old,x,1,a,9,p"],
        2: ["web,a,9,x,2,p"],
        3: ["new,x,1,a,9,p"],
    }
    expected = [
        ("web", "x", 1, day(0), day(0)),
        ("web", "old", 2, day(1), day(2)),
        ("web", "new", 1, day(3), day(3)),
    ]
    assert_rows(rollups.host_dependencies(make_traffic(spark, lines)), expected)


def test_allow_rules_merge_consecutive_ports_per_network(spark):
    client_ports = [
        ("10.0.0.1", 80),
        ("10.0.0.2", 81),
        ("10.0.0.1", 82),
        ("10.0.0.1", 84),
        ("desk", 83),
    ]
    lines = [f"h,{client},50000,web,{port},p" for client, port in client_ports]
    assert_rows(
        services.allow_rules(make_traffic(spark, {0: lines})).drop("server"),
        [("10.0.0.0/24", 80, 82, 2), ("10.0.0.0/24", 84, 84, 1), ("desk", 83, 83, 1)],
    )


def test_client_expires_from_rolling_count_after_exactly_seven_days(spark):
    clients = {0: "ab", 6: "b", 7: "c", 13: "a"}
    lines = {
        offset: [f"h,{name},9,db,1,p" for name in names]
        for offset, names in clients.items()
    }
    assert_rows(
        trends.rolling_client_counts(make_traffic(spark, lines)).drop("server"),
        [(day(0), 2, 2, 2), (day(6), 1, 2, 0), (day(7), 1, 2, 1), (day(13), 1, 2, 0)],
    )


def test_spike_requires_more_than_five_deviations_above_median(spark):
    loads = [2, 2, 3, 3, 3, 8, 9]
    lines = {
        n: [f"h,a,{900 + i},db,1,p" for i in range(load)]
        for n, load in enumerate(loads)
    }
    assert_rows(
        trends.connection_spikes(make_traffic(spark, lines)),
        [("db", day(6), 9, 3.0, 1.0)],
    )
