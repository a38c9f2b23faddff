"""Query tests using pure-Python reference implementations and synthetic fleets (no sample tables)."""

import inspect

import pytest

from tests.support import definitions, fleets

REFERENCE_QUERY_NAMES = [
    name
    for name, function in inspect.getmembers(definitions, inspect.isfunction)
    if function.__module__ == definitions.__name__ and not name.startswith("_")
]
SYNTHETIC_FLEETS = {
    name: definitions.Fleet(fleets.FLEET_BUILDERS[name]())
    for name in ("awkward", "borderline")
}


def test_borderline_fleet_covers_both_sides_of_each_threshold():
    fleet = SYNTHETIC_FLEETS["borderline"]
    assert [row[0] for row in definitions.fan_out_bursts(fleet)] == ["scan20"]
    assert [row[0] for row in definitions.long_lived_sockets(fleet)] == ["held5"]
    assert [row[0] for row in definitions.service_bundles(fleet)] == ["41,42"]
    assert sum(row[0] == 30 for row in definitions.top_servers_per_port(fleet)) == 10
    heavy_hitters = {row[0] for row in definitions.approx_heavy_services(fleet)}
    assert "held5" in heavy_hitters and "held4" not in heavy_hitters
    expired = {row[1] for row in definitions.expire_stored_graph(fleet) if row[3]}
    assert expired == {"due0_s"}
    outcomes = {row[-1] for row in definitions.upsert_relationships(fleet)}
    assert outcomes == {"inserted", "changed", "same", "kept"}
    failed = [
        row[1:] for row in definitions.site_outage_cascade(fleet) if row[0] == "east"
    ]
    assert sorted(failed) == [
        ("10.1.0.1", 0, None),
        ("app", 1, 50),
        ("web", 2, 52),
    ]
