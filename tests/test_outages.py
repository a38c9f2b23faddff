"""Test how the cost of an outage simulation scales with cascade depth."""

from fleetweave.reports.outages import simulate_site_outages
from fleetweave.storage import scratch
from tests.support.compare import assert_rows
from tests.support.fleets import frame


def test_broadcast_count_is_independent_of_cascade_depth(spark, monkeypatch, capsys):
    write = scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda df, folder: df.explain() or write(df, folder)
    )
    subnets = frame(spark, "subnets", [(1, "10.0.0.0/8", "north", "campus")])

    def count_broadcasts(depth):
        chain = ["10.0.0.1", *(f"host{wave}" for wave in range(depth))]
        connections = [(client, server, 80) for server, client in zip(chain, chain[1:])]
        traffic = frame(spark, "client string, server string, port int", connections)
        expected = [
            ("north", ip, wave, 80 if wave else None) for wave, ip in enumerate(chain)
        ]
        assert_rows(simulate_site_outages(traffic, subnets), expected)
        return capsys.readouterr().out.count("BroadcastExchange")

    assert count_broadcasts(4) == count_broadcasts(1)
