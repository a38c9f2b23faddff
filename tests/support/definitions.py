"""Pure Python reference implementations of the reports and graph analyses.

Each public function takes a :class:`Fleet` and yields the expected rows of the matching query.
"""

import re
from collections import Counter, defaultdict, namedtuple
from datetime import timedelta
from itertools import combinations, count, groupby, pairwise
from operator import attrgetter

from fleetweave.sources.tables import SCHEMAS
from tests.support.brute_force import (
    RECORD_PATTERN,
    edge_labels,
    neighbours,
    search,
    successors,
)

Record = namedtuple(
    "Record", "line_id run host hostname ip_1 port_1 ip_2 port_2 process"
)
Use = namedtuple(
    "Use", "line_id run client client_port server port process from_server"
)

_NUMBER = re.compile("[0-9]{1,5}")
_SOCKET_KEY = ("run", "client", "client_port", "server", "port")


class Fleet:
    """In-memory tables, plus the parsed records, connections and links derived from them."""

    def __init__(self, tables):
        for name, schema in SCHEMAS.items():
            row_type = namedtuple(
                name, [field.split()[0] for field in schema.split(",")]
            )
            setattr(self, name, [row_type(*values) for values in tables.get(name, [])])
        self.records = [
            Record(row.line_id, row.run_time, row.host_id, *match.groups())
            for row in self.socket_lines
            if (match := RECORD_PATTERN.search(row.line or ""))
        ]
        self.uses = list(filter(None, map(_record_to_use, self.records)))
        self.runs = sorted({use.run for use in self.uses})
        self.edges = edge_labels(row.line for row in self.socket_lines)
        self.owners = {host.ip: host for host in sorted(self.host_inventory)}
        self.links = {
            (src[:-2], dst[:-2]): label
            for src, dst, label in self.stored_relationships
            if src.endswith("_s") and dst.endswith("_d") and src[:-2] != dst[:-2]
        }
        self.servers = successors(self.links)
        self.clients = successors([link[::-1] for link in self.links])

    def owned(self, ip, column, default=None):
        value = getattr(self.owners.get(ip), column, None)
        return default if value is None else value

    def planned(self, ip, column, default=None):
        matches = []
        for subnet in self.subnets:
            parts = re.fullmatch("(.*)/([0-9]{1,2})", subnet.cidr or "")
            if (
                parts
                and _ipv4_to_bits(parts[1])
                and _ipv4_to_bits(ip)
                and (prefix_len := int(parts[2])) <= 32
            ):
                if (
                    _ipv4_to_bits(parts[1])[:prefix_len]
                    == _ipv4_to_bits(ip)[:prefix_len]
                ):
                    matches.append(
                        (prefix_len, subnet.subnet_id, getattr(subnet, column))
                    )
        value = max(matches)[2] if matches else None
        return default if value is None else value


def log_quality_report(fleet):
    for run, rows in _group_by(fleet.socket_lines, "run_time"):
        lines = set(rows)
        records = {record for record in fleet.records if record.run == run}
        self_loops = sum(record.ip_1 == record.ip_2 for record in records)
        ages = [run - line.collected_at for line in lines if line.collected_at]
        late = sum(a > timedelta(1) for a in ages)
        future = sum(a < timedelta(0) for a in ages)
        counts = (
            len(rows) - len(lines),
            len(lines) - len(records),
            self_loops,
            len(records) - self_loops,
        )
        yield run, len(rows), *counts, late, future, len(lines) - len(
            ages
        ), _count_distinct(rows, "host_id")


def invalid_field_values(fleet):
    for field in ("ip_1", "port_1", "ip_2", "port_2"):
        for value, rows in _group_by(fleet.records, field):
            is_port = _NUMBER.fullmatch(value) and 1 <= int(value) <= 65535
            is_ip = (
                _ipv4_to_bits(value)
                or value.count(":") > 1
                and re.fullmatch("[0-9a-fA-F:.]+", value)
            )
            if not (is_ip if field.startswith("ip") else is_port):
                first_line_id = min(row.line_id for row in rows)
                yield field, value, _count_distinct(rows, "line_id"), _count_distinct(
                    rows, "host"
                ), first_line_id


def stale_relationships(fleet):
    last_run = {}
    for run, rows in sorted(_group_by(fleet.socket_lines, "run_time")):
        last_run |= {
            name: run for edge in edge_labels(row.line for row in rows) for name in edge
        }
    for src, dst, label in fleet.stored_relationships:
        if src in last_run and dst in last_run and (src, dst) not in fleet.edges:
            yield src, dst, label, last_run[src], last_run[dst]


def unknown_endpoints(fleet):
    for ip in _addresses(fleet) - fleet.owners.keys():
        inbound = [use for use in fleet.uses if use.server == ip]
        outbound = [use for use in fleet.uses if use.client == ip]
        is_reporting = any(u.from_server for u in inbound) or not all(
            u.from_server for u in outbound
        )
        yield ip, _count_distinct(inbound, "client"), _count_distinct(
            outbound, "server"
        ), *_run_range(inbound + outbound), is_reporting


def unused_listeners(fleet):
    for (host, port), rows in _group_by(fleet.listening_sockets, "host_id", "port"):
        logged_ports = {
            record.port_1 for record in fleet.records if record.host == host
        }
        used_ports = {int(text) for text in logged_ports if _NUMBER.fullmatch(text)}
        used_ports |= {
            number for number, name in fleet.port_registry if name in logged_ports
        }
        if logged_ports and port not in used_ports:
            is_exposed = any(row.bind_ip in ("0.0.0.0", "::") for row in rows)
            yield host, port, _min_non_null(row.process for row in rows), is_exposed


def service_catalog(fleet):
    for (server, port), uses in _group_by(fleet.uses, "server", "port"):
        service_name = _min_non_null(
            name for number, name in fleet.port_registry if number == port
        )
        process_counts = Counter(use.process for use in set(uses) if use.from_server)
        top_process = max(sorted(process_counts), key=process_counts.get, default=None)
        counts = _count_distinct(uses, "client"), _count_distinct(uses, *_SOCKET_KEY)
        yield server, port, service_name, top_process, *counts, *_run_range(uses)


def top_servers_per_port(fleet):
    for port, uses in _group_by(fleet.uses, "port"):
        ranked = sorted(
            (-_count_distinct(group, "client"), server)
            for server, group in _group_by(uses, "server")
        )
        for rank, (negated_count, server) in enumerate(ranked[:10], 1):
            yield port, rank, server, -negated_count, -negated_count / _count_distinct(
                uses, "client"
            )


def sole_providers(fleet):
    providers = _servers_by_client_and_port(fleet)
    for (server, port), uses in _group_by(fleet.uses, "server", "port"):
        clients = {use.client for use in uses}
        if n_exclusive_clients := sum(
            providers[client, port] == {server} for client in clients
        ):
            yield server, port, n_exclusive_clients, len(clients)


def process_dependencies(fleet):
    socket_counts = Counter()
    for (_, client, _, server, port), uses in _group_by(fleet.uses, *_SOCKET_KEY):
        client_process, server_process = (
            min((u.process for u in uses if u.from_server == side), default="")
            for side in (0, 1)
        )
        socket_counts[client, client_process, server, port, server_process] += 1
    return [(*key, n_sockets) for key, n_sockets in socket_counts.items()]


def listener_oriented_services(fleet):
    ip_by_host = {host.host_id: host.ip for host in fleet.host_inventory}
    listeners = {
        (ip_by_host.get(row.host_id), row.port) for row in fleet.listening_sockets
    }
    line_flags = defaultdict(list)
    for u in set(fleet.uses):
        client_listens = (u.client, u.client_port) in listeners
        server_listens = (u.server, u.port) in listeners
        is_reversed = client_listens and not server_listens
        key = (
            (u.server, u.client, u.client_port)
            if is_reversed
            else (u.client, u.server, u.port)
        )
        line_flags[key].append((1, client_listens != server_listens, is_reversed))
    return [(*key, *map(sum, zip(*flags))) for key, flags in line_flags.items()]


def long_lived_sockets(fleet):
    for service, uses in _group_by(fleet.uses, "server", "port"):
        run_counts = {
            key: _count_distinct(group, "run")
            for key, group in _group_by(uses, "client", "client_port")
        }
        if long_lived := [
            client for (client, _), n_runs in run_counts.items() if n_runs >= 5
        ]:
            yield *service, len(run_counts), len(long_lived), len(set(long_lived)), max(
                run_counts.values()
            )


def application_dependencies(fleet):
    groups = defaultdict(list)
    for use in fleet.uses:
        applications = (
            fleet.owned(ip, "application", "unknown") for ip in (use.client, use.server)
        )
        groups[tuple(applications)].append(use)
    for key, uses in groups.items():
        yield *key, _count_distinct(uses, "client", "server"), _count_distinct(
            uses, "port"
        ), _count_distinct(uses, *_SOCKET_KEY)


def cross_environment_dependencies(fleet):
    for key, uses in _group_by(fleet.uses, "client", "server", "port"):
        client_env, server_env = (fleet.owned(ip, "environment") for ip in key[:2])
        if None not in (client_env, server_env) and client_env != server_env:
            processes = " ".join(sorted({use.process for use in uses}))
            yield *key, client_env, server_env, _count_distinct(
                uses, "run"
            ), _run_range(uses)[1], processes


def zone_matrix(fleet):
    zones = {ip: fleet.planned(ip, "zone_name", "unknown") for ip in _addresses(fleet)}
    groups = defaultdict(list)
    for use in fleet.uses:
        groups[zones[use.client], zones[use.server], use.port].append(use)
    for key, uses in groups.items():
        yield *key, _count_distinct(uses, "client", "server"), _count_distinct(
            uses, "server"
        )


def site_outage_cascade(fleet):
    sites = {ip: fleet.planned(ip, "site") for ip in _addresses(fleet)}
    providers = _servers_by_client_and_port(fleet)
    for site in set(sites.values()) - {None}:
        failing, failed = {ip: None for ip in sites if sites[ip] == site}, set()
        for wave in count():
            yield from ((site, ip, wave, port) for ip, port in failing.items())
            failed |= failing.keys()
            unmet_deps = sorted(
                (dep for dep in providers if providers[dep] <= failed), reverse=True
            )
            if not (
                failing := {
                    client: port for client, port in unmet_deps if client not in failed
                }
            ):
                break


def dependency_changes(fleet):
    for pair, uses in _group_by(fleet.uses, "client", "server"):
        ports_by_run = {
            run: ",".join(map(str, sorted({use.port for use in group})))
            for run, group in _group_by(uses, "run")
        }
        for previous_run, run in pairwise(fleet.runs):
            if (old := ports_by_run.get(previous_run)) != (
                new := ports_by_run.get(run)
            ):
                yield run, *pair, (
                    "added" if not old else "changed" if new else "removed"
                ), old, new


def dependency_lifetimes(fleet):
    for key, uses in _group_by(fleet.uses, "client", "server", "port"):
        (first_run, last_run), active_runs = _run_range(uses), {use.run for use in uses}
        presence = [
            run in active_runs for run in fleet.runs if first_run <= run <= last_run
        ]
        streaks = sorted(
            (len(list(runs)), present) for present, runs in groupby(presence)
        )
        longest = {present: length for length, present in streaks}
        yield *key, first_run, last_run, len(active_runs), longest[True], longest.get(
            False, 0
        )


def fan_out_bursts(fleet):
    for client, uses in _group_by(fleet.uses, "client"):
        seen = set()
        for run, group in sorted(_group_by(uses, "run")):
            targets = {(use.server, use.port) for use in group}
            if seen and len(new_targets := targets - seen) >= 20:
                yield client, run, len(targets), len(new_targets), len(
                    {server for server, _ in new_targets}
                )
            seen |= targets


def service_bundles(fleet):
    baskets = [
        {use.port for use in uses} for _, uses in _group_by(fleet.uses, "client")
    ]
    frequent_ports = {
        port
        for port, uses in _group_by(fleet.uses, "port")
        if _count_distinct(uses, "client") >= 3
    }
    itemset_counts = Counter(
        ports
        for basket in baskets
        for size in (2, 3, 4)
        for ports in combinations(sorted(basket & frequent_ports), size)
    )
    for ports, n_clients in itemset_counts.items():
        if n_clients >= 3 and 100 * n_clients >= len(baskets):
            yield ",".join(map(str, ports)), len(ports), n_clients, n_clients / len(
                baskets
            )


def approx_heavy_services(fleet):
    for service, uses in _group_by(fleet.uses, "server", "port"):
        if 1000 * len(uses) >= len(fleet.uses):
            yield *service, len(uses), len(fleet.uses)


def address_degrees(fleet):
    for ip, servers in fleet.servers.items():
        clients = fleet.clients[ip]
        role = "client" if not clients else "both" if servers else "server"
        yield ip, len(clients), len(servers), len(clients & servers), role


def mutual_dependencies(fleet):
    for (a, b), label in fleet.links.items():
        if a < b and (b, a) in fleet.links:
            yield a, b, label, fleet.links[b, a]


def indirect_dependents(fleet):
    for server, direct in fleet.clients.items():
        dependents_via = {
            via: fleet.clients[via] - direct - {server} for via in sorted(direct)
        }
        indirect = set().union(*dependents_via.values())
        if direct:
            top_intermediary = (
                max(dependents_via, key=lambda via: len(dependents_via[via]))
                if indirect
                else None
            )
            yield server, len(direct), len(indirect), top_intermediary


def equivalent_clients(fleet):
    for client, servers in fleet.servers.items():
        if servers:
            group = [
                other
                for other, other_servers in fleet.servers.items()
                if other_servers == servers
            ]
            yield client, min(group), len(group), len(servers)


def cluster_triangles(fleet):
    graph = neighbours(fleet.links)
    for ip, adjacent in graph.items():
        is_triangle = [b in graph[a] for a, b in combinations(adjacent, 2)]
        yield ip, len(adjacent), sum(is_triangle), sum(is_triangle) / max(
            len(is_triangle), 1
        )


def dependency_cycles(fleet):
    for ip, component in _strongly_connected_components(fleet).items():
        if len(component) > 1:
            yield ip, min(component), len(component), sum(
                set(link) <= component for link in fleet.links
            )


def startup_order(fleet):
    components = _strongly_connected_components(fleet)
    started = set()
    for wave in range(len(components)):
        ready = [
            ip
            for ip, component in components.items()
            if ip not in started
            and all(
                fleet.servers[member] - component <= started for member in component
            )
        ]
        yield from ((ip, min(components[ip]), wave) for ip in ready)
        started.update(ready)


def retirement_impact(fleet):
    retiring = {
        host.ip for host in fleet.host_inventory if host.lifecycle == "retiring"
    }
    for ip in retiring & fleet.clients.keys():
        hops, _ = search(fleet.clients, ip)
        for dependent in hops.keys() - {ip}:
            next_hops = [
                s
                for s in fleet.servers[dependent]
                if hops.get(s) == hops[dependent] - 1
            ]
            yield ip, dependent, hops[dependent], min(next_hops)


def exposure_paths(fleet):
    external_ips = fleet.servers.keys() - fleet.owners.keys()
    hops, _ = search(fleet.servers | {None: external_ips}, None)
    for ip in hops.keys() - external_ips - {None}:
        path = [ip]
        while path[0] not in external_ips:
            clients = fleet.clients[path[0]]
            path.insert(0, min(c for c in clients if hops.get(c) == hops[path[0]] - 1))
        yield ip, len(path) - 1, path[0], " > ".join(path)


def application_closure(fleet):
    app_edges = [
        [fleet.owned(ip, "application") for ip in link] for link in fleet.links
    ]
    graph = successors([edge for edge in app_edges if None not in edge])
    for application in graph:
        hops, _ = search(graph, application)
        yield from (
            (application, dep, distance) for dep, distance in hops.items() if distance
        )


def stored_services(fleet):
    return {
        (src, dst, process, port)
        for src, dst, label in fleet.stored_relationships
        if (match := re.fullmatch(r"(?s)(.*)-[0-9]+", label))
        for process, ports in re.findall(r"(?s)(.+?)\(([^()]*)\)(?:,|\Z)", match[1])
        for port in filter(None, ports.split(","))
    }


def repair_stored_nodes(fleet):
    stored = {node.node_name: node[1:] for node in fleet.stored_nodes}
    for name in stored.keys() | {
        endpoint for row in fleet.stored_relationships for endpoint in row[:2]
    }:
        address, separator, _ = name.rpartition("_")
        inferred = address if separator else name, (
            "TARGET" if name.endswith("_d") else "SOURCE"
        )
        values = stored.get(name, (None,) * 4)
        outcome = (
            "added"
            if name not in stored
            else "filled" if None in values[:2] else "intact"
        )
        filled = [
            fallback if value is None else value
            for value, fallback in zip(values, inferred)
        ]
        yield name, *filled, *values[2:], outcome


def expire_stored_graph(fleet):
    timestamps = {node.node_name: node.timestamp_ms for node in fleet.stored_nodes}
    expired = {
        name
        for name, ts in timestamps.items()
        if ts is not None and ts <= 1739671200000
    }
    yield from (("node", name, "", name in expired) for name in timestamps)
    for src, dst, _ in fleet.stored_relationships:
        yield "relationship", src, dst, src in expired or dst in expired


def upsert_nodes(fleet):
    stored = {node.node_name: node for node in fleet.stored_nodes}
    seen = {name for edge in fleet.edges for name in edge}
    latest_run = max(row.run_time for row in fleet.socket_lines)
    time_fields = f"{latest_run:%d-%m-%Y}", int(latest_run.timestamp() * 1000)
    for name in seen:
        category = "TARGET" if name.endswith("_d") else "SOURCE"
        yield name, name[:-2], category, *time_fields, (
            "updated" if name in stored else "inserted"
        )
    yield from ((*stored[name], "kept") for name in stored.keys() - seen)


def upsert_relationships(fleet):
    stored = {(src, dst): label for src, dst, label in fleet.stored_relationships}
    for pair in stored | fleet.edges:
        old, new = stored.get(pair), fleet.edges.get(pair)
        outcome = {old: "same", None: "kept"}.get(
            new, "inserted" if old is None else "changed"
        )
        yield *pair, new or old, old, outcome


def _record_to_use(record):
    ports = record.port_1, record.port_2
    if record.ip_1 == record.ip_2 or not all(map(_NUMBER.fullmatch, ports)):
        return None
    local = (record.ip_1, int(record.port_1))
    remote = (record.ip_2, int(record.port_2))
    client, server = (remote, local) if local[1] < remote[1] else (local, remote)
    return Use(
        record.line_id, record.run, *client, *server, record.process, server is local
    )


def _ipv4_to_bits(ip):
    """Return an IPv4 address as a 32-character bit string, or an empty string if invalid."""
    if not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", ip):
        return ""
    bits = "".join(f"{int(octet):08b}" for octet in ip.split("."))
    return bits if len(bits) == 32 else ""


def _group_by(rows, *fields):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*fields)(row)].append(row)
    return groups.items()


def _count_distinct(rows, *fields):
    return len(set(map(attrgetter(*fields), rows)) - {None})


def _min_non_null(values):
    return min((value for value in values if value is not None), default=None)


def _run_range(uses):
    return min(use.run for use in uses), max(use.run for use in uses)


def _addresses(fleet):
    return {ip for use in fleet.uses for ip in (use.client, use.server)}


def _servers_by_client_and_port(fleet):
    return {
        key: {use.server for use in uses}
        for key, uses in _group_by(fleet.uses, "client", "port")
    }


def _strongly_connected_components(fleet):
    return {
        ip: search(fleet.servers, ip)[0].keys() & search(fleet.clients, ip)[0].keys()
        for ip in fleet.servers
    }
