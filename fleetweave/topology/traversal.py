"""Graph traversal with iterative joins: value propagation and shortest paths.

A step is an inner join with the edges followed by an aggregation. The edges are bucketed once, so
a step shuffles only the state rows. To limit skew, a hub's outgoing edges are split across several
tasks and its incoming messages are combined map-side. Several steps are chained into one query,
whose result is written to truncate the lineage and check for convergence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from fleetweave.operators.skew import HotKeys, BucketedTable, fits_broadcast
from fleetweave.storage.scratch import StagedTable, discard, read_staged_tables, save

STEPS_PER_WRITE = 4

# Every query repeats the broadcast, so it is only worthwhile for a small graph.
_MAX_BROADCAST_EDGES = 100_000

StepFunction = Callable[[DataFrame], DataFrame]
ColumnFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class Network:
    """A materialized directed graph, with a self-loop per vertex to retain state between steps."""

    arcs: DataFrame
    vertex_count: int
    edge_count: int

    @classmethod
    def of(cls, edges: DataFrame) -> Network:
        """Build a network from ``(src, dst)`` edges with an optional ``weight``.

        Parallel edges are merged by summing their weights, but each counts towards the degrees.
        """
        weight = "weight" if "weight" in edges.columns else "1D"
        # Emit each edge plus a self-loop at each endpoint. The self-loops hold the degree counts.
        arcs = (
            edges.selectExpr(f"""stack(3,
                    src, dst, true,  {weight}, 0, 0,
                    src, src, false, NULL,     0, 1,
                    dst, dst, false, NULL,     1, 0
                ) AS (src, dst, moved, weight, entering, leaving)""")
            .groupBy("src", "dst", "moved")
            .agg(
                *[F.sum(name).alias(name) for name in ("weight", "entering", "leaving")]
            )
        )
        staged = save(arcs, edges=count_if("moved"))
        edge_count = staged.metrics["edges"]
        return cls(staged.frame, staged.rows - edge_count, edge_count)

    @property
    def degrees(self) -> DataFrame:
        """The in-degree (``entering``) and out-degree (``leaving``) of each ``vertex``."""
        return self.arcs.filter("NOT moved").selectExpr(
            "src AS vertex", "entering", "leaving"
        )

    @property
    def vertices(self) -> DataFrame:
        """Every ``vertex`` with at least one incident edge."""
        return self.degrees.select("vertex")

    @property
    def edges(self) -> DataFrame:
        """The ``src``, ``dst`` and ``weight`` of each edge."""
        return self.arcs.filter("moved").select("src", "dst", "weight")

    def reversed(self) -> Network:
        """Return the network with every edge reversed."""
        reversed_arcs = self.arcs.select(
            "dst", "src", "moved", "weight", "leaving", "entering"
        )
        return replace(self, arcs=reversed_arcs.toDF(*self.arcs.columns))

    def step(self, state: DataFrame) -> DataFrame:
        """Return all ``state`` rows, plus a message from each ``active`` row to each successor.

        A message is a copy of the row with ``moved`` set, the edge's ``weight``, the successor as
        ``vertex`` and the sender as ``previous``.
        """
        exploded = state.selectExpr(
            "* EXCEPT (vertex, active)",
            "vertex AS src",
            "explode(if(active, array(false, true), array(false))) AS moved",
        )
        return self._along_arcs(exploded)

    def cross(self, state: DataFrame) -> DataFrame:
        """Return only the messages that :meth:`step` would produce with every row active."""
        # Spark would constant-fold a literal out of the join keys, which would then no longer
        # match the bucket columns.
        messages = state.withColumn("moved", explode(array(lit(True))))
        return self._along_arcs(messages.withColumnRenamed("vertex", "src"))

    def _along_arcs(self, df: DataFrame) -> DataFrame:
        joined = (
            self._keyed.join(df)
            if self._keyed
            else self.arcs.join(df, ["src", "moved"])
        )
        return joined.selectExpr(
            "* EXCEPT (src, dst, entering, leaving)", "src AS previous", "dst AS vertex"
        )

    @cached_property
    def _keyed(self) -> BucketedTable | None:
        arc_count = self.vertex_count + self.edge_count
        if arc_count <= _MAX_BROADCAST_EDGES and fits_broadcast(self.arcs):
            return None
        hot_keys = HotKeys.by_count(
            self.degrees.selectExpr("vertex src", "leaving count"), ["src"]
        )
        return BucketedTable(self.arcs, arc_count, hot_keys, also=["moved"])


@dataclass(frozen=True)
class PropagationStep:
    """A message-passing step that merges each vertex's ``columns`` with its predecessors' values.

    ``merge`` must be idempotent. ``on_move`` transforms a value sent along an edge. A vertex stays
    active only if the ``measure`` of one of its values has changed.
    """

    network: Network
    columns: list[str]
    merge: ColumnFunction
    on_move: ColumnFunction = lambda value: value
    measure: ColumnFunction = lambda value: value

    def __call__(self, state: DataFrame) -> DataFrame:
        is_message = col("moved")
        updates = {
            name: when(is_message, self.on_move(col(name))).otherwise(col(name))
            for name in self.columns
        }
        return self._merged(
            self.network.step(state).withColumns(updates | {"unsent": is_message})
        )

    def settle(self, state: DataFrame) -> DataFrame:
        """Propagate until convergence. Each query's steps start from the active rows only."""
        staged = _save_state(chain_steps(state.withColumn("active", lit(True)), self))
        while staged.metrics["active"]:
            updates = chain_steps(
                staged.frame.filter("active"), self
            ).withColumnRenamed("active", "unsent")
            current = staged.frame.drop("active").selectExpr(
                "*", "false AS unsent", "false AS moved"
            )
            superseded = staged
            staged = _save_state(
                self._merged(
                    current.unionByName(updates.withColumn("moved", lit(True)))
                )
            )
            discard(superseded)
        return staged.frame.drop("active")

    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge to one row per vertex, ``active`` if messages change it and any is ``unsent``."""
        aggregates = [bool_or("unsent").alias("unsent")]
        changed = lit(False)
        for name in self.columns:
            measure = self.measure(col(name))
            before_column = f"{name}_before"
            aggregates.append(self.merge(col(name)).alias(name))
            aggregates.append(F.max(when(~col("moved"), measure)).alias(before_column))
            changed |= ~measure.eqNullSafe(col(before_column))
        merged = df.groupBy("vertex").agg(*aggregates)
        return merged.select(
            "vertex", *self.columns, (changed & col("unsent")).alias("active")
        )


def chain_steps(
    state: DataFrame, step_fn: StepFunction, steps: int = STEPS_PER_WRITE
) -> DataFrame:
    """Chain ``steps`` applications of ``step_fn`` into one query."""
    for _ in range(steps):
        state = step_fn(state)
    return state


def settle(state: DataFrame, step_fn: StepFunction) -> DataFrame:
    """Mark every row ``active``, then apply ``step_fn`` until no active rows remain."""
    state = state.withColumn("active", lit(True))
    superseded = None
    while True:
        staged = _save_state(chain_steps(state, step_fn))
        if superseded is not None:
            superseded.discard()
        if not staged.metrics["active"]:
            return staged.frame.drop("active")
        state, superseded = staged.frame, staged.folder


def shortest_paths(
    network: Network,
    sources: DataFrame,
    extend_expr: Column,
    merge: ColumnFunction = F.min,
) -> DataFrame:
    """Run a multi-source breadth-first search from ``(origin, vertex, trail)`` rows.

    Returns each origin with every reachable vertex and the minimum ``hops``, including the sources
    themselves. ``trail`` holds caller-defined path state: ``extend_expr`` computes it from
    ``trail``, ``previous`` and ``vertex`` when an edge is traversed, and ``merge`` aggregates the
    values from paths of equal length.
    """
    key_columns = ["origin", "vertex"]
    is_message = col("moved")
    current_path = when(~is_message, col("trail"))
    new_path = when(is_message, extend_expr)
    aggregates = [
        F.min(col("hops") + is_message.cast("bigint")).alias("hops"),
        coalesce(merge(current_path), merge(new_path)).alias("trail"),
        bool_and(is_message).alias("active"),
    ]

    def expand_frontier(state: DataFrame) -> DataFrame:
        return network.step(state).groupBy(*key_columns).agg(*aggregates)

    visited: list[StagedTable] = []
    frontier = sources.withColumns({"hops": lit(0).cast("bigint"), "active": lit(True)})
    while not visited or visited[-1].metrics["active"]:
        discovered = chain_steps(frontier, expand_frontier)
        if visited:
            discovered = discovered.join(
                read_staged_tables(visited), key_columns, "left_anti"
            )
        visited.append(_save_state(discovered))
        frontier = visited[-1].frame.filter("active")
    return read_staged_tables(visited).drop("active")


def to_initial_frontier(vertices: DataFrame, path_state: Column) -> DataFrame:
    """Build an initial search frontier in which each ``vertex`` is its own origin."""
    return vertices.select(
        col("vertex").alias("origin"), "vertex", path_state.alias("trail")
    )


def _save_state(state: DataFrame) -> StagedTable:
    return save(state, active=count_if("active"))
