"""Event-time jobs for a stream that arrives in run order.

A line is processed only if it was collected within :data:`MAX_AGE` before its run. This prevents a
sender clock that is years ahead from advancing the watermark, and guarantees that no accepted line
is behind the watermark: state is evicted after a few days, yet the results are exact.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from fleetweave.functions.times import floor_timestamp, to_micros, micros_between
from fleetweave.operators.connections import parse_log_traffic
from fleetweave.operators.records import parse_valid_records
from fleetweave.streaming.job import StreamJob, UpsertJob
from fleetweave.streaming.tables import RollingWindowTable, UpsertTable, appended

MAX_AGE = timedelta(hours=72)
SESSION_GAP = timedelta(hours=36)
PAIRING_WINDOW = timedelta(hours=1)
SILENT_AFTER = timedelta(hours=48)

_HOUR = timedelta(hours=1)
# One extra hour covers timestamps floored to the hour; the other keeps them above the watermark.
_WATERMARK_DELAY = MAX_AGE + 2 * _HOUR
_WATERMARK = f"{_WATERMARK_DELAY // _HOUR} hours"
_DEPENDENCY_KEY = ["client", "server", "port"]
_SOCKET_KEY = [*_DEPENDENCY_KEY, "client_port"]
_REPORT_COLUMNS = ["line_id", "process", "collected_at"]
_NUM_SALTS = 16


def filter_on_time_lines(lines: DataFrame) -> DataFrame:
    """Keep lines collected no later than their run and at most :data:`MAX_AGE` before it."""
    return lines.filter(
        micros_between("collected_at", "run_time").between(0, to_micros(MAX_AGE))
    )


class ServerLoad(StreamJob):
    """Counts each server's distinct lines and distinct clients per UTC hour.

    Each batch counts the lines and clients not yet seen in their hour, and the table sums these
    increments. Rows are also partitioned by client, so a busy server does not cause skew.
    """

    schema = "hour_start timestamp, server string, connections bigint, clients bigint"
    key = ("hour_start", "server")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = UpsertTable(
            spark, f"{self.path}/counts", self.schema, self._totals
        )
        self._recent = RollingWindowTable(
            spark, f"{self.path}/recent", "hour_start", _WATERMARK_DELAY
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        hour_start = floor_timestamp("collected_at", _HOUR).alias("hour_start")
        traffic = parse_log_traffic(filter_on_time_lines(lines)).select(
            hour_start, "server", "client", "line_id"
        )
        return traffic.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _write_batch(self, traffic: DataFrame, batch_id: int) -> None:
        client_key = [*self.key, "client"]
        per_client = self._recent.add(traffic, batch_id, client_key).groupBy(
            *client_key
        )
        increments = per_client.agg(
            count_if("is_new").alias("connections"),
            bool_and("is_new").cast("bigint").alias("clients"),
        )
        self.table.upsert(self._totals(increments.filter("connections > 0")), batch_id)

    def _totals(self, increments: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("connections", "clients")]
        return increments.groupBy(*self.key).agg(*sums)


class SilentHosts(UpsertJob):
    """Tracks each host's latest listing time and listing count, and flags inactive hosts.

    Inactivity is measured against the latest listing from any host, so replays are deterministic.
    """

    schema = "host_id bigint, last_seen timestamp, listings bigint"
    key = ("host_id",)

    def updates(self, lines: DataFrame) -> DataFrame:
        listing_key = ["host_id", "collected_at"]
        return (
            parse_valid_records(filter_on_time_lines(lines))
            .filter(col("host_id").isNotNull())
            .select(*listing_key, _salt_expr())
            .withWatermark("collected_at", _WATERMARK)
            .dropDuplicates()
            .dropDuplicates(listing_key)
            .groupBy("host_id")
            .agg(F.max("collected_at").alias("last_seen"), count("*").alias("listings"))
        )

    def result(self) -> DataFrame:
        hosts = super().result()
        inactive_micros = micros_between(
            "last_seen", hosts.agg(F.max("last_seen")).scalar()
        )
        return hosts.withColumn("silent", inactive_micros > to_micros(SILENT_AFTER))


class DependencySessions(StreamJob):
    """Sessionizes each dependency's traffic. A gap longer than :data:`SESSION_GAP` ends a session.

    Spark's session windows cannot emit a session that is still open. Instead, each batch upserts
    its own periods, and the table merges those that belong to the same session.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = (
            "client string, server string, port int, "
            "first_seen timestamp, last_seen timestamp, connections bigint"
        )
        self.table = UpsertTable(spark, f"{self.path}/table", schema, merge_periods)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        events = parse_log_traffic(filter_on_time_lines(lines)).select(
            "line_id", "collected_at", *_DEPENDENCY_KEY
        )
        return _deduplicate_lines(events).writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _write_batch(self, events: DataFrame, batch_id: int) -> None:
        # Events in the same time bucket of width SESSION_GAP always belong to the same session.
        periods = events.groupBy(
            *_DEPENDENCY_KEY, floor_timestamp("collected_at", SESSION_GAP)
        ).agg(
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            count("*").alias("connections"),
        )
        self.table.upsert(merge_periods(periods), batch_id)


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each dependency's periods that overlap or are at most :data:`SESSION_GAP` apart."""
    window = Window.partitionBy(*_DEPENDENCY_KEY).orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "opens",
            micros_between(max_previous_end, "first_seen") > to_micros(SESSION_GAP),
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*_DEPENDENCY_KEY, "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("connections").alias("connections"),
        )
        .drop("session")
    )


class SocketPairs(StreamJob):
    """Matches the client's and the server's reports of a socket within :data:`PAIRING_WINDOW`."""

    schema = (
        "client_line_id bigint, server_line_id bigint, client string, server string, port int, "
        "client_process string, server_process string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = UpsertTable(
            spark, f"{self.path}/pairs", self.schema, appended, compact_after=None
        )
        self._recent = RollingWindowTable(
            spark, f"{self.path}/recent", "collected_at", _WATERMARK_DELAY
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        reports = parse_log_traffic(filter_on_time_lines(lines)).select(
            *_SOCKET_KEY, *_REPORT_COLUMNS, "side_1_serves"
        )
        return reports.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _write_batch(self, batch_reports: DataFrame, batch_id: int) -> None:
        """Write each pair in the first batch in which both of its reports are available."""
        reports = self._recent.add(batch_reports, batch_id, _SOCKET_KEY, PAIRING_WINDOW)

        def select_reports(role: str) -> DataFrame:
            role_reports = reports.filter(col("side_1_serves") == lit(role == "server"))
            prefixed_columns = [
                col(column).alias(f"{role}_{column}")
                for column in (*_REPORT_COLUMNS, "is_new")
            ]
            return role_reports.select(*_SOCKET_KEY, *prefixed_columns)

        gap_micros = F.abs(micros_between("client_collected_at", "server_collected_at"))
        matches = (
            select_reports("client")
            .join(select_reports("server").hint("merge"), _SOCKET_KEY)
            .filter(gap_micros <= to_micros(PAIRING_WINDOW))
            .filter("client_is_new OR server_is_new")
            .select(
                "client_line_id",
                "server_line_id",
                *_DEPENDENCY_KEY,
                "client_process",
                "server_process",
            )
        )
        self.table.upsert(matches, batch_id)


def _salt_expr() -> Column:
    """Build a salt to spread hot keys over tasks; streaming deduplication has no map-side step."""
    return pmod(xxhash64("line_id"), lit(_NUM_SALTS)).alias("salt")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines. The key includes event time so the watermark can evict old state."""
    watermarked = lines.withWatermark("collected_at", _WATERMARK)
    return watermarked.dropDuplicates(["line_id", "collected_at"])
