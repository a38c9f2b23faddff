"""Traffic statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from fleetweave.functions.times import utc_date
from fleetweave.operators.connections import count_pool_sockets
from fleetweave.storage.scratch import save

ALL_PERIODS = "all"
HEAVY_HITTER_ONE_IN = 1000

# 2^13 registers give a standard error of 1.2%.
_REGISTER_BITS = 13
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_RANK_ACCURACY = 10_000


def build_daily_port_sketches(traffic: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``clients`` and ``pairs`` for each port and UTC ``day``.

    Sketches are at most a few kilobytes and can be merged across days without rereading the log.
    """
    # Addresses never contain whitespace, so a space is a safe delimiter.
    pair_key = concat_ws(" ", "client", "server")
    return traffic.groupBy("port", utc_date("run_time").alias("day")).agg(
        hll_sketch_agg("client", _REGISTER_BITS).alias("clients"),
        hll_sketch_agg(pair_key, _REGISTER_BITS).alias("pairs"),
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients and pairs per port and ``period`` (each day, plus ``all``)."""
    sketch_cols = ("clients", "pairs")
    daily_df = sketches.select(
        "port", col("day").cast("string").alias("period"), *sketch_cols
    )
    overall_df = sketches.groupBy("port", lit(ALL_PERIODS).alias("period")).agg(
        *[hll_union_agg(col_name).alias(col_name) for col_name in sketch_cols]
    )
    return daily_df.unionByName(overall_df).withColumns(
        {col_name: hll_sketch_estimate(col_name) for col_name in sketch_cols}
    )


def find_heavy_hitter_services(
    traffic: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return services with at least ``1 / one_in`` of all connections, and the overall ``total``.

    Map-side aggregation reduces each task to one count per service before the shuffle. This is
    cheap compared to scanning the log, so no frequency sketch is used and the counts are exact.
    """
    counts = traffic.groupBy("server", "port").agg(count("*").alias("connections"))
    services = save(counts, total=F.sum("connections"))
    total = lit(services.metrics["total"]).cast("bigint")
    return services.frame.filter(col("connections") * one_in >= total).withColumn(
        "total", total
    )


def estimate_pool_size_quantiles(traffic: DataFrame) -> DataFrame:
    """Estimate each port's quantiles of pool size (sockets per client, server and run).

    Each quantile is an observed size, with a relative rank error of at most 0.01%.
    """
    quantiles = percentile_approx("sockets", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        count_pool_sockets(traffic)
        .groupBy("port")
        .agg(
            count("*").alias("pools"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
            F.max("sockets").alias("max_size"),
        )
    )
