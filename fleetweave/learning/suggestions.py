"""Link prediction for dependencies missing from the snapshots, based on similar clients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    min_by,
    row_number,
    sequence,
)

from fleetweave.functions.hashing import uniform_hash
from fleetweave.functions.network import local_network
from fleetweave.learning.training import TrainingResult
from fleetweave.operators.numbering import with_row_number
from fleetweave.storage.scratch import materialize, save

NUM_SUGGESTIONS = 5
HELD_OUT_RUNS = 5
NUM_MINHASHES = 8
MIN_CONFIDENCE = 0.05

_PAIR_KEY = ["client", "server"]


def predict_dependencies(
    traffic: DataFrame,
    held_out_runs: int = HELD_OUT_RUNS,
    top_k: int = NUM_SUGGESTIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> TrainingResult:
    """Recommend servers for each client, holding out the latest runs for evaluation.

    The predictions have columns ``client``, ``place`` and ``server``. The metrics compare the
    model's hit count with a popularity baseline that recommends the most used servers to every
    client. Association rules with confidence below ``min_confidence`` are ignored.
    """
    observations = materialize(traffic.select(*_PAIR_KEY, "run_time").distinct())
    latest_runs = observations.select("run_time").distinct().orderBy(desc("run_time"))
    cutoff_time = latest_runs.limit(held_out_runs).agg(F.min("run_time")).scalar()
    is_known = coalesce(col("first_run") < cutoff_time, lit(True))
    pairs = observations.groupBy(*_PAIR_KEY).agg(F.min("run_time").alias("first_run"))
    pairs = materialize(pairs.select(*_PAIR_KEY, is_known.alias("is_known")))

    known_pairs = pairs.filter("is_known").select(*_PAIR_KEY)
    candidates = materialize(score_candidates(known_pairs, top_k, min_confidence))
    model_recs = _select_top_candidates(candidates, "score", top_k).withColumn(
        "by_model", lit(True)
    )
    baseline_recs = _select_top_candidates(candidates, "popularity", top_k).withColumn(
        "by_model", lit(False)
    )
    by_model = col("by_model")
    is_hit = col("is_known").isNotNull()
    evaluation = save(
        model_recs.union(baseline_recs).join(
            pairs.filter("NOT is_known"), _PAIR_KEY, "left"
        ),
        model_hits=count_if(is_hit & by_model),
        baseline_hits=count_if(is_hit & ~by_model),
    )
    metrics = {
        name: evaluation.metrics[name] for name in ("model_hits", "baseline_hits")
    }
    return TrainingResult(
        evaluation.frame.filter(by_model).select("client", "place", "server"), metrics
    )


def score_candidates(
    known_pairs: DataFrame,
    top_k: int = NUM_SUGGESTIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Score the servers a client does not yet use that could rank in its ``top_k``.

    ``score`` is the server's ``popularity`` (the fraction of all clients that use it) plus the
    confidence of each rule that recommends it to the client. Servers without a rule rank by
    popularity alone, so only enough of the most popular are considered to fill the ``top_k``.
    """
    clients = materialize(known_pairs.groupBy("client").count())
    popularity = col("count") / clients.agg(count("*")).scalar()
    servers = (
        known_pairs.groupBy("server")
        .count()
        .select("server", popularity.alias("popularity"))
    )
    servers = with_row_number(servers, [desc("popularity"), "server"], "rank")
    popular_candidates = (
        clients.withColumn("rank", explode(sequence(lit(0), col("count") + top_k)))
        .join(servers, "rank")
        .select(*_PAIR_KEY, lit(0.0).alias("confidence"))
    )
    members = materialize(_assign_cohorts(known_pairs, servers))
    return (
        popular_candidates.unionByName(
            _recommend_from_cohorts(known_pairs, members, min_confidence)
        )
        .filter(col("client") != col("server"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(col("confidence").cast("decimal(8, 7)")).alias("confidence"))
        .join(known_pairs, _PAIR_KEY, "left_anti")
        .join(servers, "server")
        .select(
            *_PAIR_KEY,
            "popularity",
            (col("confidence") + col("popularity")).alias("score")
        )
    )


def _assign_cohorts(known_pairs: DataFrame, servers: DataFrame) -> DataFrame:
    """Assign each client to cohorts by its /24 subnet and the weighted MinHashes of its server set.

    The more servers two clients have in common, the more likely they are to share a MinHash. Rare
    servers get the highest weight, because widely used servers say little about a client.
    """
    min_hashes = [
        min_by("server", -log1p(-uniform_hash("server", lit(seed))) * col("popularity"))
        for seed in range(NUM_MINHASHES)
    ]
    subnet_cohort = concat(lit("network "), local_network(col("client")))
    return (
        known_pairs.join(servers, "server")
        .groupBy("client")
        .agg(array_distinct(array(subnet_cohort, *min_hashes)).alias("cohorts"))
        .select("client", explode("cohorts").alias("cohort"))
    )


def _recommend_from_cohorts(
    known_pairs: DataFrame, members: DataFrame, min_confidence: float
) -> DataFrame:
    """Recommend servers to each client using cohort-to-server association rules.

    The confidence threshold keeps the number of recommendations proportional to the number of
    known pairs, regardless of cohort size.
    """
    cohort_sizes = materialize(members.groupBy("cohort").agg(count("*").alias("size")))
    rules = (
        members.join(known_pairs, "client")
        .groupBy("cohort", "server")
        .count()
        .join(cohort_sizes, "cohort")
        .select(
            "cohort", "server", (col("count") / (col("size") + 1)).alias("confidence")
        )
        .filter(col("confidence") >= min_confidence)
    )
    return members.join(materialize(rules), "cohort").drop("cohort")


def _select_top_candidates(
    candidates: DataFrame, score_col: str, top_k: int
) -> DataFrame:
    rank_window = Window.partitionBy("client").orderBy(desc(score_col), "server")
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_k).select(
        *_PAIR_KEY, col("place").cast("bigint")
    )
