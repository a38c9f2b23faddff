"""Classification of which side of a socket is the server, to improve on the lower-port heuristic.

Log lines are shuffled once, into buckets keyed by dependency. Lookups run on much smaller tables,
which are then joined back to the bucketed lines.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    log2,
    rint,
    signum,
    stack,
    struct,
    when,
)

from fleetweave.learning.training import TrainingResult, is_held_out
from fleetweave.operators.connections import assign_roles
from fleetweave.operators.partitions import estimate_partitions_for_rows
from fleetweave.operators.skew import SALT_COLUMN, HotKeys, salted_join
from fleetweave.session import default_settings
from fleetweave.storage.scratch import (
    StagedTable,
    discard,
    materialize,
    materialize_bucketed,
    save,
)

FEATURES = ["port_order", "fan_lead", "port_fan_lead", "port_spread_lead"]

_TREE_DEPTH = 5
_OWN = ["ip_1", "own_port"]
_PEER = ["ip_2", "peer_port"]
_SOCKET_KEY = ["host_id", *_OWN, *_PEER]
_CLIENT = ["client", "client_port"]
_SERVER = ["server", "port"]
# Hot dependency keys are salted by client port; "slice" holds the salt.
_BUCKET_KEY = ["client", *_SERVER, "slice"]
_SENDER_KEY = ["host_id", "side_1_serves"]
_SAMPLE_ONE_IN = 100
# Lets a join reuse bucketing on a subset of its join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def classify_sides(traffic: DataFrame, listening_sockets: DataFrame) -> TrainingResult:
    """Predict whether each line's sender is the server, using a decision tree.

    Labels come from known listening ports. The predictions have columns ``line_id``, ``held_out``
    and ``side_1_serves``. The model takes the output of :func:`build_side_features`. Falls back to
    the lower-port heuristic if there is no training data. Lines with identical features get the
    same prediction, so inference runs on aggregated feature groups.
    """
    lines = _bucket_reports(traffic.select("line_id", *_SOCKET_KEY))
    channels = _aggregate_channels(lines)
    examples = _with_features(
        lines,
        _with_listeners(channels.frame, listening_sockets),
        "line_id",
        array_contains("listening", col("own_port")).cast("double").alias("label"),
        (col("listening").isNotNull() & is_held_out()).alias("held_out"),
    )
    held_out = col("held_out")
    label = col("label")
    groups = materialize(
        examples.groupBy(*FEATURES, label, held_out).agg(expr("count(*) lines"))
    )
    baseline = (col("port_order") < 0).cast("double")
    model = _fit_decision_tree(groups.filter(~held_out & label.isNotNull()))
    predictions = (
        model.transform(groups) if model else groups.withColumn("prediction", baseline)
    )

    def count_lines(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("lines"))), lit(0))

    evaluation = save(
        predictions.select(*FEATURES, "lines", "held_out", "prediction", "label"),
        held_out_lines=count_lines(held_out),
        model_errors=count_lines(held_out & (col("prediction") != label)),
        rule_errors=count_lines(held_out & (baseline != label)),
    )
    is_server = col("prediction").cast("boolean").alias("side_1_serves")
    prediction_lookup = materialize(
        evaluation.frame.select(*FEATURES, is_server).distinct()
    )
    counts = groups.withColumnRenamed("lines", "count")
    line_predictions = salted_join(examples, prediction_lookup, FEATURES, counts=counts)
    metrics = {**evaluation.metrics, "rows": channels.metrics["sockets"] or 0}
    return TrainingResult(
        line_predictions.select("line_id", "held_out", "side_1_serves"), metrics, model
    )


def build_side_features(traffic: DataFrame) -> DataFrame:
    """Return each host's sockets with a ``lines`` count and :data:`FEATURES` comparing both sides.

    A server endpoint typically has many remote endpoints (its degree, or ``fan``). Its port number
    also has a high average degree and appears on many addresses. Only ratios between the two sides
    are used, so the model generalises to other ports, hosts and fleet sizes.
    """
    sockets = _bucket_reports(
        traffic.groupBy(*_SOCKET_KEY).agg(count("*").alias("lines"))
    )
    return _with_features(
        sockets, _aggregate_channels(sockets).frame, *_SOCKET_KEY, "lines"
    )


def _bucket_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate and bucket ``reports`` so that all reports of a socket are co-located.

    The lower endpoint is treated as the server, so both ends produce the same canonical key.
    """
    is_lower = expr("own_port < peer_port OR own_port = peer_port AND ip_1 < ip_2")
    canonical = save(assign_roles(reports, is_lower).drop(*_OWN, *_PEER))
    sample = canonical.frame.sample(1 / _SAMPLE_ONE_IN, seed=0)
    hot_keys = HotKeys.by_count(
        sample.withColumn("count", lit(_SAMPLE_ONE_IN)), ["client", *_SERVER]
    )
    salted = hot_keys.deal(canonical.frame, by=["client_port"]).withColumnRenamed(
        SALT_COLUMN, "slice"
    )
    num_buckets = estimate_partitions_for_rows(reports.sparkSession, canonical.rows)
    bucketed = materialize_bucketed(salted, _BUCKET_KEY, num_buckets, distinct=True)
    discard(canonical)
    column_mapping = zip([*_OWN, *_PEER], [*_SERVER, *_CLIENT], [*_CLIENT, *_SERVER])
    restored_cols = {
        name: expr(f"if(side_1_serves, {a}, {b})") for name, a, b in column_mapping
    }
    return bucketed.withColumns(restored_cols)


def _aggregate_channels(reports: DataFrame) -> StagedTable:
    """Aggregate to one row per dependency and sender, with the sender's local port range."""
    channels = reports.groupBy(*_BUCKET_KEY, *_SENDER_KEY).agg(
        F.min("own_port").alias("lowest"),
        F.max("own_port").alias("highest"),
        count_distinct("client_port").alias("sockets"),
    )
    return save(channels, sockets=F.sum("sockets"))


def _with_listeners(channels: DataFrame, listening_sockets: DataFrame) -> DataFrame:
    """Add the sender's ``listening`` ports within each channel's port range, or null if unknown."""
    host_ports = materialize(
        listening_sockets.groupBy("host_id").agg(collect_set("port").alias("listening"))
    )
    in_range = F.filter(
        "listening", lambda port: port.between(col("lowest"), col("highest"))
    )
    joined = salted_join(channels, host_ports, ["host_id"], "left")
    return materialize(
        joined.select(*_BUCKET_KEY, *_SENDER_KEY, in_range.alias("listening"))
    )


def _with_features(
    reports: DataFrame, channels: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join each report to its channel and return ``columns`` plus the computed :data:`FEATURES`."""
    sockets = reports.select(*_BUCKET_KEY, "client_port").distinct()
    endpoints = stack(lit(2), *_CLIENT, *_SERVER).alias("ip", "port")
    degrees = materialize(sockets.select(endpoints).groupBy("ip", "port").count())
    port_stats = materialize(degrees.groupBy("port").agg(avg("count"), count("*")))
    shared_endpoints = materialize(degrees.filter(col("count") > 1))
    counts = shared_endpoints.toDF(*_CLIENT, "count")
    by_client = salted_join(
        sockets, shared_endpoints.toDF(*_CLIENT, "client_fan"), _CLIENT, counts=counts
    )
    by_server = salted_join(
        channels, shared_endpoints.toDF(*_SERVER, "server_fan"), _SERVER, "left"
    )
    # Wrap the join key in a struct so that rows with a null host_id still match.
    sender_key = struct(*_SENDER_KEY)
    by_server = (
        materialize(by_server).withColumn("sender", sender_key).drop(*_SENDER_KEY)
    )
    reports = (
        reports.withColumn("sender", sender_key)
        .join(materialize(by_client).hint("shuffle_hash"), sockets.columns, "left")
        .join(by_server.hint("shuffle_hash"), [*_BUCKET_KEY, "sender"])
    )
    for side, port_col in (_CLIENT, _SERVER):
        # Safe to broadcast: ports have at most five digits, which bounds the table size.
        by_port = broadcast(
            port_stats.toDF(f"{side}_number", f"{side}_port_fan", f"{side}_port_spread")
        )
        reports = reports.join(by_port, col(port_col) == col(f"{side}_number"))

    def log_ratio(metric: str) -> Column:
        server, client = (
            coalesce(f"{side}_{metric}", lit(1)) for side in ("server", "client")
        )
        ratio = when(col("side_1_serves"), server / client).otherwise(client / server)
        return rint(2 * log2(ratio)).alias(f"{metric}_lead")

    port_order = signum(col("own_port") - col("peer_port")).alias("port_order")
    log_ratios = map(log_ratio, ("fan", "port_fan", "port_spread"))
    with default_settings(reports.sparkSession, _COPARTITIONED_JOIN_CONF):
        return materialize(reports.select(*columns, port_order, *log_ratios))


def _fit_decision_tree(train_df: DataFrame) -> PipelineModel | None:
    """Fit a decision tree. Coarse features reduce all lines to a few thousand weighted examples."""
    examples = save(
        train_df.groupBy(*FEATURES, "label").agg(F.sum("lines").alias("count"))
    )
    if not examples.rows:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(
        maxDepth=_TREE_DEPTH, maxBins=256, weightCol="count", seed=0
    )
    return Pipeline(stages=[assembler, tree]).fit(examples.frame)
