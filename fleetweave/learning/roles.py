"""Host role classification from socket records, used to fill in and validate the inventory."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lit,
    when,
)

from fleetweave.functions.text import normalize_process_name
from fleetweave.learning.training import (
    TrainingResult,
    reached_max_iterations,
    is_held_out,
)
from fleetweave.operators.connections import PortOrder
from fleetweave.storage.scratch import materialize, save

# A feature is emitted once for each threshold that its share of the host's records meets.
SHARE_THRESHOLDS = (0.02, 0.1, 0.3, 0.6)
MAX_ITERATIONS = 100

_NUM_HASHED_FEATURES = 1 << 13
_REGULARISATION = 0.01


def classify_roles(
    records: DataFrame,
    inventory: DataFrame,
    thresholds: Sequence[float] = SHARE_THRESHOLDS,
    max_iterations: int = MAX_ITERATIONS,
) -> TrainingResult:
    """Predict the role of each inventory host with records, using multinomial logistic regression.

    The predictions have columns ``host_id``, ``held_out`` and ``predicted_role``. The model maps
    the output of :func:`build_host_features` to ``predicted_role``, and is ``None`` if there is no
    labelled training data. The ``ended_at_cap`` metric is true if training hit ``max_iterations``.
    """
    roles = inventory.select("host_id", "host_role", is_held_out().alias("held_out"))
    hosts = materialize(build_host_features(records, thresholds).join(roles, "host_id"))
    held_out = col("held_out")
    role = col("host_role")
    model, hit_max_iter = _fit_logistic_regression(
        hosts.filter(~held_out & role.isNotNull()), max_iterations
    )
    if model is None:
        predictions = hosts.withColumn("predicted_role", lit(None).cast("string"))
    else:
        predictions = model.transform(hosts)
    is_correct = when(held_out, role == col("predicted_role"))
    evaluation = save(
        predictions.select("host_id", "held_out", "predicted_role", "host_role"),
        held_out_hosts=count_if(held_out & role.isNotNull()),
        accuracy=avg(is_correct.cast("double")),
    )
    metrics = {**evaluation.metrics, "ended_at_cap": hit_max_iter}
    return TrainingResult(evaluation.frame.drop("host_role"), metrics, model)


def build_host_features(
    records: DataFrame, thresholds: Sequence[float] = SHARE_THRESHOLDS
) -> DataFrame:
    """Build each host's feature tokens (``traits``) from its connection sides, programs and ports.

    Thresholding on the share of a host's records makes high- and low-traffic hosts comparable. It
    also bounds the features per host, since anything below the lowest of ``thresholds`` is dropped.
    """
    is_server = PortOrder.NUMERIC.side_1_serves()
    counts = materialize(
        records.filter(col("host_id").isNotNull())
        .groupBy(
            "host_id",
            when(is_server, "serves").otherwise("uses").alias("side"),
            when(is_server, col("port_1")).otherwise(col("port_2")).alias("port"),
            "process",
        )
        .count()
    )
    totals = materialize(counts.groupBy("host_id").agg(F.sum("count").alias("total")))
    program = normalize_process_name(col("process"))
    feature_tokens = array(
        col("side"),
        concat_ws(" ", lit("runs"), program),
        concat_ws(" ", "side", lit("with"), program),
        concat_ws(" ", "side", lit("on"), "port"),
    )
    return (
        counts.select("host_id", "count", explode(feature_tokens).alias("trait"))
        .groupBy("host_id", "trait")
        .agg(F.sum("count").alias("count"))
        .join(totals, "host_id")
        .withColumn("step", explode(lit(list(thresholds))))
        .filter(col("count") >= col("step") * col("total"))
        .groupBy("host_id")
        .agg(collect_list(concat_ws(" ", "trait", "step")).alias("traits"))
    )


def _fit_logistic_regression(
    train_df: DataFrame, max_iterations: int
) -> tuple[PipelineModel | None, bool]:
    if train_df.isEmpty():
        return None, False
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    indexer = StringIndexer(inputCol="host_role", outputCol="label").fit(train_df)
    # With fewer than three classes, the fitted model's summary references the session and cannot be
    # serialised to executors. Padding is safe because a class with no examples is never predicted.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(indexer.labels), 3)}}
    examples = indexer.transform(hashing_tf.transform(train_df)).withMetadata(
        "label", metadata
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=max_iterations,
    ).fit(examples)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_role", labels=indexer.labels
    )
    hit_max_iter = reached_max_iterations(
        "The role model", lr_model.summary.totalIterations, max_iterations
    )
    return PipelineModel([hashing_tf, lr_model, decoder]), hit_max_iter
