"""Payment fraud scoring with a logistic regression trained on analyst labels.

Fraud occurs in bursts of unverified payments from one sender to a few accounts that forward the
funds. The features count such payments in trailing windows before each payment, so they are
consistent between batch and streaming and never leak future data. The placeholder amount is unused.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count_if,
    format_string,
    isnotnull,
    lit,
    log1p,
    lower,
    pmod,
    split,
    unix_micros,
    when,
)

from vouchgraph.functions.times import DAY, HOUR, MINUTE, floor_div, timestamp_lit
from vouchgraph.models.training import area_under_roc, repartition_deterministically
from vouchgraph.operators.ordering import count_events
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.scratch import materialize, get_observed_metric, count_rows

LOOKBACK = 3 * HOUR
SPANS = {"burst": 6 * MINUTE, "lately": LOOKBACK}
# The user column and payment direction for each count of unverified payments.
COUNT_SPECS = {
    "sender_sent": ("from_id", "sent"),
    "sender_received": ("from_id", "received"),
    "receiver_received": ("to_id", "received"),
}
COUNT_FEATURES = [f"{spec_name}_{span}" for spec_name in COUNT_SPECS for span in SPANS]
FEATURE_SOURCES = ["payment_id", "ts", "from_id", "to_id", "verified", "message"]

_N_HASH_FEATURES = 2**11


def payment_features(
    payments: DataFrame, history: DataFrame, user_keys: KeySet | None = None
) -> DataFrame:
    """Add :data:`COUNT_FEATURES`, counts of unverified payments in ``history`` before each payment.

    Payments with the same timestamp are excluded, since a stream may deliver them in a later batch.
    Both inputs have a unique ``id``, ``at`` in microseconds, ``from_id``, ``to_id``, ``verified``.
    For a small batch, pass its users as ``user_keys`` to avoid sorting other users' history.
    """
    stack_args = ", ".join(
        f"'{name}', {user_col}, '{side}'"
        for name, (user_col, side) in COUNT_SPECS.items()
    )
    probes = payments.selectExpr(
        "id",
        "at",
        f"stack({len(COUNT_SPECS)}, {stack_args}) AS (counted, user_id, side)",
    )
    events = history.filter(~col("verified")).selectExpr(
        "id", "at", "stack(2, from_id, 'sent', to_id, 'received') AS (user_id, side)"
    )
    if user_keys:
        events = materialize(user_keys.pick(events))
    window_bounds = {name: (-duration, 0) for name, duration in SPANS.items()}
    pivot_exprs = [
        F.max(when(col("counted") == spec_name, col(span))).alias(f"{spec_name}_{span}")
        for spec_name in COUNT_SPECS
        for span in SPANS
    ]
    counts = count_events(probes, events, ["user_id", "side"], **window_bounds)
    return payments.join(counts.groupBy("id").agg(*pivot_exprs), "id")


def ledger_features(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add :func:`payment_features` to timestamped ledger rows, using the full ledger as history."""
    event_cols = {"id": col("payment_id"), "at": unix_micros("ts")}
    history = ledger.filter(isnotnull("ts")).withColumns(event_cols)
    return payment_features(payments.withColumns(event_cols), history)


def train(
    ledger: DataFrame, labels: DataFrame, path: str, cutoff: int | None = None
) -> None:
    """Train on the non-null labels and save the model to ``path``, which must not exist yet.

    If ``cutoff`` is set, only payments and labels from before it are used. Unless both classes are
    present, the model predicts a constant score.
    """
    payments = ledger.filter(isnotnull("ts"))
    valid_labels = labels.filter(isnotnull("is_fraud"))
    if cutoff is not None:
        payments = payments.filter(col("ts") < timestamp_lit(cutoff))
        valid_labels = valid_labels.filter(col("reviewed_at") < timestamp_lit(cutoff))
    labelled = materialize(
        payments.join(valid_labels, "payment_id").select(*FEATURE_SOURCES, "is_fraud"),
        n_fraud=count_if("is_fraud"),
    )

    n_fraud = get_observed_metric(labelled, "n_fraud")
    n_labelled = count_rows(labelled)
    if n_fraud in (0, n_labelled):
        prior = (n_fraud + 1) / (n_labelled + 2)
        constant_scorer = SQLTransformer(
            statement=f"SELECT *, double({prior}) AS score FROM __THIS__"
        )
        PipelineModel([constant_scorer]).save(path)
        return

    inputs = _build_model_inputs(ledger_features(labelled, payments))
    examples = materialize(inputs.withColumn("label", col("is_fraud").cast("double")))
    numeric_cols = [name for name in examples.columns if name.startswith("_x_")]
    stages = [
        HashingTF(
            inputCol="_terms",
            outputCol="_hashed",
            numFeatures=_N_HASH_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "_hashed"], outputCol="features"),
        LogisticRegression(
            regParam=2 / n_labelled, standardization=False, maxIter=60, tol=1e-5
        ),
    ]
    Pipeline(stages=stages).fit(repartition_deterministically(examples, "id")).save(
        path
    )


class FraudModel:
    """Loads the model saved at ``path`` and scores the output of :func:`payment_features`."""

    def __init__(self, path: str):
        self._pipeline = PipelineModel.load(path)

    def score(self, features: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, where higher values mean fraud is more likely."""
        scored = self._pipeline.transform(_build_model_inputs(features))
        if "probability" in scored.columns:
            scored = scored.withColumn("score", vector_to_array("probability")[1])
        return scored.select(*features.columns, "score")


def _build_model_inputs(features: DataFrame) -> DataFrame:
    """Add log-scaled numeric features and the terms to hash: message words and hour of day."""
    unverified = (~col("verified")).cast("double")
    numeric_cols = {"_x_unverified": unverified}
    for name in COUNT_FEATURES:
        numeric_cols[f"_x_{name}"] = log1p(name)
        numeric_cols[f"_x_{name}_if_unverified"] = log1p(name) * unverified
    words = split(lower(coalesce("message", lit(""))), r"\s+")
    hour = format_string("hour %d", floor_div(pmod("at", lit(DAY)), HOUR))
    return features.withColumns(numeric_cols | {"_terms": array_append(words, hour)})


def evaluate_scores(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``score`` and of a baseline that flags every unverified payment."""
    labelled = scored.join(labels.filter(isnotnull("is_fraud")), "payment_id")
    scorers = {"model": col("score"), "unverified_rule": ~col("verified")}
    return area_under_roc(labelled.withColumns(scorers), "is_fraud", *scorers)
