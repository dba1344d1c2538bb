"""Toxicity scoring with a convolutional classifier (see ``convnet``) and per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from barloom.llm.convnet import ConvNet
from barloom.llm.documents import (
    BYTES_PER_CALL,
    BroadcastModel,
    left_join_as_struct,
    derive_columns,
    null_safe_key,
)
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import staged

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
# Regularization penalty, in misclassified rows, for each step away from the default threshold.
_PENALTY_PER_STEP = 0.12
# Activations use far more memory than the input text, so scoring uses smaller batches than other operators.
_SCORING_BYTES_PER_CALL = BYTES_PER_CALL // 2


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 9000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> ConvNet:
    """Train a classifier on the texts labelled in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training runs on the driver, on a deterministic sample of at most ``max_examples`` complete texts
    and ``max_bytes``. Toxic examples take up to a third of ``max_examples``, and scores are corrected for
    this sampling bias. Labels containing nulls are ignored, an id is toxic if any of its labels is, and
    identical texts are deduplicated.
    """
    doc_labels = _known(labels)
    n_total, n_toxic = doc_labels.agg(count("*"), count_if("toxic")).first()
    toxic_quota = min(n_toxic, max_examples // 3)
    shuffled = doc_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
    non_toxic = shuffled.where("NOT toxic").limit(max_examples - toxic_quota)
    sampled_labels = shuffled.where("toxic").limit(toxic_quota).union(non_toxic)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    by_text_hash = texts.groupBy(xxhash64("text", lit(seed)).alias("lot"))
    examples = staged(
        by_text_hash.agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    )

    sizes = examples.select("lot", octet_length("text").alias("size")).where(
        col("size") <= max_bytes
    )
    sizes = (
        sizes.orderBy("lot")
        .limit(max_examples)
        .withColumn("total", F.sum("size").over(Window.orderBy("lot")))
    )
    sample = (
        examples.join(broadcast(sizes.where(col("total") <= max_bytes)), "lot")
        .toArrow()
        .sort_by("lot")
    )
    return ConvNet(
        sample["text"],
        np.array(sample["toxic"], bool),
        base_rate=(n_toxic + 0.1) / (n_total + 1),
        seed=seed,
    )


def score(
    docs: DataFrame, model: ConvNet, keep_text: bool = True, unseen: bool = False
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed from the full ``text`` and no other column.

    ``unseen`` also adds ``unseen_score`` for calibration, which differs only for texts in the training set.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = broadcast_model.value.score(texts)
        return (
            [scores, broadcast_model.value.as_if_unseen(texts, scores)]
            if unseen
            else [scores]
        )

    schema = "score double, unseen_score double" if unseen else "score double"
    return derive_columns(
        docs,
        "text",
        score_batch,
        schema,
        keep=keep_text,
        per_call=_SCORING_BYTES_PER_CALL,
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, score_col: str = "score"
) -> DataFrame:
    """Return the ``threshold`` on ``score_col`` for each ``lang`` that minimizes errors over all its labelled rows.

    Distance from 0.5 is penalized, so a threshold moves only as far as the language's labels justify, however
    few there are. Among thresholds within sampling noise of the best, the one closest to 0.5 is chosen. A null
    language is treated as its own group.
    """
    scores = scored.select("doc_id", "lang", col(score_col).alias("score"))
    labelled = lookup_join(scores, staged(_known(labels)), ["doc_id"], salt_by="score")
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    counts = (
        labelled.where("toxic IS NOT NULL").groupBy("lang", "toxic", score_bin).count()
    )
    grid = counts.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    ).groupBy("lang", "cut")
    distance = F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    errors = expr("sum(if((step >= cut) = toxic, 0, count))")
    costs = grid.agg((errors + _PENALTY_PER_STEP * distance).alias("cost"))
    min_cost = F.min("cost").over(Window.partitionBy("lang"))
    near_best = costs.withColumn("least", min_cost).where("cost <= least + sqrt(least)")
    return staged(
        near_best.groupBy("lang").agg(
            (min_by("cut", struct(distance, "cut")) / _THRESHOLD_STEPS).alias(
                "threshold"
            )
        )
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's language ``threshold`` (0.5 by default) and a ``rejected`` flag for scores at or above it."""
    by_language = thresholds.select(
        null_safe_key("lang").alias("language"), "threshold"
    )
    joined, match = left_join_as_struct(
        scored, by_language, {"language": null_safe_key("lang")}, narrow=True
    )
    threshold = coalesce(match["threshold"], lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    ).drop(match)


def drop_toxic(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Fit a model, calibrate thresholds, and return the rows that are not rejected, with their columns unchanged.

    Labelled texts are scored once for calibration. The filter then scores all texts as they are read.
    """
    model = fit(docs, labels, **fit_kwargs)
    labelled, label = left_join_as_struct(
        docs, staged(_known(labels)), {"doc_id": col("doc_id")}, narrow=True
    )
    labelled = labelled.where(label.isNotNull()).select("doc_id", "lang", "text")
    thresholds = calibrate_thresholds(
        score(labelled, model, keep_text=False, unseen=True), labels, "unseen_score"
    )
    metadata = docs.drop("text")
    metadata_struct = struct(*(metadata[i] for i in range(len(metadata.columns))))
    packed = docs.select("lang", "text", metadata_struct.alias("row"))
    accepted = apply_thresholds(score(packed, model), thresholds).where("NOT rejected")
    return accepted.select(
        *(
            col("text") if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def _known(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
