"""Shared training utilities for text classifiers: bounded sampling and gradient descent."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import to_list_array, map_texts, get_value_lengths
from reelrank.llm.words import SparseRows
from reelrank.operators.arrays import flat
from reelrank.operators.partitioning import spread
from reelrank.operators.ranking import first_per_key
from reelrank.sources.storage import materialize, temporary_tables

Arrays = Sequence[np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample of labelled documents, selected by a hash of their id."""

    rows: int = 12_000
    features: int = 8_000_000
    """Maximum total features across the sample; each takes eight bytes in the training task."""


def fit_on_sample[Model](
    texts: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    fit: Callable[[SparseRows, np.ndarray], Model],
    limits: SampleLimits,
) -> Model:
    """Run ``fit`` on features of sampled full texts, given ``(id, text)`` and ``(id, label)`` rows.

    Null and non-finite labels are ignored, and the highest label per id is used. Texts are
    deduplicated by id and then by content. A single task collects the sample and fits the model, so
    only the model is returned to the driver.
    """

    def featurize_batch(batch: pa.Array) -> list[pa.Array]:
        offsets, columns, values = featurize(batch)
        return [to_list_array(offsets, columns), to_list_array(offsets, values)]

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "model": [
                    pickle.dumps(fit(*_collect_training_data(batches, limits.features)))
                ]
            }
        )

    with temporary_tables(texts.sparkSession):
        sample_df = _sample_labelled_texts(
            texts.toDF("id", "text"), labels.toDF("id", "label"), limits.rows
        )
        features_df = map_texts(
            sample_df,
            "text",
            featurize_batch,
            "columns array<int>, values array<float>",
        )
        sorted_df = features_df.drop("text").repartition(1).sortWithinPartitions("draw")
        model_rows = sorted_df.mapInArrow(fit_in_task, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(*_collect_training_data([], 0))
    )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    label = F.col("label").cast("double")
    sampled_labels_df = materialize(
        labels.filter(F.abs(label) < float("inf"))
        .groupBy("id")
        .agg(F.max(label).alias("label"))
        .join(texts, "id", "left_semi")
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    # Both broadcasts and the single-task deduplication are bounded by ``max_rows`` rows.
    sample_df = texts.join(F.broadcast(sampled_labels_df), "id").withColumn(
        "content", F.xxhash64("text")
    )
    sample_df = materialize(first_per_key(sample_df, ["id"], ["content"]))
    deduplicated_df = first_per_key(
        sample_df.select("content", "draw").coalesce(1), ["content"], ["draw"]
    )
    return spread(
        sample_df.join(F.broadcast(deduplicated_df), "draw", "left_semi"), "id"
    )


def _collect_training_data(
    batches: Iterable[pa.RecordBatch], max_features: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels from the leading rows that fit within ``max_features``."""
    columns = np.empty(max_features, np.int32)
    values = np.empty(max_features, np.float32)
    offsets, labels = [0], []
    for batch in batches:
        start = offsets[-1]
        ends = start + np.cumsum(get_value_lengths(batch["columns"]))
        rows = batch.slice(0, np.count_nonzero(ends <= max_features))
        offsets += ends[: len(rows)].tolist()
        labels += rows["label"].to_pylist()
        columns[start : offsets[-1]] = flat(rows["columns"])
        values[start : offsets[-1]] = flat(rows["values"])
        if len(rows) < len(batch):
            break
    filled = slice(offsets[-1])
    return SparseRows(np.array(offsets), columns[filled], values[filled]), np.array(
        labels, float
    )


def optimize_with_adam(
    parameters: Arrays,
    compute_gradients: Callable[[np.ndarray], Arrays],
    n_examples: int,
    steps: int,
    batch_size: int,
    rate: float,
) -> None:
    """Fit ``parameters`` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay.

    ``compute_gradients`` receives the example indices of a mini-batch. Batches are deterministic.
    """
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1 if n_examples else 0):
        batch = rng.choice(n_examples, min(batch_size, n_examples), replace=False)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, compute_gradients(batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2
