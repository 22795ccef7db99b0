"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning (2012). Features are n-gram counts clipped at 2 and not length-normalised, so an insult is not
diluted in a long text. Spark counts n-grams per class, and only those with a statistically significant difference are
selected as features. The driver collects only these features and each example's feature indices to fit the model.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passnet.llm.arrays import lists, find_matching_indices, run_offsets
from passnet.llm.char_ngrams import SparseRows, count_ngrams, build_hash_filter, sigmoid
from passnet.llm.staging import bounded_sample, materialize_with_metrics
from passnet.llm.tasks import add_columns, chunk_slices, release_memory, sanitize_text

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
MAX_FEATURES = 4_000

_NGRAM_SIZES = range(3, 9)

# Wide enough that a long, clean text does not accumulate weights through hash collisions.
_HASH_BITS = 48

# A feature must be at least this many times as frequent in one class and pass a G-test at p < 0.001.
# If too few qualify, as with very small training sets, the best features at p < 0.01 are included too.
_MIN_RATIO = 2.0
_SIGNIFICANT, _SUGGESTIVE = 10.83, 6.63
_MIN_FEATURES = 100

# The number of counts a task buffers before flushing to Spark, and the number per output batch.
_HELD_COUNTS, _SENT_COUNTS = 1 << 21, 1 << 16

_MAX_OCCURRENCES = 2
_SMOOTHING = 1.0
_L2_PENALTY = 1.0
_TRAINING_STEPS = 300


class ToxicityModel(NamedTuple):
    """The hashes of the selected n-grams, their log-odds weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by hash.

    Labels other than 0 and 1, and labels without a matching document, are ignored. Examples are deduplicated on text
    and label. If either class is empty, the model gives a constant score, which is below 0.5 if both are empty.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        labels_df.where(F.col("label").isin(0, 1)), max_examples
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").drop("id").distinct()
    examples, metrics = materialize_with_metrics(labelled, toxic=F.sum("label"))
    if metrics["rows"] > max_examples:
        examples, metrics = materialize_with_metrics(
            bounded_sample(examples, max_examples), toxic=F.sum("label")
        )
    toxic = metrics["toxic"] or 0
    clean = metrics["rows"] - toxic
    if not (toxic and clean):
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), math.log((toxic + 0.5) / (clean + 1))
        )

    counts = _select_ngram_features(examples, toxic, clean, max_features)
    features = counts["feature"].to_numpy()
    ratios = log_count_ratios(
        counts["toxic"].to_numpy(), counts["clean"].to_numpy(), toxic, clean
    )
    featurized = (
        _featurize_examples(examples, features).orderBy("label", "present").toArrow()
    )
    scaled = SparseRows.from_lists(
        featurized["present"], ratios[pc.list_flatten(featurized["present"]).to_numpy()]
    )
    weights, bias = fit_logistic(scaled, len(features), featurized["label"].to_numpy())
    return ToxicityModel(features, weights * ratios, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability of label 1, without a shuffle. A null or empty text gets the base rate."""

    def score_batch(texts: pa.Array) -> tuple:
        return (
            sigmoid(
                _build_feature_matrix(texts, model.features).times(model.weights)
                + model.bias
            ),
        )

    return add_columns(docs, [sanitize_text(text_col)], "toxicity DOUBLE", score_batch)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity is below ``threshold``, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_toxicity(rows, model).where(F.col("toxicity") < threshold).select("row.*")
    )


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic: int, clean: int
) -> np.ndarray:
    """Return each n-gram's toxic-to-clean log rate ratio. Both rates are smoothed equally, so no evidence gives 0."""
    smoothing = 2 * _SMOOTHING / (toxic + clean)
    return np.log(
        (toxic_counts / toxic + smoothing) / (clean_counts / clean + smoothing)
    )


def fit_logistic(
    examples: SparseRows, width: int, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Nesterov accelerated gradient descent; return the weights and bias."""
    magnitudes = examples._replace(values=np.abs(examples.values))
    row_sums = magnitudes.times(np.ones(width)) + 1
    # The Hessian's row sums bound it from above, which gives a safe step size for each weight.
    step_sizes = 1 / (
        np.append(magnitudes.transposed_times(row_sums, width), row_sums.sum()) / 4
        + _L2_PENALTY
    )
    current = lookahead = np.append(
        np.zeros(width), math.log(labels.mean() / (1 - labels.mean()))
    )
    for step in range(_TRAINING_STEPS):
        errors = sigmoid(examples.times(lookahead) + lookahead[-1]) - labels
        gradient = np.append(
            examples.transposed_times(errors, width) + _L2_PENALTY * lookahead[:-1],
            errors.sum(),
        )
        previous = current
        current = lookahead - step_sizes * gradient
        lookahead = current + step / (step + 3) * (current - previous)
    return current[:-1], float(current[-1])


def _select_ngram_features(
    examples: DataFrame, toxic: int, clean: int, limit: int
) -> pa.Table:
    """Select the top n-grams by G-test, sorted by ``feature``, with their ``toxic`` and ``clean`` document counts."""
    partial_counts = examples.mapInArrow(
        _count_by_class, "feature BIGINT, clean BIGINT, toxic BIGINT"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    present_counts = (F.col("toxic"), F.col("clean"))
    absent_counts = (toxic - F.col("toxic"), clean - F.col("clean"))
    total_entropy = _entropy(F.lit(toxic), F.lit(clean))
    scored = counts.withColumn(
        "g", 2 * (total_entropy - _entropy(*present_counts) - _entropy(*absent_counts))
    )
    rates = F.col("toxic") / toxic, F.col("clean") / clean
    meets_min_ratio = F.greatest(*rates) >= _MIN_RATIO * F.least(*rates)
    candidates = scored.where(
        meets_min_ratio & (F.col("g") >= F.least(F.lit(_SUGGESTIVE), total_entropy))
    )
    ranked = candidates.orderBy(F.desc("g"), "feature").limit(limit).toArrow()
    return ranked[
        : max(np.count_nonzero(ranked["g"].to_numpy() >= _SIGNIFICANT), _MIN_FEATURES)
    ].sort_by("feature")


def _entropy(count: Column, other: Column) -> Column:
    """Return the total label entropy, in nats, given the document counts of the two classes."""
    total_term, first_term, second_term = (
        n * F.log(F.greatest(n, F.lit(1))) for n in (count + other, count, other)
    )
    return total_term - first_term - second_term


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per n-gram and class. Keys pack the n-gram hash with the label in the low bit."""
    keys, counts = empty = np.zeros(0, np.int64), np.zeros(0, np.int32)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            keys, counts = _added(keys, counts, *_count_ngram_label_keys(batch[chunk]))
            if len(keys) > _HELD_COUNTS:
                yield from _counts_to_batches(keys, counts)
                keys, counts = empty
    yield from _counts_to_batches(keys, counts)
    del keys, counts
    release_memory()


def _count_ngram_label_keys(examples: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ngrams = count_ngrams(examples["text"], _NGRAM_SIZES, _HASH_BITS)
    return np.unique(
        2 * ngrams.columns + examples["label"].to_numpy()[ngrams.rows],
        return_counts=True,
    )


def _added(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple:
    """Merge two sets of counts, summing those with matching keys. Both key arrays must be sorted."""
    positions = np.searchsorted(keys, other_keys)
    is_new = positions == np.searchsorted(keys, other_keys, "right")
    merged_counts = np.insert(counts, positions[is_new], 0)
    merged_counts[positions + np.cumsum(is_new) - is_new] += other_counts
    return np.insert(keys, positions[is_new], other_keys[is_new]), merged_counts


def _counts_to_batches(
    keys: np.ndarray, doc_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(keys), _SENT_COUNTS):
        features, labels = np.divmod(keys[start : start + _SENT_COUNTS], 2)
        run_starts, counts = (
            run_offsets(features)[:-1],
            doc_counts[start : start + _SENT_COUNTS],
        )
        clean, toxic = (
            np.add.reduceat(counts * class_mask, run_starts)
            for class_mask in (1 - labels, labels)
        )
        yield pa.record_batch(
            {"feature": features[run_starts], "clean": clean, "toxic": toxic}
        )


def _featurize_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each example's ``label`` and its feature indices as ``present``."""

    def extract_feature_indices(texts: pa.Array) -> tuple:
        matrix = _build_feature_matrix(texts, features)
        return (lists(matrix.columns, matrix.rows, matrix.height),)

    return add_columns(
        examples, [F.col("text")], "present ARRAY<INT>", extract_feature_indices
    ).drop("text")


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix with an entry of 1 per occurrence, up to ``_MAX_OCCURRENCES`` per text and feature."""
    ngrams = count_ngrams(texts, _NGRAM_SIZES, _HASH_BITS, build_hash_filter(features))
    matched, columns = find_matching_indices(pd.Index(features), ngrams.columns)
    counts = np.minimum(ngrams.values[matched], _MAX_OCCURRENCES)
    return SparseRows(
        len(texts),
        np.repeat(ngrams.rows[matched], counts),
        np.repeat(columns, counts),
        np.ones(counts.sum()),
    )
