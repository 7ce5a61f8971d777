"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-Proximal (McMahan et al., 2013): every coordinate has its own learning rate, and
L1 regularisation keeps most weights at exactly zero, so the model is small enough to ship with each
task. Shards of the sample are trained in parallel, and Spark merges their states after every epoch.

A feature counts once per text, with its log-count ratio as its value (Wang and Manning, 2012).
This prevents the thousands of neutral words in a long text from outweighing a toxic phrase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    log,
    pmod,
    xxhash64,
)

from newsdesk.llm.batches import (
    lengths_to_offsets,
    sanitize_text,
    make_text_udf,
    slice_text_batches,
)
from newsdesk.llm.sampling import label_counts, sample_ids
from newsdesk.llm.words import HashIndex, hash_ngrams, hash_words
from newsdesk.scratch import cached

# Unigrams, bigrams, and skip-grams with a one-word gap.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    The sample has at most `max_per_label` documents per class. Up to `max_features` features are
    selected among those whose G statistic reaches `min_evidence`, by default the 1% significance
    level. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    max_per_label: int = 4_000
    max_features: int = 1 << 18
    min_evidence: float = 6.63
    smoothing: float = 16.0
    examples_per_shard: int = 1_000
    epochs: int = 2
    passes_per_epoch: int = 16
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their non-zero weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic; null or empty text has no features."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = _find_feature_occurrences(
            texts, HashIndex(self.features)
        )
        logits = self.bias + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return pa.array(_sigmoid(logits))


@dataclass
class Ftrl:
    """FTRL-Proximal optimizer state: adjusted gradient sums `z` and squared gradient sums `n`.

    The last coordinate is the bias, which is not regularised.
    """

    z: np.ndarray
    n: np.ndarray
    rates: TrainingConfig

    def weights(self, indices: np.ndarray) -> np.ndarray:
        """Compute the weights at `indices`; a weight is zero unless |z| exceeds the L1 penalty."""
        z = self.z[indices]
        config = self.rates
        is_penalized = indices != len(self.z) - 1
        excess = np.maximum(np.abs(z) - config.l1 * is_penalized, 0)
        denominator = (
            config.beta + np.sqrt(self.n[indices])
        ) / config.alpha + config.l2 * is_penalized
        return -np.sign(z) * excess / denominator

    def learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1,
    ) -> None:
        """Apply one update for a sparse example with `values` at distinct `indices`."""
        weights = self.weights(indices)
        n = self.n[indices]
        gradient = sample_weight * (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rates.alpha
        self.z[indices] += gradient - sigma * weights
        self.n[indices] += gradient**2


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose `toxic` value in `labels` is 0 or 1.

    Invalid or null labels, null ids and labels with no matching document are ignored, and an id
    counts once per label. If either class has no examples, including on empty input, the model
    scores every text as the fraction of toxic examples, smoothed towards non-toxic. Other columns
    are ignored, and the model does not depend on partitioning.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "try_cast(toxic AS int) AS label"
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = label_counts(valid_labels)
    prior = math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 1))
    if len(counts) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)

    sampled_ids = sample_ids(valid_labels, counts, config.max_per_label)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    class_counts = np.array([counts[0], counts[1]])
    sample_counts = np.minimum(class_counts, config.max_per_label)
    num_shards = math.ceil(sample_counts.sum() / config.examples_per_shard)
    sample = sample.repartition(num_shards, "doc_id").groupBy("doc_id", "label")
    with cached(sample.agg(sanitize_text(F.max("text")).alias("text"))) as sample:
        features, values = _select_features(sample, config)
        with cached(_build_training_examples(sample, features, num_shards)) as examples:
            weights = _fit(
                examples, values, prior, class_counts / sample_counts, config
            )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], (weights * values)[nonzero], weights[-1])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns regardless of name.

    A score equal to the threshold is toxic. Scores depend only on the text, which may be any
    length, so duplicate rows are kept or dropped together and null ids have no effect. An empty
    input produces an empty result.
    """
    return docs.filter(model.score("text") < threshold)


def _select_features(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features selected by a G-test, and their values with the bias term last."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ngrams, text_indices = _extract_ngrams(batch["text"])
            occurrences = pa.table(
                {"feature": ngrams.view(np.int64), "text": text_indices}
            )
            occurrences = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            occurrences = occurrences.append_column(
                "label", batch["label"].take(occurrences["text"])
            )
            counts = occurrences.group_by("feature", use_threads=False)
            counts = counts.aggregate([("label", "sum"), ("label", "count")])
            yield from counts.select(
                ["feature", "label_sum", "label_count"]
            ).to_batches()

    # Longer texts have more features, so weight the expected class proportions by text length.
    text_length = length("text") + 1
    toxic_fraction = sample.agg(
        F.sum(text_length * col("label")) / F.sum(text_length)
    ).first()[0]
    toxic_fraction = min(max(toxic_fraction or 0.0, 1e-6), 1 - 1e-6)
    partial_counts = sample.mapInArrow(
        count_features, "feature bigint, label_sum bigint, label_count bigint"
    )
    toxic_count = F.sum("label_sum")
    total = F.sum("label_count")
    class_stats = (toxic_count, toxic_fraction), (
        total - toxic_count,
        1 - toxic_fraction,
    )
    g_statistic = sum(
        2 * n * log(greatest(n, lit(1)) / (total * p)) for n, p in class_stats
    )
    log_toxic, log_clean = (log(n / p + config.smoothing) for n, p in class_stats)
    feature_stats = partial_counts.groupBy("feature").agg(
        g_statistic.alias("evidence"), (log_toxic - log_clean).alias("value")
    )
    significant = feature_stats.filter(col("evidence") >= config.min_evidence)
    selected = (
        significant.orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
        .toArrow()
    )
    features = selected["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], np.append(selected["value"].to_numpy()[order], 1.0)


def _build_training_examples(
    sample: DataFrame, features: np.ndarray, num_shards: int
) -> DataFrame:
    """Replace each text with the indices of its selected features, and assign it to a shard."""

    def to_feature_indices(texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = _find_feature_occurrences(
            texts, HashIndex(features)
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), feature_indices.astype(np.int32)
        )

    shard = pmod(xxhash64("doc_id"), num_shards).alias("shard")
    indices = make_text_udf(to_feature_indices, "array<int>")("text").alias("at")
    return sample.select(shard, "doc_id", "label", indices)


def _fit(
    examples: DataFrame,
    values: np.ndarray,
    bias: float,
    downsampling_factors: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit all weights. Each epoch trains every shard from the same state and averages the updates.

    Examples are weighted in proportion to the downsampling factor of their class.
    """
    class_weights = downsampling_factors / downsampling_factors.min()
    state = Ftrl(np.zeros(len(values)), np.zeros(len(values)), config)
    state.z[-1] = -bias * config.beta / config.alpha

    def train_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        ).to_pylist()
        local = Ftrl(state.z.copy(), state.n.copy(), config)
        rng = np.random.default_rng(0)
        for _ in range(config.passes_per_epoch):
            for i in rng.permutation(len(rows)):
                indices = np.array([*rows[i]["at"], len(values) - 1])
                label = rows[i]["label"]
                local.learn(indices, values[indices], label, class_weights[label])
        indices = np.flatnonzero(local.n != state.n)
        return pa.table(
            {
                "at": indices,
                "z": (local.z - state.z)[indices],
                "n": (local.n - state.n)[indices],
            }
        )

    # Decimal sums are exact, so the result does not depend on shard order.
    means = [
        avg(col(name).cast("decimal(30, 12)")).cast("double").alias(name)
        for name in "zn"
    ]
    for _ in range(config.epochs):
        updates = examples.groupBy("shard").applyInArrow(
            train_shard, "at long, z double, n double"
        )
        indices, z, n = (
            column.to_numpy() for column in updates.groupBy("at").agg(*means).toArrow()
        )
        state.z[indices] += z
        state.n[indices] += n
    return state.weights(np.arange(len(values)))


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    ngrams, text_indices = zip(
        *(hash_ngrams(*words, offsets) for offsets in NGRAM_OFFSETS)
    )
    return np.concatenate(ngrams), np.concatenate(text_indices)


def _find_feature_occurrences(
    texts: pa.Array, index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs found in the texts."""
    ngrams, text_indices = _extract_ngrams(texts)
    positions, feature_indices = index.find(ngrams)
    pairs = np.unique(text_indices[positions] << 32 | feature_indices)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
