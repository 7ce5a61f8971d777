"""Language identification with a byte-level recurrent network.

Each text is split into windows and the network classifies every byte of every window. A document's
probabilities are the mean over the bytes that encode letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from newsdesk.llm.batches import to_bytes_and_offsets, segment_positions, make_text_udf
from newsdesk.llm.gru import PADDING, ByteGru, train
from newsdesk.llm.sampling import label_counts, sample_ids

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 1_024

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training and sampling settings. Larger language sets need more hidden units and steps.

    Up to `max_documents` are sampled, split equally across languages, and each contributes
    `windows_per_document` windows. Only these 64-byte windows are collected to the driver.
    """

    max_documents: int = 8_000
    windows_per_document: int = 8
    hidden_units: int = 8
    steps: int = 300
    windows_per_step: int = 96
    rate: float = 0.06
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the languages that correspond to its output labels."""

    languages: list[str]
    network: ByteGru

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang` and its probability as `score`.

        Null texts and texts without letters return `und` with score 0, as do all texts if the
        model has no languages. Ties are broken alphabetically.
        """
        return make_text_udf(self._identify, "struct<lang: string, score: double>")(
            text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return per-language probabilities for each text, or all zeros if it has no letter bytes."""
        windows, text_indices = split_into_windows(texts)
        # Digits, whitespace and punctuation are language-neutral. Non-ASCII bytes count as letters.
        letter_mask = np.array(
            [chr(b).isalpha() or b >= 128 for b in range(PADDING)] + [False], "f4"
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(windows[:, batch_slice])
            byte_probs *= letter_mask[windows[:, batch_slice]][:, None]
            np.add.at(totals, text_indices[batch_slice], byte_probs.sum(0).T)
        return totals / np.maximum(totals.sum(1, keepdims=True), 1e-30)

    def _identify(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs[:, 1:] = self.probabilities(texts) * has_letter[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probs.max(1))], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on `text` and `lang`, using a bounded sample that is independent of partitioning.

    Rows without an id or a language, and texts without letters, are ignored. Languages are
    weighted equally regardless of their document counts.
    """
    labelled_docs = docs.select("doc_id", col("lang").alias("label"), "text")
    sample = _sample_windows(labelled_docs, config)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteGru.random(config.hidden_units, len(languages), rng)
    windows, _ = split_into_windows(sample["window"].combine_chunks())

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        counts = np.bincount(labels)
        while True:
            targets = rng.integers(len(counts), size=config.windows_per_step)
            yield windows[
                :, np.cumsum(counts)[targets] - 1 - rng.integers(counts[targets])
            ], targets

    if len(languages) > 1:
        train(network, generate_batches(), config.steps, config.rate)
    return LanguageModel(languages.tolist(), network)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    allowed_languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows identified as an allowed language with at least `min_score`, with all columns.

    By default, all of the model's languages are allowed. Null texts and texts without letters are
    always dropped; a model with no languages drops only those. The filter depends only on the text,
    whatever its length, so duplicate rows get the same result and null ids have no effect. Empty
    input returns no rows.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = model.identify("text")
    languages = model.languages if allowed_languages is None else allowed_languages
    return docs.filter(
        prediction["lang"].isin(languages) & (prediction["score"] >= min_score)
    )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows (time, window) and the index of each window's source text."""
    data, offsets = to_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    text_indices, window_indices = segment_positions(-(-lengths // WINDOW_BYTES))
    windows = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    windows[
        np.arange(WINDOW_BYTES)
        < (lengths[text_indices] - window_indices * WINDOW_BYTES)[:, None]
    ] = data
    return windows.T, text_indices


def _sample_windows(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect evenly spaced windows from sampled documents, sorted by label."""
    counts = label_counts(labelled_docs)
    if not counts:
        return pa.schema({"label": pa.string(), "window": pa.binary()}).empty_table()
    sampled_ids = sample_ids(
        labelled_docs, counts, max(1, config.max_documents // len(counts))
    )
    texts = labelled_docs.join(broadcast(sampled_ids), ["doc_id", "label"], "left_semi")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    count = config.windows_per_document
    size = WINDOW_BYTES
    start_expr = f"greatest(length(bytes) - {size}, 0) * (2L * n + 1) DIV {2 * count}"
    windows_expr = f"transform(sequence(0, {count - 1}), n -> substring(bytes, 1 + {start_expr}, {size}))"
    texts = texts.filter(col("text").rlike(_LETTER)).selectExpr(
        "label", "binary(text) AS bytes"
    )
    sample = texts.selectExpr(
        "label", f"explode(array_distinct({windows_expr})) AS window"
    ).toArrow()
    return sample.sort_by([("label", "ascending"), ("window", "ascending")])
