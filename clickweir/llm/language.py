"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a +1/-1 codeword, and one linear classifier over hashed letter n-grams predicts
each position. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a
language is the exponential loss of the classifier margins against its codeword, with each
classifier weighted by its accuracy on that language. The language with the nearest codeword is
predicted, and the result is ambiguous if the runner-up is nearly as close.

The classifiers are trained on a bounded sample. Prediction uses the full text and needs no shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    build_record_batch,
    ngram_hashes,
    hash_to_buckets,
    normalize_rows,
)
from clickweir.llm.texts import (
    arrow_field,
    limit_arrow_batch_size,
    collect_examples,
    iter_dense_blocks,
    map_batches,
    sanitize_text,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
DIMENSIONS = 4096
MAX_EXAMPLES = 4000
MIN_MARGIN = 0.02

_RIDGE_PENALTY = 1.0
_SOLVER_STEPS = 40
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Inverse temperature of the softmax that converts distances to scores.
_SHARPNESS = 4.0

_PREDICTION_FIELDS = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "margin": pa.float64(),
    "ambiguous": pa.bool_(),
    "rejected": pa.bool_(),
}


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else Hadamard."""
    languages = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 2 ** max(num_languages - 1, 0)) >> languages
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (num_languages - 1).bit_length()) & languages
        )
    return np.where(bits % 2, 1, -1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``weights`` has one column per classifier; ``codes`` and ``reliability`` one row per language.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Samples at most ``max_examples`` distinct texts, evenly across languages. Training holds
        ``max_examples * dimensions`` floats in memory; increase both if there are many languages.
        """
        letter_table = docs.sparkSession.sparkContext.broadcast(_build_letter_table())
        labels, features = collect_examples(
            _sample_training_examples(docs, max_examples),
            lambda texts: _extract_features(texts, letter_table.value, dimensions),
            dimensions,
        )
        languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
        codes = build_codewords(len(languages))
        sample_weights = len(label_ids) / (
            len(languages) * np.bincount(label_ids)[label_ids]
        )
        weights = _fit_ridge(
            features, codes[label_ids], sample_weights.astype(np.float32)
        )
        correct_counts = np.ones(codes.shape)
        np.add.at(
            correct_counts, label_ids, (features @ weights) * codes[label_ids] > 0
        )
        return cls(
            list(languages),
            codes,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode classifier outputs into each row's nearest language, score and runner-up gap."""
        distances = (
            np.exp(-margins) @ (self.reliability * (self.codes > 0)).T
            + np.exp(margins) @ (self.reliability * (self.codes < 0)).T
        ).round(12)
        gaps = np.sort(distances, axis=1) - distances.min(axis=1, keepdims=True)
        runner_up_gap = (
            gaps[:, 1] if len(self.languages) > 1 else np.full(len(margins), np.inf)
        )
        nearest = np.array(self.languages, object)[distances.argmin(axis=1)]
        return nearest, 1 / np.exp(-_SHARPNESS * gaps).sum(axis=1), runner_up_gap

    def predict(self, features: np.ndarray, min_margin: float) -> dict[str, np.ndarray]:
        """Return the prediction columns of ``identify_language`` for a feature matrix."""
        has_letter = features.any(axis=1)
        can_predict = has_letter & bool(self.languages)
        language = np.full(len(features), UNDETERMINED, object)
        score, runner_up_gap = np.zeros((2, len(features)))
        if can_predict.any():
            margins = features[can_predict].astype(np.float64) @ self.weights
            language[can_predict], score[can_predict], runner_up_gap[can_predict] = (
                self.decode(margins.round(9))
            )
        ambiguous = can_predict & (runner_up_gap < min_margin)
        return dict(
            zip(
                _PREDICTION_FIELDS,
                (language, score, runner_up_gap, ambiguous, ambiguous | ~has_letter),
            )
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``margin``, ``ambiguous`` and ``rejected``.

    A text is ambiguous if its ``margin`` over the runner-up is below ``min_margin``; ties are broken
    alphabetically. Text that is null or has no letters is labelled ``und`` with score 0. Both cases
    are rejected. A model trained on no examples labels every text ``und`` but rejects only those
    without letters. Duplicate rows and null ids are preserved; empty input produces an empty result.
    """
    letter_table = docs.sparkSession.sparkContext.broadcast(_build_letter_table())
    schema = pa.schema([arrow_field(docs, "doc_id"), *_PREDICTION_FIELDS.items()])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_dense_blocks(batches):
            columns = _predict_block(block, model, letter_table.value, min_margin)
            yield build_record_batch(schema, doc_id=block["doc_id"], **columns)

    return map_batches(docs.select("doc_id", sanitize_text()), predict, schema)


def drop_rejected_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_language`` would reject."""
    letter_table = docs.sparkSession.sparkContext.broadcast(_build_letter_table())

    @F.arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        blocks = iter_dense_blocks([pa.record_batch({"text": texts})])
        rejected = [
            _predict_block(block, model, letter_table.value, min_margin)["rejected"]
            for block in blocks
        ]
        return pa.array(np.concatenate([np.empty(0, bool), *rejected]))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(~is_rejected(sanitize_text()))


def _predict_block(
    block: pa.RecordBatch,
    model: LanguageModel,
    letter_table: np.ndarray,
    min_margin: float,
) -> dict[str, np.ndarray]:
    return model.predict(
        _extract_features(block["text"], letter_table, len(model.weights)), min_margin
    )


def _sample_training_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample distinct labelled texts by hash. Only the sampled texts are shuffled.

    Each language keeps the minimum hash in each of ``max_examples`` buckets, and these hashes are
    selected round-robin across languages.
    """
    key_cols = ["label", "ticket"]
    examples = (
        docs.select(F.col("lang").cast("string").alias("label"), sanitize_text())
        .filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("ticket", F.xxhash64("text"))
    )
    sampled_keys = (
        examples.groupBy("label", F.pmod("ticket", F.lit(max_examples)))
        .agg(F.min("ticket").alias("ticket"))
        .groupBy("label")
        .agg(F.sort_array(F.collect_list("ticket")).alias("tickets"))
        .select("label", F.posexplode("tickets").alias("rank", "ticket"))
        .orderBy("rank", *key_cols)
        .limit(max_examples)
    )
    return examples.join(F.broadcast(sampled_keys), key_cols, "semi").dropDuplicates(
        key_cols
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    letters = "".join(
        regex.findall(r"\p{L}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _extract_features(
    texts: pa.Array, letter_table: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed n-gram counts.

    Consecutive non-letters collapse into one word boundary. Texts without letters get a zero
    vector, and n-grams never span two texts.
    """
    counts = np.zeros((len(texts), dimensions), np.float32)
    for row, text in zip(counts, texts.to_pylist()):
        code_points = letter_table[
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        ]
        is_letter = code_points > 0
        code_points = code_points[
            np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        ]
        if len(code_points) > 1:
            for length in NGRAM_LENGTHS:
                buckets = hash_to_buckets(
                    ngram_hashes(code_points + 1, length), dimensions
                )
                row += np.bincount(buckets, minlength=dimensions)
    return normalize_rows(np.sqrt(counts))


def _fit_ridge(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted ridge classifier for each target column using conjugate gradients."""
    eps = np.finfo(np.float32).eps
    residual = direction = features.T @ (sample_weights[:, None] * targets)
    weights = np.zeros_like(residual)
    for _ in range(_SOLVER_STEPS):
        residual_sq = (residual**2).sum(axis=0)
        matvec = (
            features.T @ (sample_weights[:, None] * (features @ direction))
            + _RIDGE_PENALTY * direction
        )
        step = residual_sq / np.maximum((direction * matvec).sum(axis=0), eps)
        weights = weights + step * direction
        residual = residual - step * matvec
        direction = (
            residual
            + (residual**2).sum(axis=0) / np.maximum(residual_sq, eps) * direction
        )
    return weights
