"""Document quality scoring by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its words and its bigram shapes: case, punctuation, and whether the bigram
repeats an earlier one. The weighted term matrix of the labelled sample is reduced by truncated SVD
(Deerwester et al., 1990). The example embeddings are broadcast and multiplied with each block of
documents, and the nearest examples cast similarity-weighted votes. The search is exact, uses the
full text and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    build_record_batch,
    byte_lengths,
    ngram_hashes,
    mix64,
    offsets,
    concat_bytes,
    find_runs,
    hash_to_buckets,
    split_words,
    normalize_rows,
    word_hashes,
)
from clickweir.llm.texts import (
    arrow_field,
    collect_examples,
    iter_dense_blocks,
    map_batches,
    sanitize_text,
)

MAX_EXAMPLES = 6000
DIMENSIONS = 48
NEIGHBOURS = 25
# Number of feature-hashing buckets for each kind of term (words and shapes).
TERMS_PER_KIND = 1024

_POWER_ITERATIONS = 8
# Similarities that differ by less than this are treated as ties.
_TOLERANCE = 1e-9

# Maps each byte to its shape: lowercase (including non-ASCII), uppercase, digit, or the byte itself.
_NON_ASCII = bytes(range(0x80, 0x100))
_CHAR_SHAPE_TABLE = bytes.maketrans(
    _NON_ASCII + f"{ascii_lowercase}{ascii_uppercase}{digits}".encode(),
    b"a" * (len(_NON_ASCII) + 26) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """A term-to-latent-space ``projection`` with the training ``vectors`` and their ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
    ) -> "QualityModel":
        """Fit on the documents that have a ``quality`` label of 0 or 1, joined on ``doc_id``.

        At most ``max_examples`` are sampled, which bounds training cost and broadcast size. Other
        label values, null ids and unmatched labels are ignored. Duplicate labels are averaged, and
        the lexicographically smallest text is used when several share an id.
        """
        example_labels, term_matrix = collect_examples(
            _sample_training_examples(docs, labels, max_examples),
            term_weights,
            2 * TERMS_PER_KIND,
        )
        # IDF-style weighting: terms concentrated in fewer examples get higher weights.
        effective_doc_freq = term_matrix.sum(axis=0) ** 2 / np.maximum(
            np.einsum("ij,ij->j", term_matrix, term_matrix), 1e-12
        )
        idf = 1 + np.log((1 + len(term_matrix)) / (1 + effective_doc_freq))
        weighted = term_matrix * idf.astype(np.float32)
        projection = idf[:, None] * _top_singular_vectors(weighted, dimensions).astype(
            np.float64
        )
        return cls(
            projection,
            normalize_rows(term_matrix @ projection),
            np.array(example_labels, np.float64),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector if it has no words."""
        return normalize_rows(term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]] - _TOLERANCE
        similarities *= similarities >= np.maximum(cutoff, _TOLERANCE)
        votes = similarities @ self.labels
        total_weight = similarities.sum(axis=1)
        default_scores = np.full(len(vectors), self.labels.mean())
        return np.divide(
            votes, total_weight, out=default_scores, where=total_weight > 0
        ).round(9)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1]; higher means label 1 is more likely.

    Examples tied with the k-th neighbour also vote. A text that is null, empty or not similar to
    any example gets the mean training label, or 0.5 if the model has no examples. Duplicate rows
    and null ids are preserved, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = pa.schema([arrow_field(docs, "doc_id"), ("score", pa.float64())])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(**broadcast_model.value)
        for block in iter_dense_blocks(batches):
            scores = local_model.vote(local_model.embed(block["text"]), neighbours)
            yield build_record_batch(schema, doc_id=block["doc_id"], score=scores)

    return map_batches(docs.select("doc_id", sanitize_text()), score_batches, schema)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed word and shape counts."""
    doc_indices, words = split_words(texts)
    hashes = word_hashes(words)
    # One padding slot after each text keeps bigrams from crossing document boundaries.
    positions = np.arange(len(doc_indices)) + doc_indices

    def hash_bigrams(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(len(doc_indices) + len(texts), np.uint64)
        padded[positions] = values
        return ngram_hashes(padded, 2)[positions]

    shapes = mix64(
        hash_bigrams(_hash_word_shapes(words))
        + _is_duplicate(hash_bigrams(hashes) + mix64(doc_indices))
    )
    counts = [
        np.bincount(
            doc_indices * TERMS_PER_KIND + hash_to_buckets(terms, TERMS_PER_KIND),
            minlength=len(texts) * TERMS_PER_KIND,
        ).reshape(-1, TERMS_PER_KIND)
        for terms in (hashes, shapes)
    ]
    return normalize_rows(np.sqrt(np.hstack(counts), dtype=np.float32))


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Compute an orthonormal basis of the top right singular vectors by subspace iteration."""
    shape = matrix.shape[1], min(n_components, len(matrix))
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis


def _hash_word_shapes(words: pa.DictionaryArray) -> np.ndarray:
    """Hash the shapes of each word's first and last bytes."""
    byte_shapes = np.frombuffer(
        concat_bytes(words.dictionary).tobytes().translate(_CHAR_SHAPE_TABLE), np.uint8
    )
    bounds = offsets(byte_lengths(words.dictionary))
    shapes = (
        byte_shapes[bounds[:-1]].astype(np.uint64) * 256 + byte_shapes[bounds[1:] - 1]
    )
    return mix64(shapes)[words.indices.to_numpy()]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks every occurrence of a value after its first."""
    order = np.argsort(values)
    duplicate_mask = np.ones(len(values), bool)
    duplicate_mask[np.minimum.reduceat(order, find_runs(values[order])[0])] = False
    return duplicate_mask


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts deterministically by id hash. Only the sampled texts are shuffled."""
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("ticket", F.xxhash64("doc_id"))
        .orderBy("ticket")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("ticket", "label").agg(F.min("text").alias("text"))
