"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The ratios measure how much more likely an n-gram is in toxic than in clean texts. Scaling features
by them lets a regularised logistic regression rely on discriminative n-grams even when they are
rare (Wang and Manning, 2012). Character n-grams need no word list and generalise to unseen
inflections.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from habitmap.llm.arrays import lists_to_matrix
from habitmap.llm.rows import text_or_empty
from habitmap.storage import read_json, scratch_tables, write_json

THRESHOLD = 0.7
NGRAM_SIZES = range(4, 8)
# Maximum number of labelled training documents, sampled by a hash of their ids.
MAX_TRAINING_ROWS = 100_000
# Feature selection thresholds: minimum absolute log-count ratio and G statistic (p < 0.001).
MIN_RATIO, MIN_EVIDENCE = 1.0, 10.83
MAX_FEATURES = 2**15
PENALTY = 0.5

_HASH_BITS = 22
# Smoothing term added to the text length when computing n-gram rates per 1,000 characters.
_LENGTH_PRIOR = 500
# Maximum partitions of the training sample, and the number of hash slices used to merge counts.
_TRAINING_TASKS = 16
_SPACE = ord(" ")
# Maps the first 65,536 code points to lowercase, and ASCII and general punctuation to spaces.
_CASE_FOLD_TABLE = np.array(
    [
        (
            _SPACE
            if (code < 0xC0 or 0x2000 <= code < 0x2070) and not chr(code).isalnum()
            else ord(chr(code).lower()[0])
        )
        for code in range(2**16)
    ],
    np.uint16,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted n-gram hashes, weights premultiplied by the ratios, and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a `score` for each row's full `text`, and `predicted` (1 if score >= threshold).

        Scores range from 0 to 1 and depend only on the text, so identical texts score the same.
        Null and empty texts are scored like a text with no discriminative n-grams.
        """
        scored = docs.withColumn("score", self._scorer()(text_or_empty()))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.where(self._scorer()(text_or_empty()) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        content = {"grams": self.grams.tolist(), "weights": self.weights.tolist()}
        write_json(spark, path, content | {"bias": self.bias})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        content = read_json(spark, path)
        return cls(
            np.array(content["grams"], int),
            np.array(content["weights"]),
            content["bias"],
        )

    def _scorer(self):
        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            weighted_sums = [
                self.weights[indices] @ rates
                for indices, rates in _extract_features(texts, self.grams)
            ]
            return pa.array(
                np.exp(-np.logaddexp(0, -(np.array(weighted_sums) + self.bias)))
            )

        return toxicity


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Fit on the `text` of up to `max_rows` documents, joined to `toxic` labels on `doc_id`.

    Null ids and labels other than 0 or 1 are ignored; conflicting labels resolve to toxic.
    Documents are deduplicated by id, keeping the first text in sort order, with null treated as
    empty. If either class is missing or no n-gram is discriminative, the model scores every text
    as the smoothed fraction of toxic examples.
    """
    with scratch_tables(docs.sparkSession) as store:
        valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("label")
        )
        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = store(
            matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = store(
            texts.groupBy("doc_id", "label").agg(F.min(text_or_empty()).alias("text"))
        )
        examples = examples.select("label", "text").coalesce(_TRAINING_TASKS)

        num_docs, num_toxic = sampled_labels.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        ngrams, ratios = _select_discriminative_ngrams(examples)
        if not len(ngrams):
            return ToxicityModel(
                ngrams, ratios, math.log((num_toxic + 1) / (num_docs - num_toxic + 1))
            )
        regression = LogisticRegression(
            regParam=penalty / num_docs, standardization=False, tol=1e-5
        )
        model = regression.fit(store(_vectorize_examples(examples, ngrams, ratios)))
    return ToxicityModel(ngrams, ratios * model.coefficients.toArray(), model.intercept)


def hash_ngrams(text: str) -> np.ndarray:
    """Hash every character n-gram after lowercasing and collapsing separators to single spaces."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    codes = np.where(
        codes < len(_CASE_FOLD_TABLE), _CASE_FOLD_TABLE.take(codes, mode="clip"), codes
    )
    in_word = codes != _SPACE
    codes = codes[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
    hashes = np.zeros(len(codes) + 1, np.uint32)
    ngram_hashes = []
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ codes[size - 1 :]) * np.uint32(0x9E3779B1)
        if size in NGRAM_SIZES:
            ngram_hashes.append(hashes >> (32 - _HASH_BITS))
        hashes ^= hashes >> 15
    return np.concatenate(ngram_hashes)


def _extract_features(
    texts: pa.Array, ngrams: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse features: indices into `ngrams` and their log1p-scaled rates."""
    is_feature = np.zeros(2**_HASH_BITS, bool)
    is_feature[ngrams] = True
    for scalar in texts:
        text = scalar.as_py()
        hashes = hash_ngrams(text)
        matched, counts = np.unique(hashes[is_feature.take(hashes)], return_counts=True)
        yield np.searchsorted(ngrams, matched), np.log1p(
            counts * (1000 / (len(text) + _LENGTH_PRIOR))
        )


def _select_discriminative_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-grams and their ratios. Only these reach the driver."""
    counts = examples.mapInArrow(
        _count_ngrams, "start bigint, counts binary, totals array<bigint>"
    )
    candidates = counts.groupBy("start").applyInArrow(
        _select_slice_ngrams, "gram bigint, ratio float, evidence float"
    )
    selected = (
        candidates.orderBy(F.desc("evidence"), "gram")
        .limit(MAX_FEATURES)
        .toArrow()
        .sort_by("gram")
    )
    return selected["gram"].to_numpy(), selected["ratio"].to_numpy().astype(float)


def _count_ngrams(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-class n-gram document frequencies, one row per hash slice."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in examples:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            counts[label][hash_ngrams(text.as_py())] += 1
    totals = counts.sum(axis=1).tolist()
    for slice_index, part in enumerate(np.hsplit(counts, _TRAINING_TASKS)):
        start = slice_index * part.shape[1]
        yield pa.record_batch(
            {"start": [start], "counts": [part.tobytes()], "totals": [totals]}
        )


def _select_slice_ngrams(parts: pa.Table) -> pa.Table:
    """Merge a hash slice's partial counts and keep n-grams that differ significantly by class."""
    counts = sum(np.frombuffer(part.as_buffer(), np.int32) for part in parts["counts"])
    counts = counts.reshape(2, -1)
    totals = lists_to_matrix(parts["totals"]).sum(axis=0)[:, None]
    ngrams = np.flatnonzero((counts[0] + counts[1] > 1) & totals.all())
    observed = counts[:, ngrams].astype(np.float32)
    class_shares = (totals / max(totals.sum(), 1)).astype(np.float32)
    # Smooth by class share so that an uninformative n-gram gets a log-count ratio of 0.
    log_clean, log_toxic = np.log1p(observed / class_shares)
    g_statistic = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * class_shares))
    ).sum(axis=0)
    start = parts["start"][0].as_py()
    ratios = log_toxic - log_clean
    ngram_stats = pa.table(
        {"gram": start + ngrams, "ratio": ratios, "evidence": g_statistic}
    )
    return ngram_stats.filter(
        (g_statistic >= MIN_EVIDENCE) & (abs(ratios) >= MIN_RATIO)
    )


def _vectorize_examples(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse_vectors = [
                (0, len(ngrams), indices.astype(np.int32), ratios[indices] * rates)
                for indices, rates in _extract_features(batch["text"], ngrams)
            ]
            yield batch.select(["label"]).append_column(
                "features", pa.array(sparse_vectors, vector_type)
            )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
