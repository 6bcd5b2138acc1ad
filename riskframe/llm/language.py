"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts over all labelled texts, first per partition and then per language. The model is a
matrix of log probabilities whose size depends on the number of languages, not on the corpus size. The matrix is
broadcast, so scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from riskframe.llm.words import run_start_mask, lengths_to_offsets, iter_chunk_slices
from riskframe.storage import VersionedFolder, read_json, write_json

UNDETERMINED = "und"
MAX_MODEL_BYTES = 2**28
SEGMENT_CHARS = 2**18


@dataclass(frozen=True)
class NgramConfig:
    """Feature hashing settings: lowercase n-grams of 1 to ``max_size`` characters, hashed into ``2**bits`` buckets."""

    max_size: int = 4
    bits: int = 18

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket indices of all n-grams in a text, one bounded-size segment at a time."""
        text = f" {text.lower()} "
        for start in range(0, len(text), SEGMENT_CHARS):
            segment = text[start : start + SEGMENT_CHARS + self.max_size - 1]
            chars = np.frombuffer(segment.encode("utf-32-le"), np.uint32)
            hashes = np.ones(len(chars), np.uint32)
            ngram_hashes = []
            for offset in range(min(self.max_size, len(chars))):
                hashes = hashes[: len(chars) - offset]
                hashes = ((hashes ^ (hashes >> 15)) + chars[offset:]) * 0x9E3779B1
                ngram_hashes.append(hashes[:SEGMENT_CHARS])
            yield np.concatenate(ngram_hashes) >> (32 - self.bits)

    def sparse_counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse vector of bucket indices and counts. In long texts, a bucket may appear once per segment."""
        buckets, counts = [], []
        for segment in map(np.sort, self.buckets(text)):
            run_starts = np.flatnonzero(run_start_mask(segment))
            buckets.append(segment[run_starts])
            counts.append(np.append(run_starts[1:], len(segment)) - run_starts)
        return np.concatenate(buckets), np.concatenate(counts)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    ``log_likelihoods`` has one row per entry in the sorted ``languages`` list and one column per bucket.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    ngrams: NgramConfig

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its posterior probability (``score``)."""
        broadcast_matrix = spark.sparkContext.broadcast(self.log_likelihoods)
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        ngrams = self.ngrams

        @arrow_udf("lang_pred string, score double")
        def predict_texts(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                features = {
                    row: ngrams.sparse_counts(text)
                    for row, text in _iter_texts_with_letters(texts[chunk])
                }
                if features and len(log_priors):
                    log_joint = (
                        _sparse_matmul(list(features.values()), broadcast_matrix.value)
                        + log_priors
                    )
                    row_indices = chunk.start + np.array(list(features))
                    label_indices[row_indices] = log_joint.argmax(axis=1)
                    scores[row_indices] = 1 / np.exp(
                        log_joint - log_joint.max(axis=1, keepdims=True)
                    ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_indices), scores], ["lang_pred", "score"]
            )

        return predict_texts(text.cast("string"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, superseding any previous version."""
        serialized_rows = pa.array(
            map(np.ndarray.tobytes, self.log_likelihoods.astype("<f4")), pa.binary()
        )
        metadata = {
            "languages": self.languages,
            "log_priors": self.log_priors.tolist(),
            "ngrams": asdict(self.ngrams),
        }
        with VersionedFolder(spark, path).new_version() as version:
            matrix_df = spark.createDataFrame(
                pa.table(
                    {"number": np.arange(len(serialized_rows)), "line": serialized_rows}
                )
            )
            matrix_df.write.parquet(f"{version}/log_likelihoods")
            write_json(spark, f"{version}/languages.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        version = VersionedFolder(spark, path).latest()
        metadata = read_json(spark, f"{version}/languages.json")
        rows = sorted(spark.read.parquet(f"{version}/log_likelihoods").collect())
        ngrams = NgramConfig(**metadata["ngrams"])
        matrix = np.frombuffer(
            b"".join(row_bytes for _, row_bytes in rows), "<f4"
        ).reshape(-1, 2**ngrams.bits)
        return cls(
            metadata["languages"], np.array(metadata["log_priors"]), matrix, ngrams
        )


def fit_language_model(
    docs: DataFrame, ngrams: NgramConfig = NgramConfig(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Duplicate rows are counted each time. If no rows qualify, the model has no languages and always predicts ``und``.
    """
    text = col("text").cast("string")
    lang = col("lang").cast("string")
    labelled = docs.select(text.alias("text"), lang.alias("lang")).filter(
        lang.isNotNull() & text.rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_BYTES // (4 * 2**ngrams.bits)
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of 2**{ngrams.bits} buckets holds {max_languages} languages; use fewer bits"
        )
    language_to_index = {language: index for index, language in enumerate(doc_counts)}
    shape = len(language_to_index), 2**ngrams.bits

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for row, text in _iter_texts_with_letters(batch["text"]):
                for buckets in ngrams.buckets(text):
                    np.add.at(counts[language_to_index[languages[row]]], buckets, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
        )

    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.full(shape, smoothing, np.float32)
    matrix.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    matrix /= matrix.sum(axis=1, keepdims=True, dtype=np.float64)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        list(language_to_index),
        np.log(priors / priors.sum()),
        np.log(matrix, out=matrix),
        ngrams,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicting from its full text only.

    Texts that are null or contain no letters get ``und`` with score 0. Ties are broken by ascending language name.
    IDs are passed through, so null IDs and duplicate rows need no special handling. Empty input gives an empty result.
    """
    predictions = docs.select(
        "doc_id", model.predict(docs.sparkSession, col("text")).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def _iter_texts_with_letters(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the row index and text for each text that contains at least one letter."""
    for row, encoded in enumerate(texts.cast(pa.large_binary())):
        text = (encoded.as_py() or b"").decode(errors="replace")
        if any(map(str.isalpha, text)):
            yield row, text


def _sparse_matmul(
    rows: list[tuple[np.ndarray, np.ndarray]], matrix: np.ndarray
) -> np.ndarray:
    """Multiply sparse rows by ``matrix.T``, one language at a time to bound intermediate memory usage."""
    buckets = np.concatenate([buckets for buckets, _ in rows], dtype=np.int64)
    counts = np.concatenate([counts for _, counts in rows], dtype=np.float64)
    row_offsets = lengths_to_offsets([len(counts) for _, counts in rows])[:-1]
    return np.column_stack(
        [np.add.reduceat(weights[buckets] * counts, row_offsets) for weights in matrix]
    )
