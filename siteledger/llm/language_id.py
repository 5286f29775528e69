"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteledger.llm.arrays import lengths_to_offsets, split_batches, segment_sums

UNDETERMINED = "und"

_BATCH_BYTES = 2**22
# Number of characters hashed per chunk, so memory usage does not grow with text length.
_CHUNK_SIZE = 2**18
_SPACE = ord(" ")
# Fibonacci hashing multiplier: an odd number with well-distributed bits, 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2**bits`` buckets.

    Letters are lowercased, and all other characters are treated as spaces.
    """

    longest: int = 4
    bits: int = 17

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's bucket matrix (one row per n-gram length) and the text offsets within the chunk."""
        # Pad with spaces so n-grams never span adjacent texts in the batch.
        padding = " " * (self.longest - 1)
        padded = [(text or "") + padding for text in texts.to_pylist()]
        stream = padding + "".join(padded)
        offsets = lengths_to_offsets([len(text) for text in padded])
        for start in range(0, offsets[-1], _CHUNK_SIZE):
            code_points = _folded(stream[start : start + len(padding) + _CHUNK_SIZE])
            size = len(code_points) - len(padding)
            buckets = np.empty((self.longest, size), np.intp)
            hashes = np.zeros(size, np.uint32)
            for lag in range(self.longest):
                hashes ^= hashes >> 15
                hashes += code_points[len(padding) - lag :][:size]
                hashes *= _HASH_MULTIPLIER
                buckets[lag] = hashes >> (32 - self.bits)
            yield buckets, np.clip(offsets - start, 0, size)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior per language and a (language, bucket) matrix of log probabilities."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        hasher: NgramHasher = NgramHasher(),
        smoothing: float = 0.5,
        most_languages: int = 256,
    ) -> LanguageModel:
        """Fit the model by counting the n-grams of each full ``text``, grouped by ``lang``.

        Counts are pre-aggregated per task, so the shuffled and collected data scales with languages times buckets.
        To bound the model size, more than ``most_languages`` languages raise an error. Rows with a null language
        or no letters are ignored, and duplicate rows are all counted. Empty input gives a model that always
        predicts ``und``.
        """
        labelled_df = docs.select(
            col("lang").cast("string"), col("text").cast("string")
        ).dropna(subset="lang")
        if (
            len(labelled_df.select("lang").distinct().take(most_languages + 1))
            > most_languages
        ):
            raise ValueError(
                f"The documents have more than {most_languages} languages."
            )
        partial_counts_df = labelled_df.mapInArrow(
            lambda batches: _count_ngrams(batches, hasher),
            "lang string, bucket long, n long",
        )
        counts_table = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(counts_table["lang"].unique().to_pylist())
        counts = np.zeros((len(languages), 2**hasher.bits + 1))
        lang_indices = pc.index_in(
            counts_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, counts_table["bucket"].to_numpy()] = counts_table[
            "n"
        ].to_numpy()
        ngram_counts = counts[:, :-1] + smoothing
        doc_counts = counts[:, -1]
        log_probabilities = np.log(
            ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        return cls(
            hasher,
            tuple(languages),
            np.log(doc_counts / doc_counts.sum()),
            log_probabilities,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior probability ``score``.

        Predictions depend only on the text, which is never truncated. Null texts and texts with no letters get
        ``und`` and a score of 0. Ties go to the language that sorts first. Null ids and duplicate rows are scored
        normally, other columns are ignored, and empty input gives an empty result.
        """
        hasher = self.hasher
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.log_priors, self.log_probabilities)
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _BATCH_BYTES):
                lang_indices, scores = _classify(
                    batch["text"], hasher, *broadcast_weights.value
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": lang_codes.take(lang_indices),
                        "score": scores,
                    }
                )

        texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        return texts_df.mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _folded(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup_table = np.full(code_points.max(initial=0) + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if chr(code_point).isalpha():
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra final bucket holds the document count."""
    num_buckets = 2**hasher.bits
    counts_by_lang = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
    for batch in split_batches(batches, _BATCH_BYTES):
        examples = batch.filter(_has_letter(batch["text"]))
        for language in examples["lang"].unique().to_pylist():
            texts = examples["text"].filter(pc.equal(examples["lang"], language))
            counts_by_lang[language][num_buckets] += len(texts)
            for buckets, _ in hasher.features(texts):
                counts_by_lang[language][:num_buckets] += np.bincount(
                    buckets.ravel(), minlength=num_buckets
                )
    for language, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _classify(
    texts: pa.Array,
    hasher: NgramHasher,
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index and probability. Index ``len(log_priors)`` means undetermined."""
    if not len(log_priors):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
    has_letter = _has_letter(texts)
    # Sparse product of the n-gram counts and the matrix: gather each row's entries and sum them per text.
    for buckets, offsets in hasher.features(texts):
        log_joint += [
            segment_sums(row.take(buckets).sum(axis=0), offsets, np.float64)
            for row in log_probabilities
        ]
    scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    return np.where(has_letter, log_joint.argmax(axis=0), len(log_priors)), np.where(
        has_letter, scores, 0.0
    )
