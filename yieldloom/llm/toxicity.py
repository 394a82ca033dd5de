"""Score toxicity using the likelihood ratio between a toxic and a non-toxic language model.

Both are Kneser-Ney models over all words in their training examples. Only a few words distinguish
toxic text from non-toxic text, so the toxic model is interpolated with the non-toxic one. This
suppresses incidental differences between the samples, such as their language mix, while a phrase
that is 100 times more likely in toxic text still contributes fully.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.frames import aggregate
from yieldloom.llm.arrays import offsets_to_segment_ids, rebatch_by_text_size
from yieldloom.llm.columns import select_id_and_text
from yieldloom.llm.kneser_ney import STEM_SHIFT, ModelPair, fit_model_pair
from yieldloom.llm.memory import tidy
from yieldloom.llm.words import NON_ALPHANUMERIC_BYTES, split_words
from yieldloom.operators.ordered import add_running_totals
from yieldloom.sources.scratch import staged

STEM_CHARS = 5
TOXIC_WEIGHT = 0.01
_START_KEY = 0
_TRIGRAM_SCHEMA = "before int, previous long, word long, first boolean"
_CHUNK_BYTES = 2 << 20
# Per-row overhead added to each example's text size, so the byte limit also caps the row count.
_ROW_BYTES = 64
_CALIBRATION_DIGITS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast arrays of both language models, plus a logistic calibration of their log-ratio."""

    classes: Broadcast
    slope: float = 1000.0
    intercept: float = -5.0

    def log_ratio(self, text: Column) -> Column:
        """Return toxic minus non-toxic log-likelihood per word, or null if there are no words."""
        model_broadcast = self.classes

        @tidy
        def compute_log_ratios(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            models = ModelPair(*model_broadcast.value)
            for texts in batches:
                chunks = rebatch_by_text_size(
                    [pa.record_batch({"text": texts})], _CHUNK_BYTES
                )
                yield pa.concat_arrays(
                    [_mean_log_ratios(models, chunk["text"]) for chunk in chunks]
                )

        @F.arrow_udf("double")
        def log_ratio_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return compute_log_ratios(batches)

        return log_ratio_udf(F.coalesce(text, F.lit("")))

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` (any length) is toxic; 0 if null or without words."""
        logit = self.slope * self.log_ratio(text) + self.intercept
        return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_class_bytes: int = 48 << 20
) -> ToxicityModel:
    """Train a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Whole documents are sampled by hash until each class reaches ``max_class_bytes``. This is the
    only size limit, and it also bounds the size of the broadcast model.

    Null labels and ids are skipped, and conflicting labels resolve to toxic. Duplicate rows and
    texts do not increase the counts. Other columns are ignored. If either class has no text, as
    with empty input, every score is close to 0.
    """
    with staged(_sample_examples(docs, labels, max_class_bytes)) as examples:
        trigrams = examples.mapInArrow(tidy(_extract_trigrams), _TRIGRAM_SCHEMA)
        model = ToxicityModel(
            docs.sparkSession.sparkContext.broadcast(tuple(fit_model_pair(trigrams)))
        )
        ratio = F.round(F.tanh(model.log_ratio(F.col("text"))), _CALIBRATION_DIGITS)
        histogram = (
            examples.groupBy(ratio.alias("ratio"), "toxic")
            .sum("weight")
            .toArrow()
            .drop_null()
        )
    if len(histogram["toxic"].unique()) < 2:
        return replace(model, slope=0.0)
    slope, intercept = _fit_calibration_curve(histogram, model)
    return replace(model, slope=slope, intercept=intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores below ``threshold``, keeping all columns."""
    return docs.filter(model.score(docs["text"]) < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_class_bytes: int
) -> DataFrame:
    """Sample labelled texts per class, with ``weight`` set to the inverse sampling fraction."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = aggregate(
        valid_labels, ["doc_id"], "max(CAST(toxic AS BOOLEAN)) AS toxic"
    )
    texts = select_id_and_text(docs)
    doc_sizes = aggregate(
        texts, ["doc_id"], f"sum(octet_length(text) + {_ROW_BYTES}L) AS bytes"
    )
    candidates = valid_labels.join(doc_sizes, "doc_id").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    sampled_labels = (
        add_running_totals(candidates, ["toxic"], ["draw", "doc_id"], ["bytes"])
        .filter(F.col("bytes_before") < max_class_bytes)
        .selectExpr(
            "doc_id",
            "toxic",
            f"greatest(bytes_total / {max_class_bytes}, 1D) AS weight",
        )
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id")


class _EncodedTexts(NamedTuple):
    """Texts encoded as indices into ``vocabulary``, whose last key is the start-of-text marker."""

    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def shifted(self, indices: np.ndarray) -> np.ndarray:
        """Lag ``indices`` by one word within each text, padding with the start-of-text marker."""
        lagged = np.append(0, indices)
        lagged[self.bounds] = len(self.vocabulary) - 1
        return lagged[:-1]


def _encode_texts(texts: pa.Array) -> _EncodedTexts:
    def hash_strings(strings: pa.Array) -> np.ndarray:
        byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh32_intdigest, byte_strings), np.int64, len(strings)
        )

    words = split_words(texts, NON_ALPHANUMERIC_BYTES)
    lowercased = pc.utf8_lower(words.vocabulary)
    keys = hash_strings(
        pc.utf8_slice_codeunits(lowercased, 0, STEM_CHARS)
    ) << STEM_SHIFT | hash_strings(lowercased)
    return _EncodedTexts(np.append(keys, _START_KEY), words.codes, words.bounds)


def _extract_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        encoded = _encode_texts(chunk["text"])
        previous_words = encoded.shifted(encoded.words)
        yield pa.record_batch(
            {
                "before": encoded.vocabulary.astype(np.int32)[
                    encoded.shifted(previous_words)
                ],
                "previous": encoded.vocabulary[previous_words],
                "word": encoded.vocabulary[encoded.words],
                "first": chunk["toxic"].take(offsets_to_segment_ids(encoded.bounds)),
            }
        )


def _mean_log_ratios(models: ModelPair, texts: pa.Array) -> pa.Array:
    encoded = _encode_texts(texts)
    toxic_probs, non_toxic_probs = models.probabilities(
        encoded.vocabulary, encoded.shifted(encoded.words), encoded.words
    )
    log_ratios = np.log(
        TOXIC_WEIGHT * toxic_probs / non_toxic_probs + (1 - TOXIC_WEIGHT)
    )
    word_counts = np.diff(encoded.bounds)
    totals = np.bincount(offsets_to_segment_ids(encoded.bounds), log_ratios, len(texts))
    return pa.array(totals / np.maximum(word_counts, 1), mask=word_counts == 0)


def _fit_calibration_curve(
    histogram: pa.Table, prior_model: ToxicityModel
) -> tuple[float, float]:
    """Fit a logistic regression on binned ratios and return its slope and intercept.

    The fit is regularized towards ``prior_model``, which dominates when there are few examples.
    """
    ratios, labels, weights = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    design = np.stack([ratios, np.ones_like(ratios)], axis=1)
    prior = np.array([prior_model.slope, prior_model.intercept])
    precision = np.diag([(4 / prior_model.slope) ** 2, 1.0])
    # Using this bound on the Hessian guarantees that no step decreases the penalized likelihood.
    inv_hessian_bound = np.linalg.inv(design.T * weights @ design / 4 + precision)
    coefs = prior.copy()
    for _ in range(2000):
        predicted = (1 + np.tanh(design @ coefs / 2)) / 2
        coefs += inv_hessian_bound @ (
            design.T @ (weights * (labels - predicted)) - precision @ (coefs - prior)
        )
    return float(coefs[0]), float(coefs[1])
