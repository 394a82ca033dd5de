"""A pair of interpolated Kneser-Ney bigram models with shared backoff counts.

Every level uses continuation counts: a bigram is counted once per distinct preceding word, a word
once per distinct bigram it ends, and a stem once per distinct word with that stem. Duplicating a
passage therefore does not change its counts. At the bigram and stem levels, each class backs off
to counts shared by both. This gives rare expressions a similar probability in either class, and
gives expressions unseen in a class a small but nonzero probability there.

The class with fewer examples has more backoff mass, so it would score higher on any unfamiliar
text. To prevent this, the second class always reserves at least as much backoff mass as the first.

Words are 64-bit keys whose upper 32 bits identify the stem. Out-of-vocabulary (OOV) words map to
one symbol per known stem, plus a single symbol for all unknown stems.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.sources.scratch import staged

STEM_SHIFT = 32
# Counts of two or less may be noise, so all of their mass goes to the lower-order model.
DISCOUNT = 2
# The lowest level keeps a nonzero probability for every known word and stem.
UNIGRAM_DISCOUNT = 0.75
# A shared count is twice the harmonic mean of the class counts, which is their sum if they are
# equal. Counts up to this floor are shared even if they all come from one class.
SHARED_COUNT_FLOOR = 8
_CLASS_AND_SHARED_COUNT_EXPRS = (
    "a",
    "b",
    f"greatest(4 * a * b / (a + b), least(a + b, {SHARED_COUNT_FLOOR}))",
)


class ModelPair(NamedTuple):
    """Parameters of both models.

    ``words``, ``stems`` and ``bigrams`` hold sorted keys; only bigrams with counts above the
    discount are included. The other arrays have one row per class, one column per key, and a final
    column for unknown keys. The two bigram-level arrays have a third row for the shared counts.
    """

    words: np.ndarray
    stems: np.ndarray
    bigrams: np.ndarray
    of_bigram: np.ndarray
    left_after_word: np.ndarray
    of_word: np.ndarray
    of_new_word_with_stem: np.ndarray

    def probabilities(
        self, vocabulary: np.ndarray, previous: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return P(word | previous) per class. ``previous`` and ``words`` index ``vocabulary``."""
        word_idx = _lookup_indices(self.words, vocabulary)
        oov_probs = self.of_new_word_with_stem[
            :, _lookup_indices(self.stems, vocabulary >> STEM_SHIFT)
        ]
        unigram_probs = np.where(
            word_idx < len(self.words), self.of_word[:, word_idx], oov_probs
        )
        bigram_idx = _lookup_indices(
            self.bigrams, _bigram_keys(word_idx[previous], word_idx[words])
        )
        probs = self.of_bigram.take(bigram_idx, axis=1)
        backoff = self.left_after_word[:, word_idx].take(previous, axis=1)
        return probs[:2] + backoff[:2] * (
            probs[2] + backoff[2] * unigram_probs.take(words, axis=1)
        )


def fit_model_pair(trigrams: DataFrame) -> ModelPair:
    """Fit both models from rows of ``before``, ``previous``, ``word`` and the class flag ``first``.

    Collects one row per word, and one per bigram with a count above the discount, to the driver.
    The other bigrams are discounted to zero and contribute only through the per-word aggregates.
    """
    counts = aggregate(
        trigrams.distinct(),
        ["previous", "word"],
        "count_if(first) AS a",
        "count_if(!first) AS b",
    )
    with staged(counts) as bigrams:
        word_stats = aggregate(
            bigrams.selectExpr(
                "a", "b", "stack(2, word, true, previous, false) AS (word, ends)"
            ),
            ["word"],
            "count_if(ends)",
            *(f"count_if(ends AND {class_col} > 0)" for class_col in "ab"),
            *(f"sum(IF(ends, 0, {expr}))" for expr in _CLASS_AND_SHARED_COUNT_EXPRS),
            *(
                f"sum(IF(ends, 0, least({expr}, {DISCOUNT})))"
                for expr in _CLASS_AND_SHARED_COUNT_EXPRS
            ),
        )
        words, pooled_counts, *sums = map(
            np.asarray, word_stats.toArrow().sort_by("word").columns
        )
        frequent = bigrams.filter(f"a + b > {DISCOUNT}").selectExpr(
            "*", _CLASS_AND_SHARED_COUNT_EXPRS[-1]
        )
        previous, word, *bigram_counts = map(np.asarray, frequent.toArrow().columns)
    class_counts, context_totals, discount_totals = np.split(np.array(sums), [2, 5])

    context_idx = _lookup_indices(words, previous)
    keys = _bigram_keys(context_idx, _lookup_indices(words, word))
    order = np.argsort(keys)
    bigram_probs = np.maximum(np.array(bigram_counts) - DISCOUNT, 0) / np.maximum(
        context_totals[:, context_idx], 1
    )
    backoff = np.where(
        context_totals > 0, discount_totals / np.maximum(context_totals, 1), 1
    )
    _match_backoff_mass(bigram_probs, backoff, context_idx)

    stems, stem_idx = np.unique(words >> STEM_SHIFT, return_inverse=True)
    word_probs, oov_probs = _lower_order_probabilities(
        class_counts, pooled_counts, stem_idx, len(stems) + 1
    )
    return ModelPair(
        words,
        stems,
        keys[order],
        _append_unknown_column(bigram_probs[:, order], 0),
        _append_unknown_column(backoff, 1),
        _append_unknown_column(word_probs, 0),
        oov_probs,
    )


def _lower_order_probabilities(
    class_counts: np.ndarray,
    pooled_counts: np.ndarray,
    stem_idx: np.ndarray,
    num_stems: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class probabilities for each known word and for an OOV word of each stem."""

    def fit_level(counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        discounted = (_discount(row, DISCOUNT) for row in counts)
        probs, backoff = map(np.array, zip(*discounted, strict=True))
        _match_backoff_mass(probs, backoff, 0)
        return probs, backoff

    word_given_stem, oov_given_stem = _discount(
        pooled_counts, UNIGRAM_DISCOUNT, stem_idx, num_stems
    )
    a, b = (np.bincount(stem_idx, row > 0, num_stems) for row in class_counts)
    shared_counts = np.maximum(
        4 * a * b / np.maximum(a + b, 1), np.minimum(a + b, SHARED_COUNT_FLOOR)
    )
    shared_stem_probs, oov_stem_prob = _discount(shared_counts, UNIGRAM_DISCOUNT)
    shared_stem_probs[-1:] = oov_stem_prob
    stem_probs, stem_backoff = fit_level([a, b])
    word_probs, word_backoff = fit_level(class_counts)
    stem_mass = word_backoff * (stem_probs + stem_backoff * shared_stem_probs)
    return (
        word_probs + stem_mass[:, stem_idx] * word_given_stem,
        stem_mass * oov_given_stem,
    )


def _match_backoff_mass(
    probs: np.ndarray, backoff: np.ndarray, group: np.ndarray | int
) -> None:
    """Raise the second class's ``backoff`` to at least the first's and rescale its ``probs``.

    Applies per group and modifies both arrays in place.
    """
    is_lower = backoff[1] < backoff[0]
    probs[1] *= np.divide(
        1 - backoff[0], 1 - backoff[1], where=is_lower, out=np.ones(len(is_lower))
    )[group]
    backoff[1, is_lower] = backoff[0, is_lower]


def _discount(
    counts: np.ndarray,
    discount: float,
    group: np.ndarray | int = 0,
    num_groups: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted within-group probabilities and each group's backoff mass."""
    group = np.broadcast_to(group, counts.shape)
    totals = np.maximum(np.bincount(group, counts, num_groups), 1)
    probs = np.maximum(counts - discount, 0) / totals[group]
    return probs, 1 - np.bincount(group, probs, num_groups)


def _append_unknown_column(by_class: np.ndarray, fill_value: float) -> np.ndarray:
    return np.pad(by_class, [(0, 0), (0, 1)], constant_values=fill_value)


def _bigram_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return previous << 32 | word


def _lookup_indices(known_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in the sorted ``known_keys``, or ``len(known_keys)`` if missing.

    The lookup keys are sorted first to speed up the binary search.
    """
    order = np.argsort(keys)
    positions = np.searchsorted(known_keys, keys[order])
    if len(known_keys):
        positions[known_keys.take(positions, mode="clip") != keys[order]] = len(
            known_keys
        )
    indices = np.empty_like(positions)
    indices[order] = positions
    return indices
