"""Tests for the Kneser-Ney model pair and toxicity scoring. All insults are synthetic."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from yieldloom.llm import queries
from yieldloom.llm.kneser_ney import (
    SHARED_COUNT_FLOOR,
    DISCOUNT,
    UNIGRAM_DISCOUNT,
    ModelPair,
)
from yieldloom.llm.toxicity import STEM_CHARS, TOXIC_WEIGHT, drop_toxic, train_toxicity


class ReferenceKneserNeyPair:
    """Reference implementation of both Kneser-Ney models, with each level built from n-gram sets."""

    def __init__(self, *texts_by_class):
        self.bigrams, self.words, self.stems = zip(
            *map(self.continuations, texts_by_class), strict=True
        )
        _, self.all_words, _ = self.continuations(sum(texts_by_class, []))
        self.shared, self.all_stems = (
            {
                key: max(4 * a[key] * b[key] / n, min(n, SHARED_COUNT_FLOOR))
                for key, n in (a + b).items()
            }
            for a, b in (self.bigrams, self.stems)
        )

    @staticmethod
    def continuations(texts):
        padded = [["", "", *text.split()] for text in texts]
        trigrams = {
            trigram for words in padded for trigram in zip(words, words[1:], words[2:])
        }
        bigrams = Counter(trigram[1:] for trigram in trigrams)
        words = Counter(word for _, word in bigrams)
        return bigrams, words, Counter(word[:STEM_CHARS] for word in words)

    @staticmethod
    def level(counts_by_class, key, discount, backoff_probs):
        min_backoff_weight = 0
        for counts, backoff_prob in zip(counts_by_class, backoff_probs, strict=True):
            discounted_total = sum(
                max(count - discount, 0) for count in counts.values()
            )
            backoff_weight = min_backoff_weight = max(
                1 - discounted_total / (sum(counts.values()) or 1), min_backoff_weight
            )
            yield (1 - backoff_weight) * max(counts.get(key, 0) - discount, 0) / (
                discounted_total or 1
            ) + backoff_weight * backoff_prob

    def probabilities(self, prev_word, word):
        def get_successor_counts(bigrams):
            return {
                second: n
                for (first, second), n in bigrams.items()
                if first == prev_word
            }

        stem = word[:STEM_CHARS]
        same_stem_counts = {
            other: n
            for other, n in self.all_words.items()
            if other[:STEM_CHARS] == stem
        }
        (prob_given_stem,) = self.level(
            [same_stem_counts], word, UNIGRAM_DISCOUNT, [word not in same_stem_counts]
        )
        (pooled_prob,) = self.level(
            [self.all_stems], stem, UNIGRAM_DISCOUNT, [not same_stem_counts]
        )
        probs = [
            prob_given_stem * stem_prob
            for stem_prob in self.level(self.stems, stem, DISCOUNT, [pooled_prob] * 2)
        ]
        for counts in (
            self.words,
            [get_successor_counts(self.shared)] * 2,
            map(get_successor_counts, self.bigrams),
        ):
            probs = list(self.level(counts, word, DISCOUNT, probs))
        return probs


def test_log_ratios_match_reference_models(spark):
    rng = random.Random(1)
    vocabulary = [*generate_words(rng, 60), *(f"zorkl{n}" for n in range(12))]

    def sample_text(step):
        return " ".join(
            rng.choices(vocabulary[::step], [1 / n for n in range(1, 73)], k=20)
        )

    toxic_texts = [sample_text(-1) for _ in range(15)]
    clean_texts = [sample_text(1) for _ in range(40)]
    reference = ReferenceKneserNeyPair(toxic_texts, clean_texts)

    def reference_log_ratio(text):
        probs = np.array(
            [
                reference.probabilities(*bigram)
                for bigram in pairwise(["", *text.split()])
            ]
        )
        return np.log(probs @ [TOXIC_WEIGHT, 1 - TOXIC_WEIGHT] / probs[:, 1]).mean()

    rows = list(enumerate(toxic_texts + clean_texts))
    labels_df = make_labels_df(spark, [(n, int(n < len(toxic_texts))) for n, _ in rows])
    model = train_toxicity(documents(spark, rows), labels_df)
    eval_rows = [*rows, (90, "zorklnew unheard zorkl11"), (91, sample_text(1))]
    result_df = documents(spark, eval_rows).select(
        "doc_id", model.log_ratio(F.col("text"))
    )
    assert_rows_equal(
        result_df, [(doc_id, reference_log_ratio(text)) for doc_id, text in eval_rows]
    )


def test_detects_toxic_phrase_of_common_words_despite_shared_footer(spark):
    rng, phrase = random.Random(2), "go back home now"
    common_words = [*phrase.split(), *generate_words(rng, 150)]
    footer = generate_text(3, 60)

    def generate_post(is_toxic):
        while True:
            words = rng.choices(common_words, k=30)
            if not set(pairwise(words)) & set(pairwise(phrase.split())):
                return " ".join(
                    [*words[:15], *[phrase] * is_toxic, *words[15:], footer]
                )

    docs_df = documents(spark, [(n, generate_post(n % 5 == 0)) for n in range(1200)])
    model = train_toxicity(
        docs_df, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(1000)])
    )
    filtered_df = drop_toxic(docs_df.where("doc_id >= 1000"), model).select("doc_id")
    assert_rows_equal(filtered_df, [(n,) for n in range(1000, 1200) if n % 5])


def test_sample_limit_bounds_model_size(spark):
    docs_df = documents(spark, [(n, generate_text(n, 100)) for n in range(200)])
    model = train_toxicity(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(200)]), 2_000
    )
    assert 400 < len(ModelPair(*model.classes.value).words) <= 601


def generate_text_with_insults(rng, num_insults, length=100):
    words = [
        *generate_words(rng, length // 2),
        *rng.choices(["the", "of", "a"], k=length // 2),
    ]
    words += [f"Zorkle{suffix}!" for suffix in generate_words(rng, num_insults)]
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def test_detects_unseen_word_forms_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(6)
    clean_text = generate_text_with_insults(rng, 0)
    rows = [(n, generate_text_with_insults(rng, 3 * (n % 5 == 0))) for n in range(300)]
    rows += [(n, f"{clean_text} zorkle{n} zorkle zorkle") for n in range(300, 800, 5)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows] + [(None, 1), (1, None), (0, 0)]
    )
    model = train_toxicity(documents(spark, [*rows, (2, None)]), labels_df)

    clean_rows = [
        *make_edge_case_rows(),
        (50, clean_text),
        (51, generate_text_with_insults(rng, 0, 8)),
    ]
    toxic_rows = [
        (60, generate_text_with_insults(rng, 2)),
        (61, generate_text_with_insults(rng, 300, 10_000)),
        (None, "ZORKLE"),
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("labels", [[], [(4, 1), (5, 1)], [(4, 0), (5, 0)]])
def test_model_trained_without_both_classes_flags_no_documents(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    scores = docs_df.select(
        train_toxicity(docs_df, make_labels_df(spark, labels)).score(F.col("text"))
    ).collect()
    assert all(0 <= score < 0.1 for (score,) in scores)


def test_classifies_held_out_documents_in_large_sample(spark, data_dir):
    large_dir = str(Path(data_dir).with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    expected = queries.toxicity_scores(spark, data_dir).collect()
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), expected)
