"""Allow or block URLs by rule, falling back to gradient-boosted trees when no rule matches."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.bounded import sample_by_hash
from yieldloom.llm.columns import ascii_lower, let
from yieldloom.sources.scratch import stage

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Suffixes to target-encode as features, each mapped to its source column and regex.
_SUFFIXES = {
    "top_level": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}
# Suffix statistics are computed out-of-fold, with folds assigned by host, to prevent label leakage.
# URLs being scored are outside all training folds.
_FOLDS = 5
# Pseudo-count used to smooth each suffix's block rate towards the overall block rate.
_PRIOR_EXAMPLES = 10
_EXAMPLES_PER_TASK = 25_000


class Rule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    model: "UrlModel | None" = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule takes precedence; ties go to the longer host, then to ``block``.
    An unmatched URL is blocked if the model's ``block_score`` exceeds ``threshold``. If ``model``
    is omitted, one is trained on the URLs that match a rule.

    A URL that is null or has no ``://`` gets an empty host and path, and is classified by the
    model. Long URLs are not truncated. Duplicate rows get the same verdict, and empty input returns
    no rows. Columns other than ``page_id`` and ``url`` are ignored.
    """
    pages_with_rule = _with_host_and_path(pages.select("page_id", "url")).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    if model is None:
        model = train_url_model(
            pages_with_rule.selectExpr("url", "fit.verdict = 'block' AS blocked")
        )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return model.score(pages_with_rule).select(
        "page_id",
        "host",
        "path",
        F.concat("fit.host", "fit.path").alias("rule"),
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def label_by_host(urls: DataFrame, keywords: Collection[str]) -> DataFrame:
    """Label each ``url`` as ``blocked`` if any word in its host is in the lowercase ``keywords``.

    Keywords provide weak labels when no manual labels exist. A model trained on them relies on URL
    structure, so it also generalizes to hosts that contain none of the keywords.
    """
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    is_blocked = F.arrays_overlap(F.split("host", "[^a-z]+"), keyword_array)
    return _with_host_and_path(urls.select("url")).select(
        "url", is_blocked.alias("blocked")
    )


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its suffix statistics, or only ``prior`` if trained on one class."""

    prior: float
    suffixes: Mapping[str, DataFrame]
    trees: GBTClassificationModel | None

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to rows with ``url``, ``host`` and ``path``.

        An existing ``block_score`` is replaced; all other columns pass through regardless of name.
        """
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.prior))
        input_struct = F.struct("*").alias("given")
        model_input = urls.drop("block_score").select(
            "url", "host", "path", input_struct
        )
        model_input = _with_features(
            model_input.withColumn("fold", F.lit(_FOLDS)), self.suffixes, self.prior
        )
        predictions = self.trees.transform(model_input)
        return predictions.select(
            "given.*", vector_to_array("probability")[1].alias("block_score")
        )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 200_000,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train on rows with ``url`` and a boolean ``blocked``, skipping rows with a null label.

    At most ``max_examples`` distinct examples are sampled by hash. This also limits the size of the
    suffix statistics tables, which are broadcast.
    """
    valid_examples = labelled_urls.filter("blocked IS NOT NULL").selectExpr(
        "url", "double(blocked) AS label"
    )
    sample = _with_host_and_path(
        sample_by_hash(valid_examples.distinct(), max_examples)
    )
    examples = stage(sample.withColumn("fold", F.pmod(F.hash("host"), F.lit(_FOLDS))))
    n_examples, prior = examples.selectExpr(
        "count(*)", "coalesce(avg(label), 0D)"
    ).first()
    if prior in (0, 1):
        return UrlModel(prior, {}, None)

    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS)), F.col("fold"))
    )
    block_rate = (F.sum("label") + _PRIOR_EXAMPLES * prior) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    suffix_stats = {
        name: stage(
            examples.withColumn("fold", other_folds)
            .groupBy(_suffix_hash(name), "fold")
            .agg(
                block_rate.alias(f"{name}_blocked"),
                F.count("*").alias(f"{name}_examples"),
            )
        )
        for name in _SUFFIXES
    }
    training_data = _with_features(examples, suffix_stats, prior).coalesce(
        n_examples // _EXAMPLES_PER_TASK + 1
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    return UrlModel(
        prior, suffix_stats, classifier.fit(training_data.select("features", "label"))
    )


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over ``url``, ``host`` and ``path``, keyed by name."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / F.greatest(F.length(column), F.lit(1))

    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length(query),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_digit_ratio": digit_ratio("host"),
        "path_digit_ratio": digit_ratio("path"),
        "host_entropy": _entropy(F.col("host")),
        "path_entropy": _entropy(F.col("path")),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "host_hyphens": count_matches("host", "-"),
        "hyphens": count_matches("url", "-"),
        "escapes": count_matches("url", "%"),
    }


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = let(F.regexp_extract(url, _URL_PATTERN, 1), ascii_lower)
    return urls.withColumns(
        {"url": url, "host": host, "path": F.regexp_extract(url, _URL_PATTERN, 2)}
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple[int, int, str]:
        return len(rule.host) + len(rule.path), len(rule.host), rule.verdict

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    sorted_rules = [
        F.struct(*map(F.lit, rule))
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rule_array = F.array(*sorted_rules).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return F.get(F.filter(rule_array, matches_url), 0)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - let(probability, lambda p: p * F.log2(p))

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _suffix_hash(name: str) -> Column:
    column, pattern = _SUFFIXES[name]
    return F.xxhash64(F.regexp_extract(column, pattern, 1)).alias(name)


def _with_features(
    urls: DataFrame, suffix_stats: Mapping[str, DataFrame], prior: float
) -> DataFrame:
    features = list(lexical_features().values())
    for name, stats in suffix_stats.items():
        urls = urls.select("*", _suffix_hash(name)).join(
            F.broadcast(stats), [name, "fold"], "left"
        )
        features.append(F.coalesce(f"{name}_blocked", F.lit(prior)))
        features.append(F.coalesce(f"{name}_examples", F.lit(0)))
    return urls.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )
