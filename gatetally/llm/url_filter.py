"""Allow or block URLs with rules and logistic regression, using only DataFrame operations.

The features are hashed character n-grams of the host and path, so a model trained on a small
labelled dataset generalises to hosts that are not yet on any list.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, with_column_evaluated_once
from gatetally.llm.corpus import text_or_empty
from gatetally.storage import cached

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


def url_host(url: ColumnOrName = "url") -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lower-casing A-Z; empty if absent."""
    host = F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName = "url") -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket, followed by the intercept."""

    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_buckets: int = 1 << 15,
        max_iter: int = 15,
        l2_penalty: float = 1e-3,
    ) -> UrlModel:
        """Train on rows of ``url`` and ``blocked`` using gradient descent with Barzilai-Borwein step sizes.

        Gradients are aggregated in Spark, so only one value per weight is collected, regardless of input size.
        Unlabelled rows are skipped and duplicates are kept. With no training rows, all scores are 0.5.
        """
        features_df = labelled_df.filter(F.col("blocked").isNotNull()).select(
            F.col("blocked").cast("double").alias("label"),
            _hash_ngram_features(url_host(), url_path(), num_buckets).alias("features"),
        )
        with cached(features_df) as examples:
            num_examples = examples.count()
            weights, step_size = [0.0] * (num_buckets + 1), 1.0
            gradient = cls(weights)._gradient(examples, num_examples, l2_penalty)
            best = math.hypot(*gradient), weights
            for _ in range(max_iter):
                weights = [
                    weight - step_size * grad
                    for weight, grad in zip(weights, gradient, strict=True)
                ]
                prev_gradient, gradient = gradient, cls(weights)._gradient(
                    examples, num_examples, l2_penalty
                )
                # Convergence is fast but not monotonic, so keep the weights with the smallest gradient norm.
                best = min(best, (math.hypot(*gradient), weights))
                curvature = sum(
                    old * (old - new)
                    for old, new in zip(prev_gradient, gradient, strict=True)
                )
                if curvature <= 0:
                    break
                step_size *= math.hypot(*prev_gradient) ** 2 / curvature
        return cls(best[1])

    def score(self, features: Column) -> Column:
        """Return the probability that a URL with these feature buckets should be blocked."""
        # Constant-folded into a single array literal before the job starts.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        weight_sum = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (
            1 + F.exp(-weight_sum * _feature_value(features) - self.weights[-1])
        )

    def _gradient(
        self, examples: DataFrame, num_examples: int, l2_penalty: float
    ) -> list[float]:
        features = F.col("features")
        intercept_index = len(self.weights) - 1
        feature_value = F.when(F.col("bucket") == intercept_index, 1.0).otherwise(
            F.col("value")
        )
        gradient_sums_df = (
            with_column_evaluated_once(
                examples, "error", self.score(features) - F.col("label")
            )
            .withColumn("value", _feature_value(features))
            .withColumn("bucket", F.explode(F.array_append(features, intercept_index)))
            .groupBy("bucket")
            .agg(F.sum(F.col("error") * feature_value))
        )
        gradient = [l2_penalty * weight for weight in self.weights]
        for bucket, gradient_sum in gradient_sums_df.collect():
            gradient[bucket] += gradient_sum / num_examples
        return gradient


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``, without a shuffle.

    ``rules`` maps a host and path prefix, such as ``example.com/ads/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains. The longest matching rule takes precedence, and ties go to
    the first one listed. If no rule matches, the URL is blocked when its score exceeds ``threshold``.

    A NULL or empty URL, or one without ``://``, has an empty host and path and is scored by the intercept.
    Long URLs are not truncated, and duplicate rows get the same verdict. Other columns pass through unless
    they share a name with an added column. Empty input produces empty output.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    rule_matches = [
        F.when(_matches_rule(pattern, host, path), pattern)
        for pattern in sorted(rules, key=len, reverse=True)
    ]
    rule_verdicts = [
        F.when(rule == pattern, verdict) for pattern, verdict in rules.items()
    ]
    parsed_df = pages.withColumns({"host": url_host(), "path": url_path()})
    # Store the features temporarily in block_score to avoid overwriting any other input column.
    return (
        with_column_evaluated_once(
            parsed_df,
            "block_score",
            _hash_ngram_features(host, path, len(model.weights) - 1),
        )
        .withColumn("block_score", model.score(F.col("block_score")))
        .withColumn("rule", F.coalesce(*rule_matches, F.lit(None).cast("string")))
        .withColumn(
            "verdict",
            F.coalesce(
                *rule_verdicts,
                F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW),
            ),
        )
    )


def _matches_rule(rule: str, host: Column, path: Column) -> Column:
    domain, slash, path_prefix = rule.partition("/")
    return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
        slash + path_prefix
    )


def _hash_ngram_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every character n-gram, using separate namespaces for host and path."""

    def hash_ngrams(text: Column, namespace: str) -> Column:
        ngrams = F.concat(
            *(
                F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"))
                for size in _NGRAM_SIZES
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(num_buckets)),
        )

    return F.concat(
        hash_ngrams(F.concat(F.lit("."), host, F.lit(".")), "host"),
        hash_ngrams(F.lower(path), "path"),
    )


def _feature_value(features: Column) -> Column:
    """Return the per-n-gram value that scales a feature vector to roughly unit norm, regardless of URL length."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))
