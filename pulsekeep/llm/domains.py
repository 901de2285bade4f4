"""A naive Bayes classifier for text domains, fitted and applied with DataFrame functions."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.columns import eval_once, with_struct_fields

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """The log prior of each domain and its log likelihood for each word hash bucket."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[tuple[float, ...], ...]


def fit_domain_classifier(
    examples: DataFrame, domains: Collection[str], buckets: int = 4096
) -> DomainClassifier:
    """Fit a classifier on `text` and `domain` columns, hashing words into `buckets` features.

    Examples with a null or unlisted domain are ignored, and domains without words are dropped.
    """
    # An extra bucket at the end counts the examples, for the priors.
    bucket_ids = F.array_append(_hash_words(_words(), buckets), buckets)
    bucket_counts = (
        examples.filter(F.col("domain").isin(list(domains)))
        .select("domain", F.explode(bucket_ids).alias("cell"))
        .groupBy("domain", "cell")
        .count()
    )
    domain_counts = {domain: [0] * (buckets + 1) for domain in sorted(domains)}
    for domain, bucket, count in bucket_counts.collect():
        domain_counts[domain][bucket] = count
    domain_counts = {
        domain: counts for domain, counts in domain_counts.items() if any(counts[:-1])
    }
    return DomainClassifier(
        tuple(domain_counts),
        _smoothed_log_probs([counts[-1] for counts in domain_counts.values()]),
        tuple(_smoothed_log_probs(counts[:-1]) for counts in domain_counts.values()),
    )


def with_memberships(
    docs: DataFrame, classifier: DomainClassifier, evidence_words: int = 8
) -> DataFrame:
    """Add `n_tokens` (split on ASCII whitespace) and `memberships` (domain to probability).

    Naive Bayes is overconfident on long texts. All words are scored, but the log likelihood is
    scaled to count as at most `evidence_words` independent words, so a text that mixes two domains
    has partial membership in both. A null or empty text gets the priors. Existing columns with
    the same names are overwritten.
    """

    def log_score(
        bucket_ids: Column, log_prior: float, log_likelihoods: Sequence[float]
    ) -> Column:
        weights = F.split(
            F.lit(",".join(f"{value:.4f}" for value in log_likelihoods)), ","
        )
        weights = weights.cast("array<double>")
        total = F.aggregate(
            bucket_ids, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return log_prior + total * evidence_words / F.greatest(
            F.size(bucket_ids), F.lit(evidence_words)
        )

    def classify(bucket_ids: Column) -> Column:
        domain_params = zip(classifier.log_priors, classifier.log_likelihoods)
        scores = F.array(
            *[log_score(bucket_ids, *params) for params in domain_params]
        ).cast("array<double>")
        domain_names = F.lit(list(classifier.domains)).cast("array<string>")
        return F.struct(
            F.size(bucket_ids).cast("bigint").alias("n_tokens"),
            F.map_from_arrays(domain_names, eval_once(scores, _softmax)).alias(
                "memberships"
            ),
        )

    buckets = max(map(len, classifier.log_likelihoods), default=1)
    return with_struct_fields(docs, eval_once(_hash_words(_words(), buckets), classify))


def _words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)


def _hash_words(words: Column, buckets: int) -> Column:
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(buckets)))


def _smoothed_log_probs(counts: Sequence[int]) -> tuple[float, ...]:
    total = sum(counts) + _SMOOTHING * len(counts)
    return tuple(math.log((count + _SMOOTHING) / total) for count in counts)


def _softmax(scores: Column) -> Column:
    def to_probability(score: Column) -> Column:
        return 1 / F.aggregate(
            scores, F.lit(0.0), lambda acc, other: acc + F.exp(other - score)
        )

    return F.transform(scores, to_probability)
