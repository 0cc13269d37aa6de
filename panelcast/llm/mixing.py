"""Sampling rates that rebalance a corpus to a target domain mixture when document domains are uncertain.

A naive Bayes classifier is trained on a labelled table and assigns domain posteriors to each document. Projected
gradient descent then fits one rate per document so that each domain's expected token count meets its target.
Everything runs as DataFrame operations; only a few aggregates per domain are collected to the driver.
"""

from collections.abc import Sequence
from itertools import count
from math import isfinite, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelcast.functions.expressions import aggregate, array, literal, is_in, project
from panelcast.llm.groups import bounded_sample, hint_hash_join_if_small, uniform
from panelcast.runtime.workspace import materialize, temporary_tables

N_TERMS = 2**16

# Line search step sizes, all evaluated in each pass. Size 1 always descends; larger ones help when domains overlap.
_STEP_LENGTHS = (1, 2, 4, 16, 64, 256)
_STEPS_PER_TABLE = 8


class DomainModel(NamedTuple):
    """A naive Bayes model: domains, log priors, and up to `N_TERMS` rows of `term` and `log_likelihoods`."""

    domains: list[str]
    log_priors: list[float]
    terms: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 20_000,
) -> DomainModel:
    """Train a classifier for `domains` on the `text` of the `docs` whose `doc_id` has a `domain` in `labels`.

    At most `max_examples` labelled documents are sampled by id hash. Null and unknown domains are ignored. If a
    document has several labels, the first in sort order is used. A domain with no examples gets zero probability,
    unless there are no examples at all, in which case the priors are uniform.
    """
    valid_labels = labels.filter(f"doc_id IS NOT NULL AND {is_in('domain', domains)}")
    predicates = [f"domain = {literal(name)}" for name in domains]
    with temporary_tables(docs.sparkSession, "domains") as store:
        sample = bounded_sample(
            store(aggregate(valid_labels, "doc_id", domain="min(domain)")),
            "doc_id",
            max_examples,
        )
        examples = docs.select("doc_id", "text").join(
            broadcast(store(sample)), "doc_id"
        )
        priors = [
            f"if(count(*) = 0, 0, coalesce(ln(count_if({pred})), double('-inf')))"
            for pred in predicates
        ]
        occurrences = _explode_hashed_terms(examples, "domain").filter(
            "term IS NOT NULL"
        )
        counts = store(
            aggregate(
                occurrences, "term", n=array(f"count_if({pred})" for pred in predicates)
            )
        )
        totals = counts.selectExpr(
            *(f"coalesce(sum(n[{k}] + 1), 1)" for k in range(len(domains)))
        ).first()
        likelihoods = array(
            f"ln((n[{k}] + 1) / {total})" for k, total in enumerate(totals)
        )
        terms = materialize(
            project(counts, "term", log_likelihoods=likelihoods), "domain-terms"
        )
        return DomainModel(
            list(domains), list(examples.selectExpr(*priors).first()), terms
        )


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return `n_tokens` (the word count) and `posteriors` (in the model's domain order) for each `doc_id`.

    Log-likelihoods are divided by the square root of the length, because words are not independent and naive Bayes
    would otherwise be overconfident. Null and empty texts get the priors. Rows with the same id are combined into
    one document, and rows with a null id are dropped. Texts are never truncated, and other columns are ignored.
    """
    indexes = range(len(model.domains))
    terms = _explode_hashed_terms(docs.filter("doc_id IS NOT NULL"), "doc_id").join(
        broadcast(model.terms), "term", "left"
    )
    log_likelihood_sums = {
        f"evidence_{k}": f"sum(coalesce(log_likelihoods[{k}], 0))" for k in indexes
    }
    totals = aggregate(terms, "doc_id", n_tokens="count(term)", **log_likelihood_sums)
    logits = array(
        f"double('{model.log_priors[k]}') + evidence_{k} / sqrt(n_tokens + 1)"
        for k in indexes
    )
    scored = project(totals, "doc_id", "n_tokens", logits=logits)
    odds = project(
        scored,
        "doc_id",
        "n_tokens",
        odds="transform(logits, x -> exp(x - array_max(logits)))",
    )
    posteriors = "transform(odds, x -> x / aggregate(odds, 0D, (a, b) -> a + b))"
    return project(odds, "doc_id", "n_tokens", posteriors=posteriors)


def fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    size: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    budget: float = 0.5,
) -> DataFrame:
    """Add a sampling `rate` (expected copies, from 0 to `max_rate`) to the output of `domain_posteriors`.

    The target mixture has `size` times the corpus token count, allocated by `weights`. The rates minimise the
    squared errors between expected and target token counts, each divided by the domain's available tokens. Rates
    are initialised uniformly, so documents with equal posteriors get equal rates. Descent stops when the relative
    error is within `tolerance` or plateaus, in which case an underrepresented domain may miss its target. Empty
    input returns no rows.

    If `size` is None, the target is the largest mixture that the limiting domain supports at `max_rate`, but at
    least `budget` times the corpus. To reach that minimum, scarce domains are sampled at `max_rate` and the others
    cover the deficit. Use `compute_domain_shortfalls` to measure it.
    """
    numeric_args = (*weights, size or 0, max_rate, budget)
    if not (
        all(isfinite(x) and x >= 0 for x in numeric_args)
        and sum(weights) > 0
        and tolerance > 0
    ):
        raise ValueError(
            "Weights, sizes and max_rate must not be negative, and tolerance and some weight positive"
        )

    with temporary_tables(posteriors.sparkSession, "rates") as store:
        docs = store(posteriors.select("doc_id", "n_tokens", "posteriors"))
        (supply,) = _expected_tokens(docs, len(weights), ["1"])
        if size is None:
            targets = _allocate_token_budget(
                [max_rate * tokens for tokens in supply], weights, budget * sum(supply)
            )
            size = sum(targets) / sum(supply) if sum(supply) else 1
        else:
            targets = [size * sum(supply) * weight / sum(weights) for weight in weights]
        initial_rate = float(min(size, max_rate))
        docs, objective = project(docs, "*", rate=literal(initial_rate)), _TokenTargets(
            supply, targets
        )
        totals = [initial_rate * tokens for tokens in supply]
        for iteration in count(1):
            if (loss := objective.misfit(totals)) <= tolerance:
                break
            gradient = " + ".join(
                f"posteriors[{k}] * {literal(err)}"
                for k, err in enumerate(objective.excess(totals))
            )
            updates = [
                f"least(greatest(rate - {step} * ({gradient}), 0), {max_rate})"
                for step in _STEP_LENGTHS
            ]
            candidates = zip(
                updates, _expected_tokens(docs, len(weights), updates), strict=True
            )
            best_update, totals = min(
                candidates, key=lambda candidate: objective.misfit(candidate[1])
            )
            docs = docs.withColumn("rate", expr(best_update))
            if objective.misfit(totals) > (1 - tolerance) * loss:
                break
            if iteration % _STEPS_PER_TABLE == 0:
                docs = store(docs)
        return materialize(docs, "rates")


def compute_domain_shortfalls(
    rates: DataFrame, weights: Sequence[float]
) -> list[float]:
    """Return how far each domain falls below its target under `rates`, as a fraction of the mixture."""
    (totals,) = _expected_tokens(rates, len(weights), ["rate"])
    deficits = (
        weight / sum(weights) * sum(totals) - total
        for weight, total in zip(weights, totals, strict=True)
    )
    return [max(deficit, 0) / max(sum(totals), 1) for deficit in deficits]


def sample_copy_counts(rates: DataFrame, seed: int = 42) -> DataFrame:
    """Add `n_copies` by stochastically rounding `rate`. The result is unbiased and reproducible for a given seed."""
    return rates.withColumn(
        "n_copies", expr(f"int(floor(rate + {uniform('doc_id', str(seed))}))")
    )


def resample(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of `docs` `n_copies` times, joining on `doc_id`. Rows without a count are dropped."""
    counts = hint_hash_join_if_small(copy_counts.select("doc_id", "n_copies"))
    with_counts = project(docs, "doc_id", original="struct(*)").join(counts, "doc_id")
    return with_counts.selectExpr("inline(array_repeat(original, n_copies))")


class _TokenTargets(NamedTuple):
    """Available and target token counts per domain. Empty domains cannot be resampled, so they add no error."""

    supply: Sequence[float]
    targets: Sequence[float]

    def excess(self, totals: Sequence[float]) -> list[float]:
        per_domain = zip(totals, self.targets, self.supply, strict=True)
        return [
            (total - target) / tokens if tokens >= 1 else 0.0
            for total, target, tokens in per_domain
        ]

    def misfit(self, totals: Sequence[float]) -> float:
        squared_error = sum(
            err**2 * tokens
            for err, tokens in zip(self.excess(totals), self.supply, strict=True)
        )
        return sqrt(squared_error / max(sum(self.supply), 1))


def _allocate_token_budget(
    available: Sequence[float], weights: Sequence[float], budget: float
) -> list[float]:
    """Allocate tokens by weight until one domain is exhausted, then scale up the rest until `budget` is met."""
    domains = [
        (tokens / weight, tokens, weight)
        for tokens, weight in zip(available, weights, strict=True)
        if weight
    ]
    limits, sizes, shares = zip(*sorted(domains), strict=True)
    scale = max(
        limits[0],
        *((budget - sum(sizes[:k])) / sum(shares[k:]) for k in range(len(domains))),
    )
    return [
        min(tokens, scale * weight)
        for tokens, weight in zip(available, weights, strict=True)
    ]


def _expected_tokens(
    docs: DataFrame, n_domains: int, rate_exprs: Sequence[str]
) -> list[list[float]]:
    """Compute the expected token count per domain for each rate expression in a single pass."""
    exploded = docs.selectExpr(
        "n_tokens", "posteriors", f"posexplode({array(rate_exprs)}) AS (attempt, rate)"
    )
    sums = array(f"sum(rate * n_tokens * posteriors[{k}])" for k in range(n_domains))
    totals = dict(aggregate(exploded, "attempt", totals=sums).collect())
    return [totals.get(index, [0.0] * n_domains) for index in range(len(rate_exprs))]


def _explode_hashed_terms(docs: DataFrame, key: str) -> DataFrame:
    """Explode each text into one row per word with its hashed `term`. Texts without words yield a null term."""
    words = project(docs, key, word=r"explode_outer(split(lower(text), '\\s+'))")
    return project(
        words, key, term=f"if(word != '', pmod(xxhash64(word), {N_TERMS}), NULL)"
    )
