"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a short vector of latent factors. The dot product of two terms' factors is their interaction weight,
so an insult combined with a group's name can score high even if neither does alone. A group lasso penalty shrinks
a term's factors towards zero unless it takes part in such an interaction.

Training runs on Spark. One pass counts terms by label and selects those that also get a linear weight. Shards of
the training examples are then fitted in parallel, and their parameters are averaged after each round.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr

from panelcast.functions.expressions import aggregate, literal, project
from panelcast.llm.groups import bounded_sample
from panelcast.llm.words import (
    TEXT_EXPR,
    split_bytes,
    hash_strings,
    configure_arrow_batch_size,
    normalise,
    lookup_indices,
    find_run_boundaries,
    iter_slices,
    split_batches,
    split_words,
)
from panelcast.runtime.workspace import temporary_folder, temporary_tables
from panelcast.sources.buckets import BucketSpec

THRESHOLD = 0.5

# Terms without a linear weight are hashed into this many factor buckets.
N_BUCKETS = 2**17

# Each feature entry is packed into 32 bits: the parameter row in the low bits and a count, capped at 4,095, above it.
_ROW_BITS = 20

# Scale of the initial factors. The group lasso penalty is smoothed below this magnitude.
_FACTOR_INIT_SCALE = 0.01

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_STEM_LENGTH = 5

# Term frequency saturation and document length normalisation, using the standard BM25 constants.
_SATURATION = 1.2
_LENGTH_WEIGHT = 0.75
_TYPICAL_WORDS = 300

# Critical value of the G-test for independence of term and label at p = 0.001.
_G_TEST_THRESHOLD = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    At most `max_examples` labelled documents are sampled by id hash. At most `max_terms` terms that are individually
    associated with the label get a linear weight. Penalties are relative to the loss summed over all examples. Toxic
    examples have class weight `toxic_weight`, since a false negative costs more than a false positive.
    `term_penalty` is warmed up gradually so that interactions can be learned first.
    """

    max_examples: int = 200_000
    max_terms: int = 16_384
    n_factors: int = 4
    shard_rows: int = 10_000
    n_rounds: int = 3
    n_steps: int = 200
    batch_rows: int = 256
    rate: float = 0.1
    factor_rate: float = 0.02
    weight_penalty: float = 0.5
    factor_penalty: float = 5.0
    term_penalty: float = 60.0
    toxic_weight: float = 3.0
    seed: int = 42


class ToxicityModel(NamedTuple):
    """Model parameters: one row of linear weight and factors for each sorted term, each hash bucket and the intercept."""

    terms: np.ndarray
    parameters: np.ndarray


class _SparseFeatures(NamedTuple):
    """A CSR matrix in which row `i` spans `bounds[i]:bounds[i + 1]`. No row is empty."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` of the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null ids and labels are ignored, and null text is treated as empty. A document is toxic if any of its labels is 1,
    and duplicate documents count as separate examples. With no examples, every text scores just below 0.5.
    """
    if config.max_terms + N_BUCKETS >= 2**_ROW_BITS:
        raise ValueError(f"max_terms must be below {2**_ROW_BITS - N_BUCKETS}")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    with temporary_tables(spark, "toxicity") as materialise, temporary_folder(
        spark, "examples"
    ) as folder:
        sample = bounded_sample(
            aggregate(valid_labels, "doc_id", label="int(max(toxic))"),
            "doc_id",
            config.max_examples,
        )
        texts = project(docs, "doc_id", text=TEXT_EXPR).join(
            broadcast(materialise(sample)), "doc_id"
        )
        n_examples, n_toxic = aggregate(
            texts, n_examples="count(*)", n_toxic="count_if(label = 1)"
        ).first()
        prior = (n_toxic + 0.9) / (n_examples + 2)
        if n_toxic in (0, n_examples):
            return ToxicityModel(
                np.empty(0, np.int64), _init_parameters(0, prior, config)[:, :1]
            )

        partial_counts = texts.mapInArrow(
            _count_terms, "term long, n_docs long, n_toxic long"
        )
        counts = materialise(
            aggregate(
                partial_counts, "term", n_docs="sum(n_docs)", n_toxic="sum(n_toxic)"
            )
        )
        terms = _select_terms(counts, prior, config)
        keyed = project(texts, "text", "label", key="xxhash64(doc_id, text)")
        schema = "key long, label int, n_words long, entries binary"
        encoded = keyed.mapInArrow(partial(_encode, terms), schema)
        n_shards = ceil(n_examples / config.shard_rows)
        # Bucketing avoids a shuffle in each round. Extra buckets make it unlikely that shards share a task.
        bucket_spec = BucketSpec(8 * n_shards, "shard", ["shard"])
        shards = bucket_spec.write(
            bucket_spec.arrange(project(encoded, "*", shard=f"pmod(key, {n_shards})")),
            f"{folder}/rows",
        )

        parameters = _init_parameters(len(terms), prior, config)
        for round_number in range(config.n_rounds):
            parameters = _fit_round(
                shards, parameters, round_number, n_examples, config
            )
        return ToxicityModel(terms, parameters)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns `score` (0 to 1) and `predicted` (1 if `score >= THRESHOLD`).

    The score depends only on the full `text`, so identical texts score the same. Null text is treated as empty.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [
            _forward(model.parameters, _extract_features(texts[rows], model.terms))[0]
            for rows in iter_slices(texts)
        ]
        return pa.array(np.concatenate(parts))

    configure_arrow_batch_size(docs.sparkSession)
    scored = docs.withColumn("score", score(expr(TEXT_EXPR)))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below `THRESHOLD`, with their columns unchanged."""
    scored = score_toxicity(project(docs, "text", original="struct(*)"), model)
    return scored.filter("predicted = 0").select("original.*")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index and vocabulary code, and the 32-bit word and stem hashes for each code."""
    words = split_words(texts, _SEPARATORS)
    normalised = normalise(words.vocabulary)
    stems = pc.utf8_slice_codeunits(normalised, 0, _STEM_LENGTH).dictionary_encode()
    hashes = [
        hash_strings(normalised) >> 32,
        (hash_strings(stems.dictionary) & 0xFFFFFFFF)[stems.indices.to_numpy()],
    ]
    return words.owners, words.codes, np.stack(hashes).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, codes, hashes = _extract_terms(batch["text"])
        postings = np.sort((hashes[:, codes] << 31 | row_indices).ravel())
        postings = postings[find_run_boundaries(postings)[:-1]]
        bounds = find_run_boundaries(postings >> 31)
        labels = batch["label"].to_numpy().astype(np.int64)[postings & (2**31 - 1)]
        n_toxic = np.add.reduceat(labels, bounds[:-1])
        yield pa.record_batch(
            {
                "term": postings[bounds[:-1]] >> 31,
                "n_docs": np.diff(bounds),
                "n_toxic": n_toxic,
            }
        )


def _select_terms(
    counts: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    def build_g_term(observed: str, class_prior: float) -> str:
        return f"if({observed} = 0, 0, {observed} * ln({observed} / (n_docs * {literal(class_prior)})))"

    g_statistic = f"2 * ({build_g_term('n_toxic', prior)} + {build_g_term('(n_docs - n_toxic)', 1 - prior)})"
    significant_terms = project(counts, "term", g=g_statistic).filter(
        f"g > {_G_TEST_THRESHOLD}"
    )
    return np.sort(
        significant_terms.orderBy(desc("g"), "term")
        .limit(config.max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _build_count_matrix(
    texts: pa.Array, terms: np.ndarray
) -> tuple[_SparseFeatures, np.ndarray]:
    """Return the sparse feature counts and word count of each text. The intercept is the last entry in each row."""
    row_indices, codes, hashes = _extract_terms(texts)
    term_indices = lookup_indices(terms, hashes.ravel()).reshape(hashes.shape)
    columns = np.where(term_indices < 0, len(terms) + hashes % N_BUCKETS, term_indices)[
        :, codes
    ]
    occurrences = np.append(
        row_indices << 32 | columns,
        np.arange(len(texts)) << 32 | len(terms) + N_BUCKETS,
    )
    cells, counts = np.unique(occurrences, return_counts=True)
    return _SparseFeatures(
        find_run_boundaries(cells >> 32), cells & 0xFFFFFFFF, counts
    ), np.bincount(row_indices, minlength=len(texts))


def _weight_counts(
    count_matrix: _SparseFeatures, n_words: np.ndarray
) -> _SparseFeatures:
    length_norms = (
        _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * n_words / _TYPICAL_WORDS)
    ).astype(np.float32)
    counts = count_matrix.values.astype(np.float32)
    values = (
        counts
        * (_SATURATION + 1)
        / (counts + np.repeat(length_norms, np.diff(count_matrix.bounds)))
    )
    values[count_matrix.bounds[1:] - 1] = 1
    return count_matrix._replace(values=values)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> _SparseFeatures:
    return _weight_counts(*_build_count_matrix(texts, terms))


def _encode(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        (bounds, columns, counts), n_words = _build_count_matrix(batch["text"], terms)
        packed = (
            np.minimum(counts, 2 ** (32 - _ROW_BITS) - 1) << _ROW_BITS | columns
        ).astype(np.uint32)
        entries = split_bytes(packed.view(np.uint8), bounds * packed.itemsize).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "label": batch["label"],
                "n_words": n_words,
                "entries": entries,
            }
        )


def _init_parameters(n_terms: int, prior: float, config: TrainingConfig) -> np.ndarray:
    parameters = np.zeros(
        (n_terms + N_BUCKETS + 1, 1 + config.n_factors), np.float32, order="F"
    )
    parameters[:-1, 1:] = np.random.default_rng(config.seed).normal(
        0, _FACTOR_INIT_SCALE, parameters[:-1, 1:].shape
    )
    parameters[-1, 0] = np.log(prior / (1 - prior))
    return parameters


def _forward(
    parameters: np.ndarray, features: _SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's probability and, for each factor and entry, the sum over the row's other entries."""
    starts = features.bounds[:-1]
    scaled = (
        np.ascontiguousarray(parameters.T).take(features.columns, axis=1)
        * features.values
    )
    other_sums = (
        np.repeat(
            np.add.reduceat(scaled[1:], starts, axis=1),
            np.diff(features.bounds),
            axis=1,
        )
        - scaled[1:]
    )
    logits = np.add.reduceat(
        scaled[0] + (scaled[1:] * other_sums).sum(axis=0) / 2, starts
    )
    return np.exp(-np.logaddexp(0, -logits)), other_sums


def _fit_round(
    shards: DataFrame,
    parameters: np.ndarray,
    round_number: int,
    n_examples: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Run one training round on each shard and return the averaged parameters.

    Each shard fits only the parameter rows its examples use, since regularisation would drive the rest to 0.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(shard["key"]).to_numpy()
        labels, n_words = (shard[name].to_numpy() for name in ("label", "n_words"))
        entries = [
            np.frombuffer(packed.as_buffer(), np.uint32) for packed in shard["entries"]
        ]
        is_active = np.zeros(len(parameters), bool)
        for example_entries in entries:
            is_active[example_entries % 2**_ROW_BITS] = True
        active_rows = np.flatnonzero(is_active)
        local_indices = np.cumsum(is_active) - 1

        def sample_batch(
            rng: np.random.Generator,
        ) -> tuple[_SparseFeatures, np.ndarray]:
            batch_indices = rng.choice(
                order, min(len(order), config.batch_rows), replace=False
            )
            packed = np.concatenate([entries[i] for i in batch_indices])
            bounds = np.cumsum([0, *(len(entries[i]) for i in batch_indices)])
            count_matrix = _SparseFeatures(
                bounds,
                local_indices.take(packed & 2**_ROW_BITS - 1),
                packed >> _ROW_BITS,
            )
            return (
                _weight_counts(count_matrix, n_words[batch_indices]),
                labels[batch_indices],
            )

        fitted = np.zeros_like(parameters)
        row_masks = (
            active_rows < len(parameters) - N_BUCKETS - 1,
            active_rows == len(parameters) - 1,
        )
        fitted[active_rows] = _run_adam(
            np.asfortranarray(parameters[active_rows]),
            row_masks,
            sample_batch,
            round_number,
            n_examples,
            config,
        )
        return pa.table(
            {"shard": [shard["shard"][0].as_py()], "model": [fitted.ravel()]}
        )

    # A single partition is safe: there is one model per shard, and `max_examples` bounds the shard count.
    models = (
        shards.groupBy("shard")
        .applyInArrow(fit_shard, "shard long, model array<float>")
        .repartition(1)
    )
    mean = pc.list_flatten(
        models.mapInArrow(_average_parameters, "model array<float>").toArrow()["model"]
    )
    return np.asfortranarray(mean.to_numpy().reshape(parameters.shape))


def _run_adam(
    parameters: np.ndarray,
    row_masks: tuple[np.ndarray, np.ndarray],
    sample_batch: Callable[[np.random.Generator], tuple[_SparseFeatures, np.ndarray]],
    round_number: int,
    n_examples: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Run mini-batch Adam on the logistic loss, decaying the learning rate linearly to zero across all rounds."""
    has_weight, is_intercept = row_masks
    learning_rates = np.empty_like(parameters)
    learning_rates[:, 0], learning_rates[:, 1:] = (
        config.rate * (has_weight | is_intercept),
        config.factor_rate * ~is_intercept[:, None],
    )
    rng = np.random.default_rng([config.seed, round_number])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.n_steps + 1):
        gradient = _loss_gradient(parameters, *sample_batch(rng), config.toxic_weight)
        progress = (round_number + (step - 1) / config.n_steps) / config.n_rounds
        factor_norms = (
            np.linalg.norm(parameters[:, 1:], axis=1, keepdims=True)
            + _FACTOR_INIT_SCALE
        )
        shrinkage = (
            config.factor_penalty
            + config.term_penalty * min(2 * progress, 1) / factor_norms
        )
        gradient[:, 1:] += shrinkage / n_examples * parameters[:, 1:]
        gradient[:, 0] += (
            config.weight_penalty / n_examples * np.sign(parameters[:, 0]) * has_weight
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            learning_rates
            * (1 - progress)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return parameters


def _average_parameters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    models = pa.Table.from_batches(batches).sort_by("shard")
    yield pa.record_batch(
        {
            "model": [
                pc.list_flatten(models["model"])
                .to_numpy()
                .reshape(len(models), -1)
                .mean(0)
            ]
        }
    )


def _loss_gradient(
    parameters: np.ndarray,
    features: _SparseFeatures,
    labels: np.ndarray,
    toxic_weight: float,
) -> np.ndarray:
    scores, other_sums = _forward(parameters, features)
    errors = np.where(labels, toxic_weight * (scores - 1), scores) / len(labels)
    linear_grads = np.repeat(errors, np.diff(features.bounds)) * features.values
    gradients = [
        np.bincount(features.columns, row, len(parameters))
        for row in (linear_grads, *linear_grads * other_sums)
    ]
    return np.array(gradients, np.float32).T
