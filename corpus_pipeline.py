"""Pipeline that turns raw documents into training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the table directory. Models are trained on the
labelled documents in that directory. All stages but the last preserve their input columns. Null texts are treated
as empty, empty input produces empty output, and each operator documents how it handles other edge cases.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelcast.functions.expressions import project
from panelcast.llm import jaccard, mixing, queries, repeats, toxicity
from panelcast.runtime.workspace import materialize, temporary_tables

logger = logging.getLogger(__name__)

# Log a warning when a domain's shortfall exceeds this fraction of the mix.
SHORTFALL_WARNING_THRESHOLD = 0.005


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity model."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of exact or near duplicates, and deduplicate repeated rows."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, update `n_chars`, and drop documents that become blank as a result."""
    deduplicated_df = repeats.remove_duplicate_spans(
        project(docs, "doc_id", "text", row="struct(* EXCEPT (text))")
    )
    filtered_df = deduplicated_df.filter(r"size(removed) = 0 OR text RLIKE r'\S'")
    updated_columns = {
        "text": col("text"),
        "n_chars": expr("if(size(removed) = 0, row.n_chars, length(text))"),
    }
    return filtered_df.select(
        [
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample, without replacement, that matches each domain's target token share.

    The sample never shrinks below the token budget: a domain with too little data misses its target share
    instead, and a warning is logged. Rows with a null id are dropped.
    """
    posteriors = mixing.domain_posteriors(docs, queries.domain_model(spark, sf_dir))
    weights = list(queries.DOMAIN_WEIGHTS.values())
    rates = mixing.fit_rates(
        posteriors, weights, size=None, max_rate=1.0, budget=queries.TOKEN_BUDGET
    )
    for domain, shortfall in zip(
        queries.DOMAIN_WEIGHTS,
        mixing.compute_domain_shortfalls(rates, weights),
        strict=True,
    ):
        if shortfall > SHORTFALL_WARNING_THRESHOLD:
            logger.warning(
                "The domain %s falls short of its share by %.1f%% of the mix",
                domain,
                100 * shortfall,
            )
    return mixing.resample(docs, mixing.sample_copy_counts(rates))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences of token ids with power-of-two lengths."""
    return queries.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with temporary_tables(spark, "corpus") as write_temp_table:
        for _, stage in upstream_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
