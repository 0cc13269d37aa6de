"""Predefined corpus jobs that take `(spark, data_dir)` and read tables stored as `<name>.parquet`."""

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import array, literal, project
from panelcast.llm import (
    archive_reader,
    archive_writer,
    chats,
    divergence,
    embeddings,
    infilling,
    jaccard,
    licenses,
    mixing,
    packing,
    repeats,
    toxicity,
)
from panelcast.runtime.workspace import create_scratch_folder

# Target token fractions for high-quality text in each language and low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.13, "low_quality": 0.02}

# Minimum fraction of corpus tokens to retain when downsampling to those weights.
TOKEN_BUDGET = 0.6

# Hold out 20% of the documents from training so that scores can be evaluated against their labels.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: `documents`, `labels`, `pages`, `conversations` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    labels = table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), labels)


def domain_model(spark: SparkSession, data_dir: str) -> mixing.DomainModel:
    """Train a classifier for the domains in `DOMAIN_WEIGHTS` on the documents that have a quality label."""
    docs = table(spark, data_dir, "documents")
    rated = (
        table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .join(docs.select("doc_id", "lang"), "doc_id")
    )
    labels = project(
        rated,
        "doc_id",
        domain="CASE quality WHEN 1 THEN lang WHEN 0 THEN 'low_quality' END",
    )
    return mixing.fit_domains(docs, labels, list(DOMAIN_WEIGHTS))


def training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Build training sequences with their source document and span, token `ids` and checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    pieces = packing.split_into_token_pieces(
        docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    with_checksum = project(
        pieces,
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "ids",
    )
    sequences = packing.bucket_by_length(
        with_checksum if with_ids else with_checksum.drop("ids")
    )
    return project(
        sequences,
        *with_checksum.columns[:-1],
        "sequence_id",
        "0L AS offset",
        "batch",
        *["ids"] * with_ids,
    )


def sequence_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `training_sequences` without the token ids."""
    return training_sequences(docs, tokenizer_dir, with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = toxicity.score_toxicity(
        table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return project(
        scored,
        "doc_id",
        held_out=HOLDOUT_PREDICATE,
        score="score",
        predicted="predicted",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer conversation."""
    return chats.format_chats(table(spark, data_dir, "conversations"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a corpus-sized target mixture."""
    posteriors = mixing.domain_posteriors(
        table(spark, data_dir, "documents"), domain_model(spark, data_dir)
    )
    copy_counts = mixing.sample_copy_counts(
        mixing.fit_rates(posteriors, list(DOMAIN_WEIGHTS.values()))
    )
    posterior_columns = {
        f"p_{name}": f"posteriors[{index}]" for index, name in enumerate(DOMAIN_WEIGHTS)
    }
    top_domain = f"{array(map(literal, DOMAIN_WEIGHTS))}[array_position(posteriors, array_max(posteriors)) - 1]"
    return project(
        copy_counts,
        "doc_id",
        "n_tokens",
        "rate",
        "n_copies",
        domain=top_domain,
        **posterior_columns,
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, keeping the first occurrence, and report the removed spans."""
    cleaned = repeats.remove_duplicate_spans(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start)"
    return project(cleaned, "doc_id", "text", "removed", n_removed_chars=n_removed)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `sequence_manifest` for all documents."""
    return sequence_manifest(table(spark, data_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return jaccard.jaccard_components(table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of exact base phrase matches."""
    base = f"filter(matches, match -> match.template < {len(licenses.BASE_PHRASES)} AND size(match.places) > 0)"
    return project(
        project(
            licenses.scan_licenses(table(spark, data_dir, "documents")), "*", base=base
        ),
        "doc_id",
        "n_words",
        n_base="bigint(size(flatten(base.places)))",
        first_word="bigint(array_min(flatten(base.places)))",
        last_word="bigint(array_max(flatten(base.places)))",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(labels, ',')",
        score="score",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster for each embedding."""
    return embeddings.embedding_components(table(spark, data_dir, "embeddings"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the example and its restored text."""
    examples = infilling.fill_in_middle(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return project(
        infilling.restore_text(examples),
        *("doc_id", "n_chars AS n", "form", "prefix_chars", "middle_chars"),
        output_sha256="sha2(output, 256)",
        restored_sha256="sha2(text, 256)",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's vocabulary divergence from same-language sources and its top ten overrepresented terms."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the packages back and return their record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    archive_writer.write_packages(table(spark, data_dir, "pages"), archive_dir)
    payload_bytes = "if(problem IS NULL, bigint(length(payload)), raise_error(problem)) AS payload_bytes"
    records = archive_reader.read_archives(spark, archive_dir)
    return project(
        records, "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )
