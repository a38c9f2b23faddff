"""Queries that run each corpus operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from fleetweave.llm.dedup.embeddings import find_similar_embeddings
from fleetweave.llm.dedup.minhash import find_near_duplicates
from fleetweave.llm.dedup.passages import find_repeated_passages
from fleetweave.llm.filters.domains import train_domain_classifier
from fleetweave.llm.filters.language import identify_languages, train_language_profiles
from fleetweave.llm.filters.mixing import fit_mixture
from fleetweave.llm.filters.quality import assess_quality
from fleetweave.llm.tables import CorpusTables
from fleetweave.llm.tokens.packing import pack_documents
from fleetweave.llm.tokens.store import read_token_files, write_token_files
from fleetweave.llm.tokens.tokenizer import resolve_tokenizer_path
from fleetweave.llm.web.templates import extract_main_text
from fleetweave.storage.scratch import new_scratch_path

GRADE_WEIGHTS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each piece."""
    docs = CorpusTables(spark, sf_dir).documents
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    ).placements


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate passage stats (200+ bytes) and a hash of the retained text."""
    passages_df = find_repeated_passages(
        CorpusTables(spark, sf_dir).documents.select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return passages_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_index(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to token files, then decode the files into a per-document index."""
    path = output or new_scratch_path(spark)
    docs = CorpusTables(spark, sf_dir).documents
    write_token_files(docs, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path, with_ids=False)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a five-word shingle similarity threshold of 0.75."""
    return find_near_duplicates(CorpusTables(spark, sf_dir).documents)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, language reference distances and filter result."""
    docs = CorpusTables(spark, sf_dir).documents.select("doc_id", "text", "lang")
    return assess_quality(docs).drop("text", "lang")


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's grade posteriors, rate and copy count for a mostly clean mixture."""
    tables = CorpusTables(spark, sf_dir)
    classifier = train_domain_classifier(tables.documents, tables.grades)
    rates_df = fit_mixture(tables.documents, classifier, GRADE_WEIGHTS).rates
    grades = enumerate(classifier.domains)
    posteriors = [
        col("posterior")[index].alias(f"p_{grade}") for index, grade in grades
    ]
    return rates_df.select("doc_id", "n_tokens", "rate", "copies", *posteriors)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and spans, with 25% held out of training for evaluation."""
    docs = CorpusTables(spark, sf_dir).documents
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's group and neighbour count at a cosine similarity of at least 0.9."""
    return find_similar_embeddings(CorpusTables(spark, sf_dir).embeddings)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    return extract_main_text(CorpusTables(spark, sf_dir).pages)
