"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema; extra columns are dropped. See the operators'
docstrings for how nulls, empty texts, duplicate rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetweave import build_session, scratch_scope
from fleetweave.llm.common.frames import eager_shuffle_cleanup
from fleetweave.llm.dedup.minhash import drop_near_duplicates
from fleetweave.llm.dedup.passages import remove_repeated_passages
from fleetweave.llm.filters.domains import train_domain_classifier
from fleetweave.llm.filters.mixing import MixingSettings, fit_mixture
from fleetweave.llm.filters.quality import filter_quality
from fleetweave.llm.tables import CorpusTables
from fleetweave.llm.tokens.packing import pack_documents
from fleetweave.llm.tokens.tokenizer import resolve_tokenizer_path
from fleetweave.storage.scratch import ScratchFolder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Keep a small fraction of toxic text so that a model can learn to recognise it.
GRADE_WEIGHTS = {"clean": 0.99, "toxic": 0.01}
# Size the mixture to include all clean text. Upsampling is disabled because it would undo the
# deduplication stages. With soft domain memberships a weight can only approach zero, so allow a
# tolerance of 0.1%.
MIXING = MixingSettings(base_domain="clean", max_rate=1.0, tolerance=1e-3)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical of their language."""
    return filter_quality(docs.select(DOCUMENT_COLUMNS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 200 bytes and drop any documents left empty."""
    deduped_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_grades(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep clean documents and downsample the rest to match ``GRADE_WEIGHTS``.

    The grade classifier is trained on the ``labels`` table.
    """
    classifier = train_domain_classifier(docs, CorpusTables(spark, sf_dir).grades)
    mixture = fit_mixture(docs, classifier, GRADE_WEIGHTS, MIXING)
    return mixture.sample(docs.select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a 4,096-token sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    ).pieces


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_grades),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = CorpusTables(spark, sf_dir).documents
    previous_dir = None
    for _, apply_stage in STAGES:
        stage_dir = ScratchFolder(spark)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            apply_stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        if previous_dir is not None:
            previous_dir.discard()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
