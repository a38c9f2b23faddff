"""Readers for the Parquet tables of a corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class CorpusTables:
    """Reader for a corpus folder with a ``<table>.parquet`` file or directory per table used."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id`` and 0/1 flags ``quality`` and ``toxic``."""
        return self._read("labels")

    @property
    def grades(self) -> DataFrame:
        """Labels mapped to a ``domain`` per ``doc_id``: ``toxic``, ``low_quality`` or ``clean``."""
        quality, toxic = col("quality"), col("toxic")
        grade = (
            when(quality == 0, "low_quality")
            .when(toxic == 1, "toxic")
            .when((quality == 1) & (toxic == 0), "clean")
        )
        return self.labels.select("doc_id", grade.alias("domain"))

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id`` and ``embedding``, a numeric array."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
