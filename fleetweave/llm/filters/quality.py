"""Quality filters based on a document's divergence from its language's reference distributions.

Each text is summarised by two histograms: character classes, and a language's most common words
plus one bin for all other words. Each is compared with the language's reference by Jensen-Shannon
distance. The first detects symbol noise and all-caps text; the second detects keyword lists and
menus, which lack function words. In short texts, sampling noise across the many word bins is as
large as that signal, so a two-bin histogram of common versus other words is also checked. Only
built-in Spark expressions are used, and scoring requires no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    col,
    desc,
    element_at,
    explode,
    expr,
    forall,
    greatest,
    lit,
    map_values,
    median,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetweave.llm.common.frames import (
    with_columns_once,
    nested_literal,
    let,
    eager_shuffle_cleanup,
    unpack_row,
    pack_row,
    materialize,
    text_or_empty,
    total,
    split_words,
)
from fleetweave.llm.filters import measures
from fleetweave.llm.filters.measures import (
    CHAR_CLASSES,
    jensen_shannon_distance,
    normalised,
)

_SYMBOLS = "#*$%&|<>"
_RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualitySettings:
    """Quality thresholds and size limits for the reference distributions.

    Distances range from 0 to 1. A histogram is only checked if the text has at least
    ``min_class_chars`` characters or ``min_histogram_words`` words, respectively. Its threshold is
    relaxed by ``noise_allowance`` times the divergence expected from sampling noise at that word
    count. References are fitted for the ``max_languages`` largest languages with at least
    ``min_reference_documents`` documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    max_word_distance: float = 0.2
    noise_allowance: float = 2.5
    min_class_chars: int = 200
    min_histogram_words: int = 50
    common_words: int = 16
    min_reference_documents: int = 10
    max_languages: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.common_words < 256:
            raise ValueError("A reference has from 1 to 255 common words")

    def class_limit(self, n_words: Column) -> Column:
        """Return the maximum character class distance allowed for a text of ``n_words`` words."""
        return self._widened(self.max_class_distance, len(CHAR_CLASSES), n_words)

    def word_limit(self, n_words: Column) -> Column:
        """Return the maximum word distance allowed for a text of ``n_words`` words."""
        return self._widened(self.max_word_distance, self.common_words + 1, n_words)

    def shortfall_limit(self, n_words: Column) -> Column:
        """Return the maximum two-bin (common vs. other) distance for a text low in common words."""
        return self._widened(self.max_word_distance, 2, n_words)

    def _widened(self, limit: float, n_bins: int, n_samples: Column) -> Column:
        """Relax ``limit`` for sampling noise, whose mean is ``(n_bins - 1) / (8 ln 2 n_samples)``."""
        noise = (n_bins - 1) / (8 * math.log(2)) / greatest(n_samples, lit(1))
        return sqrt(limit**2 + self.noise_allowance * noise)


@dataclass(frozen=True)
class ReferenceDistributions:
    """Relative frequencies of character classes and the most common words, keyed by language."""

    classes: dict[str, list[float]]
    words: dict[str, dict[str, float]]


def fit_reference_distributions(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> ReferenceDistributions:
    """Fit reference distributions for each ``lang`` from all of its documents.

    Character class frequencies are medians across documents, so they are robust to junk text.
    """
    common_words = _find_common_words(docs, settings)
    text = text_or_empty()
    class_counts = let(
        measures.extract_non_plain_chars(text),
        lambda chars: measures.count_char_classes(text, chars),
    )
    counts_df = with_columns_once(
        docs.select(col("lang").cast("string"), "text"), classes=class_counts
    )
    return ReferenceDistributions(
        _median_class_shares(counts_df, list(common_words)), common_words
    )


def assess_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    references: ReferenceDistributions | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and these quality metrics, computed from the full ``text``:

    * ``n_words`` and ``word_chars``, the word count and total word length; ``n_symbols``, the
      number of characters in ``#*$%&|<>``; ``n_dup_lines``, the number of non-blank lines that
      duplicate an earlier line; ``n_repeat_words``, the number of words in repeated trigrams;
    * ``base_failed``: the text has too few words or too many repeated words;
    * ``kept``: the text passes the base rules, no distance exceeds its threshold, and it is not
      low in common words for every language. Thresholds are inclusive;
    * ``class_distance`` and ``word_distance``: null if the text is too short or there is no
      reference to compare it with.

    References are fitted on ``docs`` unless provided. A document whose ``lang`` is null or does not
    match its text is compared with the nearest reference, so a wrong label alone never causes a
    rejection. For a language with no reference, only character classes are compared, because the
    common words of other languages do not apply.

    A null text is treated as empty and fails. Duplicate rows get identical results, ``doc_id`` may
    be null, other columns are ignored, and empty input produces empty output.
    """
    common_words = (
        references.words if references else _find_common_words(docs, settings)
    )
    metrics_df = _compute_quality_metrics(
        docs.select("doc_id", "text", "lang"), common_words, settings
    )
    metrics_df = metrics_df.withColumn("doc_id", col("row.doc_id")).drop("row")
    if references is None:
        # Reuse the class counts in the metrics to avoid another scan of the texts.
        metrics_df = materialize(metrics_df).frame
        references = ReferenceDistributions(
            _median_class_shares(metrics_df, list(common_words)), common_words
        )
    return _apply_quality_rules(metrics_df, references, settings).select(
        "doc_id", *_RESULT_COLUMNS
    )


def filter_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    references: ReferenceDistributions | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, preserving all columns."""
    references = references or fit_reference_distributions(docs, settings)
    scored_df = _apply_quality_rules(
        _compute_quality_metrics(docs, references.words, settings), references, settings
    )
    return unpack_row(scored_df.filter("kept"))


def _compute_quality_metrics(
    docs: DataFrame,
    common_words: dict[str, dict[str, float]],
    settings: QualitySettings,
) -> DataFrame:
    text = text_or_empty("row.text")

    def compute_word_metrics(words: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            measures.count_repeated_trigram_words(words).alias("n_repeat_words"),
            _score_word_distribution(words, common_words, settings).alias("fit"),
        )

    def compute_char_metrics(non_plain_chars: Column) -> Column:
        return struct(
            measures.count_char_classes(text, non_plain_chars).alias("classes"),
            measures.count_matching_chars(non_plain_chars, _SYMBOLS).alias("n_symbols"),
        )

    metrics_df = with_columns_once(
        pack_row(docs, lang=col("lang").cast("string")),
        of_words=let(split_words(text), compute_word_metrics),
        of_marks=let(measures.extract_non_plain_chars(text), compute_char_metrics),
        n_dup_lines=measures.count_duplicate_lines(text),
    )
    flat_df = metrics_df.select(
        "row", "lang", "n_dup_lines", "of_words.*", "of_marks.*"
    )
    flat_df = flat_df.select("*", "fit.*").drop("fit")
    int_columns = [name for name, dtype in flat_df.dtypes if dtype == "int"]
    return flat_df.withColumns({name: col(name).cast("bigint") for name in int_columns})


def _apply_quality_rules(
    metrics_df: DataFrame, references: ReferenceDistributions, settings: QualitySettings
) -> DataFrame:
    class_counts = col("classes")
    n_words = col("n_words")
    reference_map = nested_literal(references.classes, "map<string, array<double>>")
    limit = settings.class_limit(n_words)
    distance = _reference_distance(
        reference_map, limit, lambda freqs: jensen_shannon_distance(class_counts, freqs)
    )
    has_min_chars = total(class_counts) >= max(1, settings.min_class_chars)
    scored_df = with_columns_once(
        metrics_df, class_distance=when(has_min_chars, distance)
    )

    is_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * n_words
    base_failed = (n_words < settings.min_words) | is_repetitive
    is_word_outlier = (col("word_distance") > settings.word_limit(n_words)) | col(
        "lacks_common"
    )
    is_outlier = ((col("class_distance") > limit) | is_word_outlier).eqNullSafe(True)
    word_chars = (
        total(class_counts) - class_counts[CHAR_CLASSES.index("white space")]
    ).cast("bigint")
    output_columns = {
        "word_chars": word_chars,
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_outlier,
    }
    return scored_df.withColumns(output_columns)


def _score_word_distribution(
    words: Column, common_words: dict[str, dict[str, float]], settings: QualitySettings
) -> Column:
    """Compute ``word_distance`` and ``lacks_common`` (too few common words for every language)."""
    histograms = {
        lang: {
            "words": list(freqs),
            "shares": [*freqs.values(), 1 - sum(freqs.values())],
        }
        for lang, freqs in common_words.items()
    }
    reference_map = nested_literal(
        histograms, "map<string, struct<words: array<string>, shares: array<double>>>"
    )
    vocabulary = sorted(set().union(*common_words.values()))
    n_words = size(words)

    def compute_distance(candidates: Column) -> Column:
        def distance_to(ref: Column) -> Column:
            return jensen_shannon_distance(
                measures.count_listed_words(candidates, ref.words, n_words), ref.shares
            )

        return _reference_distance(
            reference_map, settings.word_limit(n_words), distance_to
        )

    def score_candidates(candidates: Column) -> Column:
        limit = settings.shortfall_limit(n_words)

        def lacks_common_words(ref: Column) -> Column:
            other_freq = element_at(ref.shares, -1)

            def is_underrepresented(n_common: Column) -> Column:
                two_bin_distance = jensen_shannon_distance(
                    array(n_common, n_words - n_common),
                    array(1 - other_freq, other_freq),
                )
                return (n_words - n_common > other_freq * n_words) & (
                    two_bin_distance > limit
                )

            matched_words = F.filter(
                candidates, lambda word: array_contains(ref.words, word)
            )
            return let(size(matched_words), is_underrepresented)

        def with_shortfall_flag(distance: Column) -> Column:
            # Merging bins never increases the distance, so most texts can skip the second count.
            lacks_common = (distance > limit) & forall(
                map_values(reference_map), lacks_common_words
            )
            return struct(
                distance.alias("word_distance"), lacks_common.alias("lacks_common")
            )

        return let(compute_distance(candidates), with_shortfall_flag)

    candidates = F.filter(words, lambda word: word.isin(vocabulary))
    is_comparable = col("lang").isNull() | col("lang").isin(*common_words)
    has_min_words = n_words >= max(1, settings.min_histogram_words)
    return when(is_comparable & has_min_words, let(candidates, score_candidates))


def _reference_distance(
    references: Column, limit: Column, distance_fn: Callable[[Column], Column]
) -> Column:
    """Return the distance to the row's ``lang`` if within ``limit``, else to the nearest language."""
    lang_distance = let(
        try_element_at(references, "lang"),
        lambda ref: when(ref.isNotNull(), distance_fn(ref)),
    )
    min_distance = array_min(
        transform(map_values(references), lambda ref: distance_fn(ref))
    )
    return let(
        lang_distance,
        lambda distance: when(distance <= limit, distance).otherwise(min_distance),
    )


def _median_class_shares(
    counts_df: DataFrame, languages: list[str]
) -> dict[str, list[float]]:
    class_counts = col("classes")
    eligible_df = counts_df.filter(
        col("lang").isin(languages) & (total(class_counts) > 0)
    )
    # Rounding limits the exact median's aggregation buffer to 1,001 distinct values.
    medians = [median(F.round(col("shares")[i], 3)) for i in range(len(CHAR_CLASSES))]
    by_language = with_columns_once(
        eligible_df, shares=normalised(class_counts)
    ).groupBy("lang")
    medians_df = by_language.agg(array(*medians).alias("medians")).filter(
        "array_max(medians) > 0"
    )
    return dict(medians_df.select("lang", normalised(col("medians"))).collect())


def _find_common_words(
    docs: DataFrame, settings: QualitySettings
) -> dict[str, dict[str, float]]:
    """Return the top alphabetic words and their relative frequencies for the largest languages."""
    texts_df = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    doc_counts_df = (
        texts_df.groupBy("lang")
        .count()
        .filter(col("count") >= settings.min_reference_documents)
    )
    top_languages = dict(
        doc_counts_df.orderBy(desc("count"), "lang")
        .limit(settings.max_languages)
        .collect()
    )
    words_df = with_columns_once(
        texts_df.filter(col("lang").isin(*top_languages)),
        words=split_words(col("text")),
    )

    # A null sentinel carries each text's word count, so the same aggregation also computes totals.
    word = col("word")
    sized_df = words_df.select("lang", size("words").alias("size"), "words")
    exploded_df = sized_df.select(
        "lang", "size", explode(array_append("words", None)).alias("word")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words_df = (
        exploded_df.groupBy("lang", "word")
        .agg(expr("sum(if(word IS NULL, size, 1)) AS count"))
        .filter(word.isNull() | word.rlike(r"^[\p{L}\p{M}]+\z"))
        .withColumn("rank", rank)
        .filter(col("rank") <= settings.common_words + 1)
    )
    counts_by_lang: dict[str, dict[str | None, int]] = {}
    with eager_shuffle_cleanup(docs.sparkSession):
        for row in sorted(
            top_words_df.collect(), key=lambda row: (row["lang"], row["rank"])
        ):
            counts_by_lang.setdefault(row["lang"], {})[row["word"]] = row["count"]
    return {
        lang: {
            term: count / word_counts[None]
            for term, count in word_counts.items()
            if term is not None
        }
        for lang, word_counts in counts_by_lang.items()
    }
