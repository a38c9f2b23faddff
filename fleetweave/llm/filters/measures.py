"""Text counts and histograms, implemented with built-in Spark expressions.

Spark evaluates higher-order array functions in interpreted mode, so these expressions are written
to visit each word as few times as possible.
"""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    char,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetweave.llm.common.frames import WHITE_SPACE, let, total

# Digits count as plain: dates and serial numbers are normal in prose, and numeric tables are
# already detected by their lack of common words.
_PLAIN_CHARS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}"
_UPPERCASE_CHARS = r"\p{Lu}\p{Lt}"
_PUNCTUATION_CHARS = r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}\p{Z}¿。、，"""
_POSITION_BITS = 32

CHAR_CLASSES = ("plain", "white space", "capitals", "punctuation", "symbols")


def extract_non_plain_chars(text: Column) -> Column:
    """Remove plain characters and spaces, leaving a short string to scan for the other classes."""
    # Java regex tests a list of ASCII characters in one step, but Unicode categories one by one.
    return regexp_replace(text, f"(?:[ {ascii_lowercase}]++|[{_PLAIN_CHARS}])++", "")


def count_matching_chars(text: Column, char_class: str) -> Column:
    """Count the characters that match the given regex character class."""
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def count_char_classes(text: Column, non_plain_chars: Column) -> Column:
    """Count the characters in each of :data:`CHAR_CLASSES`."""

    def build_counts(n_spaces: Column) -> Column:
        return array(
            length(text) - n_spaces - length(non_plain_chars),
            n_spaces + count_matching_chars(non_plain_chars, WHITE_SPACE),
            count_matching_chars(non_plain_chars, _UPPERCASE_CHARS),
            count_matching_chars(non_plain_chars, _PUNCTUATION_CHARS),
            length(
                regexp_replace(
                    non_plain_chars,
                    f"[{WHITE_SPACE}{_UPPERCASE_CHARS}{_PUNCTUATION_CHARS}]+",
                    "",
                )
            ),
        )

    return let(octet_length(text) - octet_length(replace(text, lit(" "))), build_counts)


def count_listed_words(
    candidates: Column, vocabulary: Column, n_words: Column
) -> Column:
    """Count each ``vocabulary`` word (at most 255), then append the out-of-vocabulary count.

    ``n_words`` is the text's total word count. ``candidates`` must include every occurrence of a
    vocabulary word in the text.
    """

    def build_histogram(encoded: Column) -> Column:
        def count_word(_: Column, i: Column) -> Column:
            return length(encoded) - length(replace(encoded, char(i + 1)))

        return array_append(
            transform(vocabulary, count_word), n_words - length(encoded)
        )

    # Encode each word as one character whose code is the word's position in the vocabulary.
    word_codes = transform(
        candidates, lambda word: char(array_position(vocabulary, word))
    )
    return let(replace(array_join(word_codes, ""), char(lit(0))), build_histogram)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(lines, _count_duplicates)


def count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Only trigrams with matching hashes are compared in full, and most texts have none.
    """

    def get_trigram(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        trigram = concat_ws(" ", F.slice(words, position + 1, 3))
        return struct(trigram.alias("words"), position.alias("place"))

    def count_covered_words(hashes: Column) -> Column:
        keys = transform(hashes, lambda h, i: shiftleft(h, _POSITION_BITS).bitwiseOR(i))
        candidates = _adjacent_matches(
            keys, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
        )
        trigrams = transform(array_distinct(candidates), get_trigram)
        starts = array_distinct(
            _adjacent_matches(trigrams, lambda a, b: a.words == b.words).place
        )
        positions = transform(starts, lambda start: array(start, start + 1, start + 2))
        return size(array_distinct(flatten(positions)))

    def hash_trigram(word: Column, i: Column) -> Column:
        return xxhash64(word, get(words, i + 1), get(words, i + 2))

    # The two incomplete trigrams at the end cannot match any other trigram.
    return let(
        transform(words, hash_trigram),
        lambda hashes: when(
            _count_duplicates(hashes) > 0, count_covered_words(hashes)
        ).otherwise(0),
    )


def jensen_shannon_distance(counts: Column, distribution: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between a histogram and a distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = zip_with(
        let(counts, normalised),
        distribution,
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(total(terms)))


def normalised(counts: Column) -> Column:
    """Scale the counts so that they sum to 1."""
    return let(
        total(counts),
        lambda total_count: transform(counts, lambda count: count / total_count),
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _adjacent_matches(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return both elements of each adjacent pair matching ``predicate``."""

    def match_pairs(sorted_values: Column) -> Column:
        next_values = F.slice(sorted_values, 2, size(sorted_values))
        return zip_with(
            sorted_values, next_values, lambda a, b: when(predicate(a, b), array(a, b))
        )

    return flatten(array_compact(let(sort_array(values), match_pairs)))
