"""Parse log lines into six-field socket records, preserving other input columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, explode, get, split, when

from fleetweave.functions.lines import (
    FIELDS,
    is_plain_record,
    first_token,
    parse_record_fields,
)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into six fields (null if malformed) and add an ``is_valid`` flag.

    Side 1 is the reporting host and side 2 its peer. Values remain strings and are not validated.
    """
    line = col("line")
    token = col("_word")
    parts = col("_parts")
    record = when(is_plain_record(token, parts), parts).otherwise(
        parse_record_fields(line)
    )
    tokenized = (
        lines.withColumn("_word", first_token(line))
        .withColumn("_parts", split(token, ","))
        # Use a generator to parse only once: Spark inlines a plain projection into every filter.
        .withColumn("_fields", explode(array(record)))
        .drop("_word", "_parts")
    )
    is_valid = array_size("_fields").eqNullSafe(len(FIELDS))
    fields = {
        name: when(is_valid, get("_fields", index)) for index, name in enumerate(FIELDS)
    }
    return tokenized.withColumns({"is_valid": is_valid, **fields}).drop("_fields")


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Filter to valid records and drop the ``is_valid`` and ``line`` columns."""
    return parsed.filter("is_valid").drop("is_valid", "line")


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse log lines into socket records, dropping malformed lines."""
    return drop_malformed(parse_records(lines))
