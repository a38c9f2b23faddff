"""Test corpora and helpers. All words and texts here are synthetic."""

import random

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh sh",
    "de": "en er ch ein sch ung ver ge be keit ü ä ö ß",
    "es": "ción os as do ra que ñ ó í mente ll rr ez ja",
    "ru": "ст но то на ен ов ни ра во ко ый ть",
    "uk": "ї є ґ ій ння ськ ють ці ів що",
    "el": "το και ου ης ση με να ει",
}
FUNCTION_WORDS = {
    "en": "the of and to a in is that it was",
    "de": "der die und in den von zu das mit sich",
    "es": "de la que el en y a los se del",
    "ru": "и в не на что он как это",
    "uk": "і що з її є ці від",
    "el": "και το να η της",
}
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row data count spans words kept node label start anchor rate copies tokens score a.b `c`"
).split()


def generate_text(seed, num_words=120, lang="en"):
    """Generate synthetic sentences in which about a third of the words are function words."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang].split()
    function_words = FUNCTION_WORDS[lang].split()
    words, at_sentence_boundary = [], True
    for _ in range(num_words):
        content_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(function_words) if rng.random() < 0.35 else content_word
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = rng.random() < 0.08
        words.append(word + "." * at_sentence_boundary)
    return " ".join(words)


def edge_case_documents():
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates, Unicode and very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, generate_text("no id")),
        (None, None),
        (903, generate_text("twice")),
        (903, generate_text("twice")),
        (904, generate_text("one id")),
        (904, generate_text("another text")),
        (-5, "naïve 中文 😀 é      x\x00y <|endoftext|> don't  \n\n end"),
        (2**62, generate_text("long", 30_000)),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a ``documents`` DataFrame from tuples, filling omitted trailing columns with null."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return table(spark, records, DOCUMENTS, num_partitions)


def table(spark, records, schema, num_partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    extra_columns = [
        f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.selectExpr("*", *extra_columns, "map(1, 2) AS lookup")


def records(df):
    return df.toArrow().to_pylist()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connected_components(num_vertices, edges):
    """Return each vertex's connected component as a set, in a list indexed by vertex."""
    components = [{vertex} for vertex in range(num_vertices)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for vertex in components[right]:
                components[vertex] = components[left]
    return components
