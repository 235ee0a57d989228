"""Small test corpora in synthetic languages, and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from mergelens.llm.batches import arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["ka", "lo", "mi", "tu", "ren", "sko", "vä", "en"],
    "south": ["ción", "za", "gue", "ri", "do", "ña", "bel", "en"],
    "east": ["ще", "ни", "ко", "ва", "ль", "ду"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred label draw features values secrets redacted terms replaced fingerprint component "
    "component_id kept text_hash count ids decoded content metadata block words seeds row coverage node length"
).split()


def table(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, padding short tuples with nulls."""
    schema = arrow_schema(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark, rows):
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def generate_vocabulary(language, size=400):
    rng = random.Random(language)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(size)
    ]


def generate_text(rng, num_words, language="north"):
    """Generate random text with about ten words per sentence and a few sentences per line."""
    words = rng.choices(generate_vocabulary(language), k=num_words)
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0] for word in words
    ).rstrip()


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_row = (-6, generate_text(rng, 40), "north", "web", 1)
    return [
        (-1, None, None, None, None),
        (-2, "", "north", "web", 0),
        (-3, " \t\n 123 ... ", "south", None, 12),
        (-4, generate_text(rng, 60_000), "north", "web", None),
        (-5, "x" * 50_000 + " \x00 İß😀 漢字", None, "web", 5),
        duplicate_row,
        duplicate_row,
        (-6, generate_text(rng, 30, "south"), "south", "web", 1),
        (None, generate_text(rng, 50), "north", "web", 1),
        (None, generate_text(rng, 50, "south"), "south", "web", 1),
    ]


def write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
