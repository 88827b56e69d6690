"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    document score statistics features label prediction margin salt size rate copies lot tilt cut
    target weight source_key precedence text_sha256 keep_id fingerprint component_id seed start end
    spans words grams notices family length piece ids rank serial shard digest payload col a.b
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioé"]


def words(n_words: int, seed: object) -> list[str]:
    """Generate random words; different seeds share at most a few consecutive words."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    """Generate text of ``n_words`` words with punctuation and line breaks."""
    separators = {0: ".\n", 12: ". ", 19: ", ", 24: ". "}
    return "".join(
        word + separators.get(position % 36, " ")
        for position, word in enumerate(words(n_words, seed), 1)
    )


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with the given schema; omitted columns are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ids, texts and optional sources, with conflicting columns added."""
    return add_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and a duplicate."""
    duplicate_row = (-5, generate_text(70, "repeated"), "odd")
    return [
        (-1, None, None),
        (-2, "", "odd"),
        (-3, " \t\r\n\v\f", ""),
        (-4, generate_text(120_000, "long"), "odd"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(60, "unnamed"), None),
        (
            -6,
            "Ünï\u00a0CÖDE\u2003🙂 \x00\x1c\x85 ΟΔΟΣ e\u0301 <|endoftext|> it's 12",
            "odd",
        ),
        (-7, "x" * 50_000, "odd"),
        (2**63 - 1, "one two", "odd"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_unchanged_and_collect(
    result_df: DataFrame, docs_df: DataFrame
) -> list[tuple]:
    """Assert that a filter preserved all columns, and return the ids, texts and sources."""
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return sort_rows(row[:3] for row in rows)
