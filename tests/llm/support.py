"""Small synthetic corpora and shared helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = "ka lo mi ne ru sa ti vo be du".split()
# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = [
    "score",
    "KEPT",
    "key",
    "spans",
    "hits",
    "fingerprint",
    "label",
    "block",
    "size",
    "end",
    "_work0_",
]


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, short, non-ASCII and long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, "ÉCOLE École école İSTANBUL ß 漢字かな 📁📁\x00nul\x1cfs é J̌"),
        (9006, generate_text("long", long_text_words)),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), "1234 !!! ..."),
    ]


def create_docs_df(
    spark: SparkSession, rows: list, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions and add CONFLICTING_COLUMNS, each set to its own name."""
    return (
        create_df(spark, schema, rows)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def sort_rows(rows: object) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_unchanged(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that conflicting columns, unless replaced, pass through unchanged and no temporary columns remain."""
    names = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert result_df.select(*names).distinct().collect() == [tuple(names)]
    assert [name for name in result_df.columns if name.startswith("_")] == ["_work0_"]
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
