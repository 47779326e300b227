"""Synthetic texts, DataFrames and shared helpers for the tests."""

import random

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.llm.vocabulary import Vocabulary
from rinkline.sources.storage import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "It's they'll I'd we'RE 'quoted' ''s",
    "two  spaces,\ttab \n\nand\r\nbreaks   ",
    "  leading and no\u00a0 break\u2003 em\u3000 wide\u0085 next \x1c odd",
    "naïve café, Straße: ñ à 3.14159 ½ ٣٤",
    "日本語のテキスト、中文。 Русский текст 👩‍👩‍👧 e\u0301 \x00",
    "before <|endoftext|> after<|endoftext|>",
    "recent letters \u088f's x\ua7ce \U000323b0'll and digits 1\U00011de0's",
    "x" * 3000,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "id version bucket block path rank score kept count size row start edits host verdict links _salt".split()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_local_dataframe(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    ).repartition(3)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls last."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, in the same order as `collect_sorted`."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate `count` random words from `alphabet`."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Build the tiktoken encoding equivalent to `vocabulary`."""
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def find_connected_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
