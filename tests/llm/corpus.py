"""Small test corpora and simple reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orbitloom.llm.tables import TABLE_SCHEMAS
from orbitloom.llm.text import WORD_PATTERN
from tests.support import (
    assert_rows,
    create_df,
    get_generated_dataset_dir,
    read_rows,
    table_to_rows,
    write_rows,
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor bucket cell component_id content count digest document fold host identity ids kept label lot node offset "
    "payload position root score shard size start subtrees target verdict words"
).split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\tTHREE\r\nfour",
    "a a a a a a a a",
    "no break space \x85 \x1c \0 nul",
    "ÉCOLE école İstanbul ΟΔΟΣ straße 漢字 🙂🙂 ́alone",
    "it's WE'LL 'd 12345 ½ <|endoftext|>x <|EndOfText|> a<|startoftext|> </w> x</w>",
    "same line\nsame line\n \n \nsame line\r\n- item...\n* item …",
    "x" * 20_001,
    generate_prose(7, 60_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("in the way")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_generated_rows(table: str, dataset: str = "sf0.01") -> list[tuple]:
    return read_rows(get_generated_dataset_dir(dataset), table)


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus with the given rows; the other tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(
            output_dir / f"{name}.parquet",
            tables.get(name, ()),
            StructType.fromDDL(schema),
        )
    return str(output_dir)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, None, f"source{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual_df, table_to_rows(expected))


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
