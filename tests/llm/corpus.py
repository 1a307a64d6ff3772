"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hustings.llm.token_files import TOKENIZER_FILE
from hustings.operators.frames import create_local_df

Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "row",
    "host",
    "size",
    "kept",
    "lines",
    "_salt",
    "Score",
    "a.b `c`",
)


def prose(seed: object, n_words: int) -> str:
    """Generate a deterministic sequence of pseudo-random words specific to ``seed``."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ké ma ne pi ro su tä vo zu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[Document]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        (900, None, "web"),
        (901, "", "web"),
        (902, " \n\t\r\x0b\x0c", None),
        (903, "Één\u00a0WOORD 🙂", ""),
        (None, prose("no id", 60), "web"),
        (None, None, None),
        (-904, "\n".join(prose(("long", n), 100) for n in range(400)), "books"),
        (905, "x" * 20_000, "books"),
        *[(906, prose("twice", 60), None)] * 2,
        (907, prose("one text", 60), "web"),
        (907, prose("another text", 60), "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with ``CONFLICTING_COLUMNS`` added."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, source string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a map column, which Spark can neither hash nor compare."""
    map_col = F.create_map(F.lit("crawl"), F.lit("spring")).alias("notes")
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS), map_col
    )


def assert_passed_through(result_df: DataFrame, *replaced_columns: str) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    table = result_df.toArrow()
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    assert {
        value for name in preserved_columns for value in table[name].to_pylist()
    } == {"theirs"}


def count_column_shuffles(column: str, df: DataFrame) -> int:
    """Count the shuffles in the plan of ``df`` that include the Parquet ``column`` or an alias."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df.select("*")._jdf.queryExecution(), "formatted")
    scans = " ".join(re.findall(r"Scan parquet *\nOutput.*", plan))
    attributes = re.findall(rf"\b{column}#\d+", scans)
    assert attributes
    for attribute in attributes:
        attributes += re.findall(rf"\b{attribute} AS (\w+#\d+)", plan)
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    return sum(
        bool(set(attributes) & set(re.findall(r"\w+#\d+", line)))
        for line in exchange_inputs
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def load_reference_tokenizer(filename: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
