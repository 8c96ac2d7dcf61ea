"""Synthetic test documents. All words, names and credentials in them are fictitious."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "text_hash",
    "salt",
    "node",
    "lines",
    "dropped",
    "verdict",
    "rejected",
    "kept",
    "a.b",
)


def generate_words(
    num_words: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(generate_words(num_words, seed, alphabet))


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents covering null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \n\t ",
        "?!",
        "naïve 😀 中文 <|endoftext|>",
        generate_text(40_000, seed=-1),
        "x" * 20_000,
    ]
    duplicate_row = (first_id - 1, generate_text(30, seed=90_002))
    duplicate_id_rows = [
        (first_id - 2, generate_text(20, seed=90_003)),
        (first_id - 2, generate_text(25, seed=90_004)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(15, seed=90_005)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def table(spark: SparkSession, documents: list[Document]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, documents, "doc_id long, text string")
    )
