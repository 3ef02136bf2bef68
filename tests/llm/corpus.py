"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = "doc version start end size node root row score spans words host path value id count chunk piece gap".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "größe 長さ 🙂 x\x0by\x0cz\x1cw"]


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with up to three partitions, adding conflicting columns that must not affect results."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMNS
            if name not in column_types
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def generate_words(rng: Random, length: int, vocabulary: int = 3000) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 15] + (
            make_word(word_id // 15) if word_id >= 15 else ""
        )

    return [make_word(int(vocabulary ** rng.random()) - 1) for _ in range(length)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")
