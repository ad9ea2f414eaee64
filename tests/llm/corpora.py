"""Small test corpora. All texts, labels and credentials in these tests are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civiclake.session import create_small_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document row block words key score kept stratum cutoffs labels token_ids secrets n_words host"
    " page payload section part component_id trained item_id"
).split()

# Null, empty and blank texts, unusual characters, duplicate rows, a duplicate id and a null id.
# All have fewer than ten words.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "İstanbul \u212a K Éé ß 😀 no\u00a0break \x1c x\x00y"),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "a row without an id"),
    (-3, "a negative id"),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    syllables = "ba de ki lo mu na po ri su te".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    padded = [(*row, "en")[:3] for row in rows]
    docs_df = create_small_df(
        spark, padded, "doc_id long, text string, lang string"
    ).repartition(3)
    return with_conflicting_columns(
        docs_df.selectExpr(
            "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
        )
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows that may contain nulls for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
