"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import create_local_df
from tests.support import assert_same_rows

SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra re ri ro".split()
)

# Extra columns whose names collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = """
    bucket candidate component_id count features ids kept key label length mask offset piece
    prediction score sequence_id start tier toxicity value word
""".split()


def generate_words(n_words: int, seed: int = 0) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Five little words stand here",
    "five LITTLE words\nstand  here ",
    "12345 !?",
    "nul\x00byte \ufeff\u00a0\u2028 ǅ İ ß e\u0301 \U0001f9ea 数据 <|endoftext|> it's",
    "x" * 40_000,
    " ".join(generate_words(250_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document ids and texts, with ``COLLIDING_COLUMNS`` added."""
    df = create_local_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def assert_preserves_input(
    result_df: DataFrame, input_df: DataFrame, *added_cols: str
) -> None:
    """Assert that each input row appears once, with all columns except ``added_cols`` unchanged."""
    assert set(result_df.columns) == {*input_df.columns, *added_cols}
    row_hash = F.xxhash64(
        *(name for name in input_df.columns if name not in added_cols)
    )
    assert_same_rows(
        result_df.select(row_hash, *added_cols).toArrow().select([0]),
        input_df.select(row_hash),
    )


def make_opaque_empty_df(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame that the optimizer cannot prove is empty."""
    return df.where(F.rand(0) + F.spark_partition_id() < -1)
