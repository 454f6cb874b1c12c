"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.groups import SALT_ROWS
from quotewright.llm.near_copies import BLOCK_LOAD

# Force salting, block splitting and shuffle joins even on small inputs.
SKEW_CONF = {
    SALT_ROWS.key: 3,
    BLOCK_LOAD.key: 20_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """bucket coded count digest group_size host ids item kept key length line main number position row_key
score secrets shard size taken tree vector verdict whole _salt""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ語", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n", "en", "web"),
    (9004, "12 + 30 = 42", "en", None),
    (9005, generate_text(9005, 60_000), None, "books"),
    (9006, "a row that comes twice", "en", "web"),
    (9006, "a row that comes twice", "en", "web"),
    (None, "a row without an id 🙂", "en", "web"),
    (None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("in the way") for name in _CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, adding columns that conflict with internal names."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)).coalesce(
            3
        )
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples for order-independent comparison."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
