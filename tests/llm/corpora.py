"""Small test corpora. All of their text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.session import create_small_dataframe

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "document",
    "salt",
    "number",
    "hash",
    "count",
    "label",
    "start",
    "node",
    "a.b `c`",
]
_SYLLABLES = [
    "an",
    "be",
    "çi",
    "do",
    "er",
    "fü",
    "ing",
    "Ko",
    "lu",
    "mé",
    "No",
    "th",
    "ß",
]


def generate_prose(seed: int, num_words: int, words_per_line: int = 25) -> str:
    """Generate seeded random text with no long repeated word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, unusual characters, long text and duplicate rows/IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (903, "one"),
        (
            904,
            "😀 e\u0301 İ ΟΔΟΣ 中\xa0\u2028 a\x1cb \x00 <|endoftext|> it's  '' 12\r\n\n x ",
        ),
        (905, generate_prose(905, 30_000)),
        (906, generate_prose(906, 60)),
        (906, generate_prose(906, 60)),
        (906, generate_prose(907, 60)),
        (None, generate_prose(908, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of test documents.

    Its columns are `doc_id`, `text`, those in `extra_schema`, and `CONFLICTING_COLUMNS`.
    """
    df = create_small_dataframe(
        spark, list(rows), f"doc_id long, text string{extra_schema}"
    )
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def assert_other_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    row = df.first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
