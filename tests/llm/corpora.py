"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tu sa ve don ißt é ñu pra gel os wy".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS \n",
    "no\u00a0break \u00a0 \u2003 \u3000  wide\u0085 \x1c \x00 end",
    "naïve e\u0301 İstanbul ΟΔΟΣ. 日本語のテキスト 🙂🙂 ×. ÷, 1.5%",
    "it's <|endoftext|> they'll; a!!\n\n\n b..., 'quoted'.\r\n" + " " * 37 + "x",
    "z" * 3000,
]
# Column names that the operators add or use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "block",
    "row",
    "rest",
    "digest",
    "key",
    "entry",
    "count",
    "word",
    "label",
    "node",
    "start",
    "odd.`name",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a null ID, a duplicate row and a reused ID."""
    id_edge_cases = [
        (None, generate_text(1, 40)),
        *[(-7, generate_text(2, 40))] * 2,
        (2**62, generate_text(3, 9)),
        (2**62, generate_text(4, 50)),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)]),
        *id_edge_cases,
    ]


def create_documents_df(
    spark: SparkSession, rows, extra_columns: tuple[str, ...] = CONFLICTING_COLUMNS
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with each extra column set to its own name."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))
