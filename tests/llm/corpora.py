"""Small test corpora with edge-case rows. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    " ",
    "\x00",
    "x",
    "É😀 ß ß",
    "a\x1fb c\x85d",
]

# Names the operators use for intermediate or output columns, plus some that need quoting or are duplicated.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "spans",
    "size",
    "_size",
    "copies",
    "kept",
    "score",
    "block",
    "words",
    "component",
    "count",
    "position",
    "Shard",
    "secrets",
    "windows",
    "_slice",
    "_dealt_by",
    "_block",
    "_extra_0",
    "a.b",
    "a b",
    "count",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, length: int, vocabulary: int = 2000) -> str:
    return " ".join(
        f"{rng.choice('wé')}{rng.randrange(vocabulary):x}" for _ in range(length)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0, spread over three partitions."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column ``tags`` and a column with the literal "mine" for each of ``CONFLICTING_COLUMN_NAMES``."""
    tags = create_map(lit("k"), lit(1)).alias("tags")
    return df.select(
        "*", tags, *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_repetitive_texts(seed: int, unit: int) -> list[str | None]:
    """Generate texts that share passages of about ``unit`` words: verbatim, truncated, edited, periodic and nested."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(unit // 2, 5 * unit)) for _ in range(12)]

    def make_fragment() -> str:
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(len(passage)) :],
                passage[: rng.randrange(len(passage))],
                passage.replace(" ", rng.choice(["\n", "  ", "\t"]), 2),
                replace_random_words(rng, passage, 1),
                random_text(rng, unit),
                random_text(rng, 4 * unit, vocabulary=1),
                f"{random_text(rng, rng.randint(1, 4), vocabulary=9)} "
                * rng.randint(1, 4 * unit),
                rng.choice("ab😀") * rng.randint(1, 20 * unit),
            ]
        )

    mixed_texts = [
        " ".join(make_fragment() for _ in range(rng.randint(1, 4))) for _ in range(150)
    ]
    long_text = random_text(rng, 40_000)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        *mixed_texts[:3],
        f"{long_text} {passages[0]} {long_text[1000:9000]}",
    ]
