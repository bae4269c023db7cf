"""Made-up documents for the text operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "alpha beta gamma delta river stone cloud über straße niño Paper glass 42 the of and".split()


def prose(rng: random.Random, words: int) -> str:
    """Words in lines of about nine, with varied white space and punctuation."""
    parts = []
    for i in range(words):
        parts.append(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", "'s"]))
        parts.append(rng.choice(["\n", "  ", "\t"]) if i % 9 == 8 else " ")
    return "".join(parts)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty and blank texts, a very long one, copies and near copies."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    near = base[3].replace("the", "a", 1)
    return [None, "", " \n\t\n", "\n\n", "one", "Two words", *base, base[0], base[0], base[1].upper(), near,
            prose(rng, 20_000), "  wide　spaces \x1cand\x85 others", base[5] + "\r\n" + base[6]]


def documents(spark: SparkSession, texts: list[str | None], extra: str = "") -> DataFrame:
    """The texts as a documents table; ``extra`` is one more column, of any name."""
    rows = [(i * 3 % (3 * len(texts) + 1), t, None, None if i % 7 == 0 else f"src{i % 3}", None)
            for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return table.selectExpr("*", f"'x' as {extra}") if extra else table
