"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, score double, features string, _lines string"


def words(seed: int, n: int) -> list[str]:
    """``n`` words of made-up syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ru", "te", "sa", "no"]) for _ in range(rng.randint(2, 4))) for _ in range(n)]


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 9.0, "f", "l") for i, t in texts.items()], SCHEMA)


def odd_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, one word, and a very long text."""
    return {900: None, 901: "", 902: " \n\t ", 903: "word", 904: " ".join(words(904, 30_000))}
