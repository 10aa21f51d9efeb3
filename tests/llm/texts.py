"""Made-up documents for the tests, and their words as the operators read them."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, size string, _row string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng: random.Random, n: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """(doc_id, text[, lang, source]) with two more columns whose names the operators use themselves."""
    full = [(r + (None,) * 4)[:4] + ("other", "other") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)


# Null ids and texts, no words, other blanks, characters of two to four bytes, a NUL, and repeated rows.
ODD = [(900, None), (901, ""), (902, " \t\n "), (903, "one"), (904, "é ü 漢字 😀 x"), (905, "a\x00b c"), (None, "no id here"), (906, "twice"), (906, "twice"), (907, None)]
