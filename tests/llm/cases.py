"""Rows that every operator on documents has to cope with, and plain versions of its rules."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row long, score int"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def prose(seed: int, n: int) -> list[str]:
    """Invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choice("aeiouténrs") for _ in range(draw.randint(2, 7)))
            for _ in range(n)]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with nulls in the other columns and columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, None, None, None, 5, None) for i, t in texts], DOCUMENTS)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and wordless texts, a very long one, a null id, repeated rows and ids."""
    long = " ".join(prose(1, 30_000))
    return [(1, None), (2, ""), (3, " \n\t"), (4, "*** !!!"), (5, "one"), (6, long), (None, "no id"),
            (8, "Repeated row."), (8, "Repeated row."), (9, "Same id."), (9, "Other text."),
            (10, "Ünïcödé 𝒳 \u0001 text"), (11, "<|endoftext|> Σίσυφος's 's d'accord")]


def shingles(text: str | None) -> Counter:
    own = words(text)
    return Counter(zip(*[own[i:] for i in range(5)])) if len(own) >= 5 else Counter(
        [tuple(own)] if own else [])
