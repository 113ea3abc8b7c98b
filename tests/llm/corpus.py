"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de ki lo mu na re si to vu an el in or ç ñe".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(spark, rows, schema="doc_id long, text string"):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def random_words(rng: random.Random, length: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Apply ``num_edits`` random insertions, deletions or substitutions to a copy of ``words``."""
    words = list(words)
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(words)), rng.choice(
            ["01", "10", "11"]
        )
        words[pos : pos + int(removed)] = [f"x{rng.randrange(10**6)}"] * int(added)
    return words


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def make_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)
