"""Small invented documents for tests, with nulls, empty and long texts, repeats and columns of clashing names."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, score double, fingerprint string"
_SYLLABLES = {"xa": ["ka", "lo", "mi", "ren", "tu"], "xb": ["sch", "ung", "ber", "zen", "ö"], "xc": ["wi", "qua", "jo", "ye"]}


def prose(rng: random.Random, words: int, lang: str = "xa") -> str:
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def odd_documents(spark: SparkSession, count: int = 60, seed: int = 1) -> DataFrame:
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(["xa", "xb"])
        rows.append((i, prose(rng, rng.randint(1, 120), lang), lang, f"s{rng.randint(0, 3) * rng.randint(0, 1)}"))
    rows += [(count, None, None, None), (count + 1, "", "xa", "s0"), (count + 2, " \n\t", "xb", None), (count + 3, "12 34 !!", "xa", "s1")]
    rows += [rows[3], rows[3], (None, rows[5][1], "xa", "s0"), (None, None, None, None), (count + 4, rows[7][1], "xb", "s2")]
    rows.append((count + 5, prose(rng, 40_000), "xa", "s0"))
    full = [(*r, None if r[1] is None else len(r[1]), 9, 0.5, "own") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
