"""Deterministic synthetic source rows.

Every value derives from a 64-bit hash of ``(seed, id, field)``, so the same
``n`` and ``seed`` give the same rows on any cluster size or partitioning, and
generation is a plain ``spark.range`` projection: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import small_side

# Invented given-name and family-name words for generated people.
GIVEN_WORDS = (
    "Arlo Bexa Cadri Dovel Elsin Farro Gildo Hesta Ivrin Jalen Kesso Lurin Marek Nessa Orvil "
    "Pella Quill Rusko Selva Tamsin Ulrik Vanna Wendel Xarin Yolan Zephe"
).split()
FAMILY_WORDS = (
    "Ambersley Brookvane Castorel Dunmere Elderholt Fennick Grisdale Harrowgate Ilverton Juniper "
    "Kestrell Larkspur Morrow Northcott Oakhurst Penhallow Quarrier Redfern Stonebridge Thistle "
    "Underhill Valcourt Whitlock Yarrow"
).split()
# Invented mail domains.
MAIL_DOMAINS = ("mailbox.example", "postfield.test", "inkwell.example", "relay-mail.test")


def _pick(words: tuple[str, ...] | list[str], h) -> F.Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(h, F.lit(len(words))) + 1).cast("int"))


def generate_accounts(spark: SparkSession, n: int, seed: int, country_codes: DataFrame) -> DataFrame:
    """``n`` rows ``(id, name, email, country)`` with ids 0 to n-1; emails may collide.

    Countries are drawn from ``country_codes.code``: the codes are numbered in
    sorted order and each row picks one by hash.
    """
    def h(field: str):
        return F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))

    base = spark.range(n).select(F.col("id").cast("long").alias("id"))
    given = _pick(GIVEN_WORDS, h("given"))
    family = _pick(FAMILY_WORDS, h("family"))
    people = base.select(
        "id",
        F.concat_ws(" ", given, family).alias("name"),
        F.lower(
            F.concat(
                given, F.lit("."), family, F.lit("."), F.pmod(h("tag"), F.lit(10_000)).cast("string"),
                F.lit("@"), _pick(MAIL_DOMAINS, h("domain")),
            )
        ).alias("email"),
        h("country").alias("_h"),
    )
    codes = country_codes.select("code").where(F.col("code").isNotNull()).distinct()
    numbered = codes.select("code", (F.row_number().over(Window.orderBy("code")) - 1).alias("_idx"))
    n_codes = numbered.count()
    if n_codes == 0:
        raise ValueError("country_codes holds no code to draw from")
    picked = people.withColumn("_idx", F.pmod(F.col("_h"), F.lit(n_codes)).cast("int"))
    return picked.join(small_side(numbered), "_idx").select(
        "id", "name", "email", F.col("code").alias("country")
    )
