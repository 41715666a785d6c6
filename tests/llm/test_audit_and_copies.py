import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.llm import exact_dedup, filter_audit
from tests.llm.texts import no_documents, odd_documents, prose


def _folded(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[_folded(text)].append(i)
    found = []
    for text, ids in groups.items():
        stays = max((i for i in ids if i is not None), default=None)
        found += [(i, stays, len(ids), i == stays, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return Counter(found)


def _cased(spark):
    """Invented texts that differ in the case of ASCII letters, of other letters, or in white space."""
    return [(900 + i, t) for i, t in enumerate(["Same TEXT", "same text", "SAME text ", "Über", "über", "ÜBER", "İx", "ix", "K", "k", "K"])]


def test_copies_equal_plain_groups(spark):
    docs = odd_documents(spark).unionByName(spark.createDataFrame(_cased(spark), "doc_id long, text string"), allowMissingColumns=True)
    docs = docs.withColumns({"key": F.lit(1), "digest": F.lit("own"), "slot": F.lit(2), "bucket": F.lit(3)})
    want = _copies([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert Counter(map(tuple, exact_dedup.mark_copies(docs).collect())) == want
    # Keys of one bit chain all texts under two keys.
    assert Counter(map(tuple, exact_dedup.mark_copies(docs, hashed=lambda t: F.xxhash64(t).bitwiseAND(1)).collect())) == want
    assert exact_dedup.mark_copies(no_documents(spark)).count() == 0


def test_a_text_with_most_of_the_rows(spark):
    rows = [(i, "Copied text" if i % 3 else f"text {i}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, exact_dedup.mark_copies(docs).collect())) == _copies(rows)


def test_directory_splits_overfull_buckets_only(spark):
    rng = random.Random(3)
    # Three quarters of the keys begin with the same eight bits.
    keys = [rng.getrandbits(64) if i % 4 == 0 else (0xAB << 56) | rng.getrandbits(56) for i in range(4000)]
    signed = spark.createDataFrame([(k - (1 << 64) if k >> 63 else k,) for k in keys], "key long")
    buckets = {r["slot"]: r["bucket"] for r in exact_dedup.grow_directory(signed, 100).collect()}
    assert sorted(buckets) == list(range(1 << 16))
    assert max(Counter(buckets[k >> 48] for k in keys).values()) <= 100
    sizes = Counter(buckets.values())
    assert all(bucket % size == 0 and size & (size - 1) == 0 for bucket, size in sizes.items())
    assert min(sizes.values()) < 16 < max(sizes.values())
    assert set(r["bucket"] for r in exact_dedup.grow_directory(signed.limit(0), 100).collect()) == {0}


def _audit(rows, filters):
    """rows: (part, set of failed filters, flag)."""
    found = []
    for part in {r[0] for r in rows}:
        own, total, steps = [r for r in rows if r[0] == part], Counter(), []
        for order in itertools.permutations(filters):
            left = own
            for n, name in enumerate(order):
                removed, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                total[name] += len(removed)
                failing = sum(name in r[1] for r in own)
                alone = sum(r[1] == {name} for r in own)
                steps.append((part, "".join(order), n + 1, len(left), len(removed), failing - len(removed), alone, sum(r[2] for r in removed), name))
        found += [(*s[:-1], total[s[-1]]) for s in steps]
    return Counter(found)


def _failed(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": first,
    }
    return {name for name, failed in checks.items() if failed}


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([20, 49, 50, 80])) for _ in range(40)]
    texts += [t.upper() if i % 2 else f"{t} 5%" for i, t in enumerate(texts[:20])] + ["ka lo " * 60, " ".join("ab") * 50, ""]
    rows = [(i, rng.choice(texts), rng.choice(["s0", "s1", None]), i % 5 == 0) for i in range(200)]
    rows += [(200, None, "empty", True), (201, prose(rng, 70, "xb"), "clean", True), (202, prose(rng, 30_000), None, False)]
    docs = spark.createDataFrame([*rows, (None, "x", "s0", True)], "doc_id long, text string, source string, flag boolean").withColumn("filter", F.lit("own"))
    text = F.coalesce("text", F.lit(""))
    keep = {"part": F.coalesce("source", F.lit("")), "flag": F.col("flag")}
    failing, audited = filter_audit.store_failing_ids(docs, filter_audit.text_rules(text), "E", text, keep)
    got = filter_audit.audit_filters(failing, audited, list("ABCDE"), lost=["flag"])
    smallest = {}
    for i, t, *_ in rows:
        smallest.setdefault(t or "", i)
    want = _audit([(s or "", _failed(t or "", smallest[t or ""] < i), f) for i, t, s, f in rows], "ABCDE")
    assert Counter(map(tuple, got.collect())) == want


def test_audit_of_an_empty_table(spark):
    docs = no_documents(spark)
    failing, audited = filter_audit.store_failing_ids(docs, filter_audit.text_rules(F.col("text")), "E", F.col("text"), {"part": F.col("source")})
    assert filter_audit.audit_filters(failing, audited, list("ABCDE")).count() == 0
