import random

import numpy as np
import pytest
import xxhash

from strata.llm import simhash_dedup as sd
from tests.llm.texts import no_documents, odd_documents


def _plain_fingerprint(text: str | None, shingle: int) -> int:
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int], distance: int) -> list[int]:
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def _near_prints(count: int, seed: int) -> list[int]:
    """Invented fingerprints: chains and clusters whose neighbours differ in up to 4 bits."""
    rng = random.Random(seed)
    found = [rng.getrandbits(64) for _ in range(5)]
    while len(found) < count:
        found.append(rng.choice(found) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}))
    return list(dict.fromkeys(found))


@pytest.mark.parametrize("together", [64, 3])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_groups_equal_brute_force(spark, monkeypatch, together, distance):
    monkeypatch.setattr(sd, "PAIRWISE_FINGERPRINTS", together)
    prints = _near_prints(300, seed=distance)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.fingerprint: r.group for r in sd.near_duplicate_groups(table, distance).collect()}
    want = _groups(prints, distance)
    assert len(got) == len(prints)
    assert len({(got[p], g) for p, g in zip(signed, want, strict=True)}) == len(set(got.values())) == len(set(want))


def test_labels_of_odd_documents(spark):
    docs = odd_documents(spark)
    got = sd.label_near_duplicates(docs).collect()
    rows = docs.collect()
    assert len(got) == len(rows)
    prints = [_plain_fingerprint(r.text, 3) for r in rows]
    groups = _groups(prints, 2)
    least = {g: min((r.doc_id for r, h in zip(rows, groups, strict=True) if h == g and r.doc_id is not None), default=None) for g in groups}
    want = {(r.doc_id, p if p < 1 << 63 else p - (1 << 64), least[g]) for r, p, g in zip(rows, prints, groups, strict=True)}
    assert {tuple(r) for r in got} == want


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(_groups([_plain_fingerprint(r.text, 3) for r in rows], 2)))
    assert sd.drop_near_duplicates(no_documents(spark)).count() == 0


def test_larger_distances_are_refused(spark):
    with pytest.raises(ValueError):
        sd.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)
