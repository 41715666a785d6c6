import random
from collections import Counter

import pytest

from strata.llm import repeats
from strata.llm.run_length_index import longest_matches
from tests.llm.texts import no_documents, odd_documents, prose


def _plain_cut(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        found.append((bytes(b for b, g in zip(t, gone) if not g), runs))
    return found


def test_longest_matches_equal_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        texts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 25))) for _ in range(rng.randint(1, 6))]
        suffixes = [t[i:] for t in texts for i in range(len(t) + 1)]

        def common(a: bytes, b: bytes) -> int:
            return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

        want = [max((common(a, b) for j, b in enumerate(suffixes) if i != j), default=0) for i, a in enumerate(suffixes)]
        assert longest_matches(texts).tolist() == want


@pytest.mark.parametrize("indexed", [5000, 1])
def test_cuts_equal_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(repeats, "INDEXED_SEGMENTS", indexed)
    rng = random.Random(5)
    passages = [prose(rng, 30, "xb") for _ in range(4)]
    texts = [prose(rng, 20) + rng.choice(passages)[rng.randint(0, 9) :] + prose(rng, rng.randint(0, 40)) for _ in range(40)]
    # A text that repeats itself, copies, a repeat of exactly the length and one that is a byte short.
    texts += ["ab " * 200, texts[0], texts[0], "q" + texts[1][:64] + "w", "e" + texts[2][3:66] + "r", "é" * 50 + passages[0], "", None]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in repeats.cut_repeats(docs, 64, keep=["doc_id"]).collect()}
    plain = [(t or "").encode() for t in texts]
    for i, (kept, runs) in enumerate(_plain_cut(plain, 64)):
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (kept, len(plain[i]), len(plain[i]) - len(kept), runs)


def test_odd_documents_keep_rows_and_columns(spark):
    docs = odd_documents(spark)
    cut = repeats.remove_repeats(docs, 64)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()
    assert cut.where("text is null").count() == docs.where("text is null").count()
    assert repeats.remove_repeats(no_documents(spark)).count() == 0


def test_no_part_of_a_character_is_left(spark):
    # The repeat starts in the middle of a two-byte character: both letters begin with the same byte or end alike.
    same = "©" * 40
    docs = spark.createDataFrame([(1, "é" + same + "a"), (2, "ĩ" + same + "b")], "doc_id long, text string")
    texts = {r.text for r in repeats.remove_repeats(docs, 40).collect()}
    assert all("�" not in t for t in texts)
