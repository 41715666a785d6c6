import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing, sharding
from strata.llm.common import uniform
from tests.llm.texts import no_documents, odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_combinations_are_the_fullest_that_hold_the_longest_length():
    rng = random.Random(2)
    for _ in range(80):
        counts = {n: rng.randint(1, 2) for n in rng.sample(range(1, 30), 5)}
        pieces = [n for n, c in counts.items() for _ in range(c)]
        chosen = packing.fullest_combination(counts, 30)
        assert max(counts) in chosen and all(counts[n] >= c for n, c in chosen.items())
        sums = [sum(s) for k in range(len(pieces) + 1) for s in itertools.combinations(pieces, k) if max(counts) in s]
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= 30)


def test_packed_documents_give_back_their_tokens(spark):
    docs = odd_documents(spark)
    packed = packing.pack_documents(docs, TOKENIZER, capacity=256, with_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect())
    sequences: dict = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    joined = {r.sequence_id: r.ids for r in packing.packed_sequences(packed).collect()}
    assert joined == {k: [i for r in own for i in r.ids] for k, own in sequences.items()}
    whole: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.piece)):
        whole.setdefault(r.doc_id, []).extend(r.ids)
    single = [ids for k, ids in whole.items() if k not in (None, 3)]
    assert all(ids in want for ids in single)
    assert sum(map(len, want)) == sum(r.length for r in rows)


def test_word_by_word_tokens_equal_those_of_the_whole_text():
    texts = ["Plain words, again words.", "end!?* (both) it's 'tis don't'", "ab12 a-b c_d x9.", "\u0130stanbul \u0130.", "\u0915\u093c\u0958x \u0958,", "stra\u00dfe,%%% \u03a3\u03a3. \ufb01n", "a<|endoftext|> b", "...", ""]
    tokenizer, words = Tokenizer.from_file(TOKENIZER), packing.WordTokens(TOKENIZER)
    for group in ([t] for t in texts), [texts], [texts]:
        for batch in group:
            want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in batch]
            assert list(words.encode([t.encode() for t in batch])) == want


def test_empty_tables_and_wrong_lengths(spark):
    assert packing.pack_documents(no_documents(spark), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 300)], "doc_id long, length long"), 256)


def test_shards_are_equal_and_hold_the_same_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_RANGE_ROWS", 40)
    docs = odd_documents(spark, 400).select("doc_id", "source", "rank")
    rows = sharding.interleave_shards(docs.withColumnRenamed("rank", "slot"), 7).collect()
    assert len(rows) == docs.count()
    shards = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    for source in {r.source for r in rows}:
        held = [sum(r.source == source and r.shard == s for r in rows) for s in range(7)]
        assert max(held) - min(held) <= 2
    assert sharding.interleave_shards(no_documents(spark), 3).count() == 0


def test_many_small_sources_spread_over_all_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_RANGE_ROWS", 100)
    rows = [(i, "large" if i < 1000 else f"small {i}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    got = {r.doc_id: (r.shard, r.slot) for r in sharding.interleave_shards(docs, 8).collect()}
    for shard in range(8):
        own = [i for i, (s, _) in got.items() if s == shard]
        assert len(own) == 250 and 90 < sum(i < 1000 for i in own) < 160

    # The same by sorting everything in one place.
    drawn = docs.select("doc_id", "source", uniform("doc_id", seed=7).alias("u"), uniform("source", seed=8).alias("offset")).collect()
    placed = []
    for source in {r.source for r in drawn}:
        own = sorted((r for r in drawn if r.source == source), key=lambda r: (r.u, r.doc_id))
        placed += [((rank + r.offset) / len(own), source, r.u, r.doc_id) for rank, r in enumerate(own)]
    order = [p[3] for p in sorted(placed)]
    want = {i: (at * 8 // 2000, at % 250) for at, i in enumerate(order)}
    assert got == want
