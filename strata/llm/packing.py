"""Packing token sequences of one length by minimum bin slack.

Bins are planned from the histogram of piece lengths, which has at most as many rows as a sequence has
tokens.  Each bin starts with the longest length left; subset sums over the lengths still available, held
as a bitset, tell the fullest feasible rest.  The combination found is removed as often as its lengths
last, so a plan for any number of pieces is a short list.  Spark numbers the pieces of each length and
looks their places up in the plan.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Encoding, Tokenizer

from strata.llm.common import map_texts, ranked_in_groups, raw_texts, uniform
from strata.operators.ranking import materialize

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 0
# A worker remembers the tokens of the last so many to twice as many words.
CACHE_WORDS = 250_000
_RANGE_ROWS = 50_000
_MARKS = string.punctuation.encode()
# Tokens that end a word carry this suffix; words of letters are tokenized so many at a time and told apart by it.
_WORD_END = "</w>"
_LINE_WORDS = 1000


def _only_letters(word: bytes) -> bool:
    """Whether a word is all letters, also once normalized: a few letters then end in a mark, which joins the marks after them."""
    return word.isalpha() or unicodedata.normalize("NFC", word.decode("utf-8", "replace")).lower().isalpha()


class WordTokens:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, remembered word by word.

    This suits tokenizers that ignore case, split at white space and drop it, whose ids of a text are those of its words in turn.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self._known) > CACHE_WORDS:
            self._before, self._known = self._known, {}
        # The tokenizer ignores case, but for its special tokens, whose marks are tested for.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        fresh = set().union(*split).difference(self._known)
        self._known.update((w, self._before[w]) for w in fresh.intersection(self._before))
        unknown = fresh.difference(self._before)
        # Marks after letters are a token group of their own, so such a word is put together from its two parts.
        marked = {w: len(stem) for w in unknown if (stem := w.rstrip(_MARKS)) != w and _only_letters(stem)}
        parts = {part for w, n in marked.items() for part in (w[:n], w[n:])}
        self._learn((unknown.difference(marked) | parts).difference(self._known))
        self._known.update((w, self._known[w[:n]] + self._known[w[n:]]) for w, n in marked.items())
        for words in split:
            yield b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        letters, others = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            (letters if text.isalpha() else others).append((word, text))
        for at in range(0, len(letters), _LINE_WORDS):
            line = letters[at : at + _LINE_WORDS]
            ids = np.array(self._encode([" ".join(text for _, text in line)])[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
            if len(ends) == len(line):
                joined = ids.tobytes()
                self._known.update((w, joined[a:b]) for (w, _), a, b in zip(line, [0, *ends], ends, strict=False))
            else:
                # Some letters are written as several characters once normalized, and may then end a word early.
                others += line
        found = self._encode([text for _, text in others])
        self._known.update((w, np.array(f.ids, "<u4").tobytes()) for (w, _), f in zip(others, found, strict=True))

    def _encode(self, texts: list[str]) -> list[Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@functools.cache
def _word_tokens(path: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Tokenize whole texts, end each with ``END_ID`` and cut those over ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers file on every machine.  Returns ``key``, ``piece`` (from 0),
    ``start``, ``length``, ``ids_crc32`` and, on request, ``ids``.  A null text counts as empty and gives one
    piece, the end mark.
    """
    extra = [T.StructField("ids", T.ArrayType(T.IntegerType(), False))] if with_ids else []
    added = T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long")
    schema = T.StructType([T.StructField("_key", docs.schema[key].dataType), *added.fields, *extra])
    kinds = to_arrow_schema(schema)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owner = [], []
            for i, ids in enumerate(_word_tokens(tokenizer).encode(raw_texts(batch, "_text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<i4") if with_ids else None))
                    owner.append(i)
            columns = [batch.column(0).take(pa.array(owner, pa.int64()))]
            columns += [pa.array([r[i - 1] for r in rows], kinds.types[i]) for i in range(1, len(kinds.types))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows_in = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return map_texts(rows_in, "_text", schema, cut).withColumnRenamed("_key", key)


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of which lengths fill one bin best, the longest length available being among them.

    Bit ``s`` of the set says that lengths tried so far can add up to ``s``.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    left = capacity - lengths[0]
    mask, reach, tried = (1 << (left + 1)) - 1, 1, []
    for n in lengths:
        most, times = min(counts[n] - (n == lengths[0]), left // n), 1
        while most > 0 and not reach >> left & 1:
            times = min(times, most)
            tried.append((n, times, reach))
            reach |= (reach << (n * times)) & mask
            most, times = most - times, 2 * times
        if reach >> left & 1:
            break
    total, chosen = reach.bit_length() - 1, {lengths[0]: 1}
    for n, times, before in reversed(tried):
        if not before >> total & 1:
            chosen[n] = chosen.get(n, 0) + times
            total -= n * times
    return chosen


@dataclass(frozen=True)
class Layout:
    """Places of the pieces of one length: piece ``first[k] + i`` goes to the ``k``-th combination that uses the length."""

    first: np.ndarray
    uses: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_bins(histogram: dict[int, int], capacity: int) -> dict[int, Layout]:
    """Bins for all pieces, as one :class:`Layout` per length."""
    left, taken = dict(histogram), dict.fromkeys(histogram, 0)
    places: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in histogram}
    sequence = 0
    while left:
        chosen = fullest_combination(left, capacity)
        times, offset = min(left[n] // uses for n, uses in chosen.items()), 0
        for n, uses in chosen.items():
            places[n].append((taken[n], uses, sequence, offset))
            taken[n] += uses * times
            left[n] -= uses * times
            offset += n * uses
            if not left[n]:
                del left[n]
        sequence += times
    return {n: Layout(*np.array(rows, np.int64).T) for n, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece so that sequences of ``capacity`` tokens are as few as possible.

    ``pieces`` must give the same rows each time it is read (a written table); lengths are from 1 to
    ``capacity``.  Offsets in a sequence have no gaps.  An empty table stays empty.
    """
    counts = pieces.groupBy(length).count().limit(capacity + 1).collect()
    if any(r[0] is None or not 1 <= r[0] <= capacity for r in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    layouts = plan_bins({int(r[0]): r[1] for r in counts}, capacity)
    order = [F.xxhash64(*pieces.columns), *[F.col(c) for c in pieces.columns if not isinstance(pieces.schema[c].dataType, T.MapType)]]
    buckets = max(1, sum(r[1] for r in counts) // _RANGE_ROWS)
    ranked = ranked_in_groups(pieces, [length], uniform(*pieces.columns), order, buckets, "_rank")
    names = pieces.columns
    schema = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL("sequence_id long, offset long").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch.column(length).to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros_like(ranks), np.zeros_like(ranks)
            for n in np.unique(sizes):
                own, plan = sizes == n, layouts[int(n)]
                k = np.searchsorted(plan.first, ranks[own], side="right") - 1
                nth, slot = np.divmod(ranks[own] - plan.first[k], plan.uses[k])
                sequence[own], offset[own] = plan.sequence[k] + nth, plan.offset[k] + slot * n
            columns = [batch.column(c) for c in names] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """Tokenize, cut and pack whole documents; ``tokenizer`` defaults to the word tokenizer in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(materialize(tokenized_pieces(docs, path, capacity, key, with_ids=with_ids), "pieces"), capacity)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the joined ``ids`` of every sequence, from pieces packed with their ids."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("_parts"))
    return parts.select("sequence_id", F.flatten("_parts.ids").alias("ids"))
