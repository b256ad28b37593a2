"""Packing: ids as the tokenizer gives them, no token lost, few sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightlens.llm import packing
from tests.llm.helpers import documents, sentences

# Made up for the test: clitics, digits, special tokens, odd white space, marks to be composed, Greek and Turkish capitals.
ODD = [
    None, "", " ", "It's WE'LL 12,345.67!!", "<|endoftext|> a<|startoftext|>b", "a b\x85c\x1cd e\x0bf", "école É ΑΣ İI",
    "naïve Çà ÿ ß µ ª ² ½ ­", "日本語テキスト 한국어 🙂🙂", "''' 's't 'sx", "x\u0000y", "ẞ ﬁ Ǆ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.tokenizer_path())


def test_ids_are_those_of_the_tokenizer(tokenizer):
    words = packing.WordTokenizer(packing.tokenizer_path())
    for text in ODD + sentences(20, 50):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected, text


def test_pieces_fill_sequences_without_gap_or_loss(spark, tokenizer):
    texts = ODD + sentences(150, 40) + ["word " * 500]
    docs = documents(spark, texts + texts[-3:], [*range(len(texts)), *range(len(texts) - 3, len(texts))])
    rows = packing.pack(packing.token_pieces(docs, packing.tokenizer_path(), 128), 128).collect()
    of, inside = defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        inside[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [(n, at, len(ids[at : at + 128]), zlib.crc32(ids[at : at + 128].tobytes())) for n, at in enumerate(range(0, len(ids), 128))]
        times = 2 if i >= len(texts) - 3 else 1
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in of[i]) == sorted(cuts * times)
    for parts in inside.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(inside) <= 1.02 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), packing.tokenizer_path())).count() == 0


def test_crossover_keeps_each_document_once_and_evolution_never_gets_worse():
    rng = packing.random.Random(3)
    sizes = [rng.randint(20, 70) for _ in range(300)]
    first = packing.best_fit([], sizes, list(range(300)), 100)
    other = packing.best_fit(packing.best_fit([], sizes, list(range(0, 300, 2)), 100), sizes, list(range(1, 300, 2)), 100)
    child = packing.crossover(first, other, sizes, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(sum(sizes[i] for i in b) <= 100 for b in child)
    number = packing.evolve(sizes, None, 100, 1)
    assert max(packing.evolve(sizes, number, 100, 2)) <= max(number) < len(first)


@pytest.mark.parametrize(("least", "most"), [(450, 900), (300, 1100), (1, 60), (2, 2047), (700, 700)])
def test_pieces_of_any_length_fill_sequences_well(least, most):
    rng = packing.random.Random(7)
    sizes = [rng.randint(least, most) for _ in range(4000)]
    bins = packing.well_fitting(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(4000))
    assert all(sum(sizes[i] for i in b) <= 2048 for b in bins)
    number = packing.evolve(sizes, None, 2048, 1)
    bound = 2000 if least == 700 else sum(sizes) / 2048
    assert max(number) + 1 <= 1.02 * bound + 1


def _fewest(sizes, length):
    """The least number of sequences, over all subsets: the fewest full ones, then the least used of the last."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        options = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                count, used = best[subset ^ 1 << i]
                options.append((count, used + size) if used + size <= length else (count + 1, size))
        best.append(min(options))
    return best[-1][0]


@pytest.mark.parametrize("seed", range(12))
def test_few_pieces_take_the_least_number_of_sequences(seed):
    rng = packing.random.Random(seed)
    sizes = [rng.randint(15, 70) for _ in range(rng.randint(6, 12))]
    number = packing.evolve(sizes, None, 100, 1)
    assert max(number) + 1 == _fewest(sizes, 100)
    assert all(sum(s for s, n in zip(sizes, number) if n == k) <= 100 for k in set(number))
