"""Toxicity: spelling errors, quotation, and accuracy on held-out made-up documents."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightlens.llm import toxicity
from tests.llm.helpers import documents, sentences


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.lists(st.text("abc", min_size=1, max_size=8), max_size=6), st.text("abc", min_size=4, max_size=9))
def test_lexicon_finds_just_the_terms_within_one_error(terms, word):
    near = toxicity.Lexicon(terms).near(word)
    allowed = {t for t in terms if t == word or len(t) >= toxicity.FUZZY_LENGTH and distance(t, word) <= 1}
    assert near in allowed if allowed else near is None


# Made up for the test: invented insults in and beside quotations.
@pytest.mark.parametrize(
    ("text", "abuse", "quoted"),
    [
        ('a "grobnak" b', 0, 1),
        ("er „war ein grobnak“ und du dunzel", 1, 1),
        ("er »war ein grobnak« und du dunzel", 1, 1),
        ("« un grobnak » et dunzel « un grobnak »", 1, 2),
        ("“a grobnak” and dunzel “a grobnak”", 1, 2),
        ("„er »ist« ein grobnak“ dunzel", 1, 1),
        ("„»grobnak« dunzel“ vok", 0, 2),
        ('a 5" pipe, you grobnak, and "a dunzel" there', 1, 1),
        ('a " b grobnak dunzel', 2, 0),
        ("“" + "a " * 40 + "grobnak” dunzel “grobnak”", 2, 1),
        ('a "b\ngrobnak" dunzel', 2, 0),
    ],
)
def test_only_closed_quotations_excuse(text, abuse, quoted):
    found = toxicity._sums(text, toxicity.Lexicon(["grobnak", "dunzel"]), frozenset(), {})
    assert (found[0] > 0, round(math.expm1(found[2]))) == (abuse > 0, quoted)
    assert abuse <= math.expm1(found[0]) + 1e-9 <= 1.5 * abuse + 1e-6


# Made up for the test: invented insults with digits and signs for letters.
@pytest.mark.parametrize(
    ("text", "misspelled", "exact"),
    [
        ("you gr0bnak", 1, 0),
        ("you (gro-bnak)!", 1, 0),
        ('"a" b d4nzel... and "c"', 1, 0),
        ("dunze1, gr*bnak", 2, 0),
        ("dunzel/grobnak's", 0, 2),
        ("gr0bn4k 12345 du-nz-el", 0, 0),
        ("dun-el", 0, 0),
    ],
)
def test_signs_inside_a_word_are_errors_too(text, misspelled, exact):
    found = toxicity._sums(text, toxicity.Lexicon(["grobnak", "dunzel"]), frozenset({"dun-el"}), {})
    assert (found[0] > 0, found[1] > 0, found[2]) == (exact > 0, misspelled > 0, 0)
    assert misspelled <= math.expm1(found[1]) + 1e-9 <= 1.5 * misspelled + 1e-6


def test_learned_scores(spark):
    # Made up for the test: invented insults in invented prose; a few labels are null or have no document.
    rng, insults = random.Random(5), ["grobnak", "smirfle", "dunzel", "vok"]
    texts, toxic = sentences(600, 40, vocabulary=3000), []
    texts = [t.replace("w", rng.choice("kptm")).translate(str.maketrans("0123456789", "aeioubdfgl")) for t in texts]
    for i in range(600):
        toxic.append(i % 4 == 0)
        if toxic[-1]:
            words = texts[i].split()
            for _ in range(3):
                words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
            texts[i] = " ".join(words)
    labels = [(i, int(t)) for i, t in enumerate(toxic) if i < 400] + [(5, None), (None, 1), (9999, 1)]
    docs = documents(spark, texts)
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(insults) <= set(model.terms)
    rows = docs.select("doc_id", toxicity.toxicity("text", model)["score"].alias("s")).where("doc_id >= 400").collect()
    assert all((r.s >= 0.7) == toxic[r.doc_id] for r in rows)
    odd = ["a grobnack and a smirfel dunzzel", 'he wrote "grobnak" here', None, "", "x " * 200_000 + "grobnak dunzel smirfle"]
    found = [r.m for r in documents(spark, odd).select(toxicity.toxicity("text", model).alias("m")).collect()]
    assert found[0].misspelled > 0 and found[0].abuse == 0 and found[0].score > found[2].score
    assert found[1].quotation > 0 and found[1].abuse == 0
    assert found[2].score == found[3].score < 0.7 <= found[4].score


def test_without_labels_every_text_scores_zero(spark):
    model = toxicity.learn(documents(spark, ["a b"]), spark.createDataFrame([], "doc_id long, toxic int"))
    rows = documents(spark, ["a", None]).select(toxicity.toxicity("text", model)["score"].alias("s")).collect()
    assert all(r.s < 1e-9 for r in rows)
