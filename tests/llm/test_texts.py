"""Main text of pages, licence notices and languages on small made-up inputs."""

from __future__ import annotations

import random
import time

import pytest

from freightlens.llm import html_text, language_id, license_scan
from tests.llm.helpers import documents

PROSE = "The harbour was quiet in the morning and the boats that had come in with the tide lay by the wall."


# Made up for the test: pages with everything that surrounds an article, and broken ones.
@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        (f"<p>{PROSE}", PROSE),
        (
            f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body class='has-sidebar'>"
            f"<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class='ad'>Buy the best of the best</div>"
            f"<article><header><h1>Tides &amp;amp; boats</h1></header><p><b>{PROSE}<br><p>Be&shy;low\n\t the&nbsp;wall.</p>"
            f"<form>Name <input></form><aside><p>{PROSE}</p></aside><!-- <p>no</p> --><p>On<i>e</i>.</p></article>"
            f"<section id='comments'><div>{PROSE}</div><div>Nice!</div></section><footer>&copy; me</footer></body>",
            f"Tides &amp; boats {PROSE} Be\xadlow the wall. One.",
        ),
        (f"<div><a href=/>One</a> <a href=/>Two</a></div><p>Short.</p><p>{PROSE}</p><div role=navigation>Menu</div>", f"Short. {PROSE}"),
        (f"<div class='cookie-notice'><p>{PROSE}</p></div><main><p>Yes.</p></main><p>{PROSE}</p>", "Yes."),
        (f"<!doctype html><head><title>T</title><style>p{{}}</style><meta charset=utf-8><body><p>{PROSE}", PROSE),
        (f"<head><title>T</title><body><article><p>{PROSE}</article>", PROSE),
        (
            f"<h1>Tides</h1><div class=post><p>{PROSE}</p><p>Low.</p></div><div id=comments>"
            f"<article class=comment-body><p>I was there and it was not quiet. {PROSE}</p></article></div>",
            f"Tides {PROSE} Low.",
        ),
        (f"<div class=post><p>{PROSE}</p></div><article class='comment-body even'><p>No. {PROSE}</p></article>", PROSE),
        (f"<div id=comments><p>No.<article><p>{PROSE}</article></div><p>{PROSE}</p>", PROSE),
        (f"<p>One. {PROSE}</p><article class='post tag-search'><h1>Two</h1><p>{PROSE}</article>", f"One. {PROSE} Two {PROSE}"),
        (f"<nav><ul><li>Home<article><p>{PROSE}</article><p>{PROSE}", f"{PROSE} {PROSE}"),
        (f"<ul><li class=ad>{PROSE}<li class=ad>{PROSE}<li>{PROSE}</ul>", PROSE),
        (f"<main><nav><a href=/>Home</a></nav></main><p>{PROSE}</p>", PROSE),
        *(
            (page.format(f"<{part}><h2>On it</h2><p>{PROSE}</p><p>Short.</p></{part.split()[0]}>"), f"{PROSE} On it {PROSE} Short.")
            for page in (f"<article><p>{PROSE}</p>{{}}</article>", f"<div class=has-sidebar><p>{PROSE}</p>{{}}</div>")
            for part in ("section id=related-work", "section id=search-and-replace", "div id=comment-syntax", "section id=search")
        ),
        (f"<article><h2 id=search>Search</h2><p>{PROSE}</p><pre>a <i class='token comment'># b</i></pre></article>", f"Search {PROSE} a # b"),
        (
            f"<article><p>{PROSE}</p><div class=share-bar>Share it</div><div class=related-posts>{PROSE}</div>"
            f"<div id=comments>{PROSE}</div></article><div id=sidebar>{PROSE}</div>",
            PROSE,
        ),
        ("<p>" + "the word " * 60_000, ("the word " * 60_000).strip()),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


# Made-up prose in languages without stop words of their own in the list.
FOREIGN = {
    "Italian": ["Il mattino seguente partirono presto verso il porto, dove li attendeva una nave carica di legname e sale.",
                "Nessuno parlava; soltanto il vento muoveva le vele e portava odore di pioggia dalla costa vicina."],
    "Polish": ["Nazajutrz rano wyruszyli do portu, gdzie czekał już statek załadowany drewnem oraz workami soli kamiennej.",
               "Nikt się nie odzywał; tylko wiatr poruszał żaglami i przynosił zapach deszczu znad pobliskiego wybrzeża."],
    "Russian": ["На следующее утро они отправились в порт, где их уже ждал корабль, гружённый лесом и мешками соли.",
                "Никто не говорил ни слова; только ветер шевелил паруса и приносил запах дождя с близкого берега."],
    "Chinese": ["第二天清晨他们出发前往港口，一艘满载木材和盐的船已经在那里等候多时，船长站在甲板上。",
                "没有人说话，只有风吹动船帆，从附近的海岸带来雨的气味，远处的灯塔慢慢熄灭。"],
}


@pytest.mark.parametrize("language", FOREIGN)
@pytest.mark.parametrize("around", ["article", "div"])
def test_articles_in_other_languages_beside_links(language, around):
    first, second = FOREIGN[language]
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Link {i} {first[:20]}</a>" for i in range(5)) + "</ul>"
    notice = "<div>We use cookies on this site to make it work, and to see how it is used by those who visit it.</div>"
    page = f"{menu}<{around}><h1>{first[:9]}</h1><p>{first}<p>{second}<p><a href=x>{second[:30]}</a></{around}>{menu}"
    assert html_text.main_text(page) == f"{first[:9]} {first} {second}"
    assert f"{first} {second}" in html_text.main_text(page + notice)


@pytest.mark.parametrize(
    "page",
    ["<a" * 100_000, "x <b y " * 30_000, "<script" * 50_000, '<a b=">" ' * 30_000, "<a b='" * 50_000, "<!--" * 50_000 + ">",
     "<p>" * 30_000, "<li><div>" * 20_000, "<" * 200_000 + ">"],
)
def test_broken_markup_takes_no_time(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 2


def test_quotes_in_tags():
    assert html_text.main_text(f"""<div class="x""><p title='a > b'>{PROSE}</p><p data-a="c>d" ">{PROSE}""") == f"{PROSE} {PROSE}"
    assert html_text.main_text(f"<p>{PROSE}</p><!-- a > b") == PROSE
    assert html_text.main_text(f"<p>{PROSE}</p><img src=x") == PROSE
    assert html_text.main_text(f"<p>{PROSE} 3 < 4") == f"{PROSE} 3 < 4"


def test_pages_as_a_column(spark):
    rows = documents(spark, [f"<p>{PROSE}</p>", None]).select(html_text.extract("text").alias("t")).collect()
    assert [r.t for r in rows] == [PROSE, ""]


def brute(text):
    words, word = [], ""
    for c in (text or "") + " ":
        c = c.lower() if c.isascii() else c
        if c >= "\x80" or c.isdigit() or "a" <= c <= "z":
            word += c
        elif word:
            words.append(word)
            word = ""
    hits = [(i, label) for i in range(len(words)) for phrase, label in license_scan.BASE.items()
            if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(hits), min(hits, default=[None])[0], max(hits, default=[None])[0], ",".join(sorted({x for _, x in hits}))


def test_base_places_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["MIT", "license", "apache", "General", "public", "lesser", "é", "a1", "permit", "licenses"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", "_"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "mit license " * 50_000, "İMIT license"]
    rows = documents(spark, texts).select("doc_id", license_scan.licences("text").alias("m")).select("doc_id", "m.*").collect()
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize(
    ("expression", "postfix", "limit"),
    [
        ("MIT", ["mit"], 0.1),
        ("MIT OR GPL-3.0-only AND BSD-3-Clause */", ["mit", "gpl-3.0-only", "bsd-3-clause", "and", "or"], 0.1),
        ("(MIT OR GPL-2.0) AND X-1", ["mit", "gpl-2.0", "or", "x-1", "and"], 0.7),
        ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0", "classpath-exception-2.0", "with"], 0.5),
        ("Apache-2.0. This file is", ["apache-2.0"], 0.1),
        ("(MIT AND", ["mit"], 0.1),
        ("MIT and was written by us", ["mit"], 0.1),
        ("MIT OR LicenseRef-ours with care", ["mit", "licenseref-ours", "or"], 0.1),
    ],
)
def test_licence_expressions(expression, postfix, limit):
    assert license_scan.parse(expression) == postfix
    assert license_scan.evaluate(postfix)[1] == pytest.approx(limit)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", "mit"),
        ("* Redistribution and use in source and binary forms, with or without modification", "bsd"),
        ("BSD 3-Clause License", "bsd-3-clause"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or", "isc"),
        ("SPDX-License-Identifier: MIT and was written by us", "mit"),
        ("We took the bus and the licence plate was free of charge.", ""),
    ],
)
def test_notices_of_real_files(text, labels):
    assert license_scan.scan(text, license_scan.automaton())[5] == labels


def test_tag_without_expression():
    assert license_scan.parse("") is None and license_scan.parse("OR MIT") is None
    found = license_scan.scan("x SPDX-License-Identifier: \n SPDX-License-Identifier: MIT", license_scan.automaton())
    assert found[5] == "mit"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    # Made up for the test: seven languages that differ in their syllables.
    syllables = {f"l{i}": [a + b for a in rng.sample("bcdfghklmnprst", 6) for b in rng.sample("aeiouäéø", 2)] for i in range(7)}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(40)), x) for i in range(700) for x in [f"l{i % 7}"]]
    rows += [(1000, None, "l1"), (1001, "a b", None), (None, "", "l2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 500 or doc_id >= 1000 or doc_id is null"))
    found = docs.where("doc_id >= 500").select("doc_id", "lang", language_id.language("text", model).alias("m")).collect()
    assert sum(r.m.lang == r.lang for r in found if r.doc_id < 1000) >= 195
    for text in (None, "", "12 ... 34", "#" * 10):
        assert language_id.identify(text, model) == ("und", 0.0)
    assert language_id.identify((rows[3][1] + " ") * 9000, model)[0] == "l3"
    assert language_id.identify("abc", language_id.learn(docs.limit(0))) == ("und", 0.0)


def test_rare_languages_are_learned_from_a_small_sample(spark):
    # Made up for the test: one language has nearly all rows, two have five each, one document has two languages.
    rows = [(i, "bababa babo", "many") for i in range(3000)] + [(3000 + i, "xyxyxy xyzy", "few") for i in range(5)]
    rows += [(4000 + i, "qoqoqo qoru", "rare") for i in range(5)] + [(1, "bababa babo", "rare")] * 2
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 90)
    assert model.languages == ["few", "many", "rare"]
    assert [language_id.identify(t, model)[0] for t in ("babo", "xyxy", "qoqo")] == ["many", "few", "rare"]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 6, 40])
def test_codewords_differ(count):
    code = language_id.codewords(count)
    assert len({tuple(c) for c in code.tolist()}) == count
