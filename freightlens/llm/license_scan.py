"""Licence notices in texts: phrases by Aho-Corasick, identifier tags by a small expression parser.

A text is reduced to its lower-cased words, and one automaton finds every
notice phrase in it. Where the phrase of an identifier tag occurs, the
expression behind the tag (identifiers joined by AND, OR and WITH) is put in
postfix order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Other notices by phrase.
NOTICES = {
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons": "cc",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "boost software license": "bsl",
    "european union public": "eupl",
    "sil open font license": "ofl",
    # Opening words of licence texts that need not name themselves.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "altered source versions must be plainly marked as such": "zlib",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\n\r]*)", re.I)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][\w.+-]*")
# First parts of licence identifiers. Behind an operator, other words are prose.
FAMILIES = frozenset(
    """0bsd afl agpl apache apsl artistic blueoak bsd bsl cc cc0 cddl cecill cpl documentref ecl epl eupl gfdl gpl ijg intel ipl
    isc lgpl libpng licenseref lppl mit mpl ms mulanpsl ncsa npl odbl odc ofl openssl osl postgresql psf python qpl ruby
    sleepycat unicode unlicense upl vim w3c wtfpl x11 zlib zpl""".split()
)
BINDING = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z and blanks all other ASCII characters but digits and a-z.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def restriction(licence: str) -> float:
    """How much a licence asks of those who use a text, from 0 (nothing) to 1 (no use)."""
    if licence.startswith(("mit", "bsd", "isc", "apache", "cc0", "unlicense", "public-domain", "zlib")):
        return 0.1
    if licence.startswith(("lgpl", "mpl", "epl", "cc-by-4", "cc-by-3")) or licence in ("cc-by", "cc"):
        return 0.4
    if "-nc" in licence or "-nd" in licence or licence in ("proprietary", "all-rights-reserved"):
        return 1.0
    return 0.7


def _is_identifier(name: str, operator: str) -> bool:
    """Whether a word behind an operator names a licence, or behind WITH an exception; unknown ones end with a version."""
    if operator == "with":
        return "exception" in name
    return re.split("[-.+]", name)[0] in FAMILIES or re.search(r"-\d", name) is not None


def parse(expression: str) -> list[str] | None:
    """Postfix order of the licence expression at the start of a text; None if there is none.

    WITH binds closest, then AND, then OR. Reading stops where no expression
    can go on, so prose after an identifier is left out.
    """
    output: list[str] = []
    stack: list[str] = []
    want = True  # an identifier or an opening bracket comes next
    for token in TOKEN.findall(expression):
        name = token.lower()
        if want and output and token not in "()" and not _is_identifier(name, stack[-1] if stack else ""):
            break
        if want and token == "(":
            stack.append(name)
        elif want and token != ")" and name not in BINDING:
            output.append(name.rstrip("."))
            want = False
        elif not want and name in BINDING:
            while stack and stack[-1] != "(" and BINDING[stack[-1]] >= BINDING[name]:
                output.append(stack.pop())
            stack.append(name)
            want = True
        elif not want and token == ")" and "(" in stack:
            while stack[-1] != "(":
                output.append(stack.pop())
            stack.pop()
        else:
            break
    if want and stack and stack[-1] in BINDING:
        stack.pop()  # an operator without a right side
    output += [t for t in reversed(stack) if t != "("]
    return output or None


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences of an expression and its restriction: AND takes the stricter side, OR the freer one."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in BINDING or len(stack) < 2:
            stack.append(({token}, restriction(token)))
            continue
        (right, r), (left, s) = stack.pop(), stack.pop()
        if token == "with":  # an exception eases its licence
            stack.append((left, max(0.0, s - 0.2)))
        else:
            stack.append((left | right, max(r, s) if token == "and" else min(r, s)))
    return set().union(*(names for names, _ in stack)), max(r for _, r in stack)


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*BASE.items(), *NOTICES.items(), (TAG, "")]:
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, restriction and score of a whole text."""
    text = text or ""
    words = text.encode("utf-8", "replace").translate(WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "  # a letter for each byte
    base, labels, limits, places, tagged = set(), set(), [], [], False
    at = number = evidence = 0
    for end, (phrase, label) in phrases.iter(line):
        evidence += 1
        if phrase == TAG:
            tagged = True
        elif phrase in BASE:
            start = end + 1 - len(phrase) - 2
            # Matches come by their end, so a start may lie before the last one.
            number += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(number)
            base.add(label)
        else:
            labels.add(label)
    if tagged:
        for m in EXPRESSION.finditer(text):
            if postfix := parse(m[1]):
                names, limit = evaluate(postfix)
                labels |= names
                limits.append(limit)
    labels |= base
    limits = limits or [restriction(x) for x in labels]
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), max(limits, default=0.0), 1 - 0.5**evidence,
    )


def licences(text: Column) -> Column:
    """Struct column with what ``scan`` finds; null and empty texts have no words and no labels."""
    names = "n_words n_base first_word last_word base_labels labels restriction score".split()
    types = ["long"] * 4 + ["string"] * 2 + ["double"] * 2

    @F.pandas_udf(", ".join(map(" ".join, zip(names, types))))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = automaton()
        for texts in batches:
            rows = pd.DataFrame([scan(t, phrases) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64", "base_labels": object, "labels": object})

    return of(text)
