"""Licence notices anywhere in a text, against a plain comparison of all units and stretches."""

from __future__ import annotations

import re

from pointshape.llm import licenses

GRANT = next(text for name, text in licenses.TEMPLATES if text.startswith("Permission is hereby"))
BSD = next(text for name, text in licenses.TEMPLATES if name == "BSD-3-Clause" and len(text) > 500)
#: Made-up documents.
TEXTS = [
    "Copyright 2020 Ann. Released under the MIT License.",
    "/* " + re.sub(r"((?:\S+ ){9})", r"\1\n * ", GRANT) + " */\nint main() { return 0; }",
    "x = 1\n" + BSD.replace("the copyright holder nor", "Ann Example nor") + "\ny = 2",
    "Released under the MIT License. And some of it is released under the MIT License.",
    "Released under the MIT License.",
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble and much more text",
    "The mit of a license released nothing under them.",
    "License", "", None,
]


def plain_bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def plain_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def test_every_stretch_that_matches_is_covered_by_a_notice(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = licenses.scan(docs).collect()
    notices = [r for r in rows if r.unit == "notice"]
    wordings = [plain_words(text) for _, text in licenses.TEMPLATES]
    for key, text in enumerate(TEXTS):
        words = plain_words(text or "")
        if any(r.doc_id == key and r.unit == "line" for r in rows):
            continue  # the whole line is reported instead
        own = [(r.position - 1, r.position - 1 + len(wordings[r.template])) for r in notices if r.doc_id == key]
        for wording in wordings:
            known = plain_bigrams(wording)
            for start in range(len(words) - len(wording) + 1):
                found = plain_bigrams(words[start : start + len(wording)])
                if 2 * len(found & known) / (len(found) + len(known)) >= 0.9:
                    assert any(a < start + len(wording) and start < b for a, b in own), (key, start, wording[:5])
    for r in notices:
        words, known = plain_words(TEXTS[r.doc_id]), plain_bigrams(wordings[r.template])
        found = plain_bigrams(words[r.position - 1 : r.position - 1 + len(wordings[r.template])])
        assert abs(2 * len(found & known) / (len(found) + len(known)) - r.dice) < 1e-9
    licences = {key: sorted(r.license for r in notices if r.doc_id == key) for key in range(len(TEXTS))}
    assert licences == {
        0: ["MIT"], 1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["MIT", "MIT"], 4: [], 5: ["GPL-3.0"], 6: [], 7: [], 8: [], 9: []
    }
    assert [(r.position, r.license) for r in rows if r.doc_id == 4 and r.unit == "line"] == [(1, "MIT")]
