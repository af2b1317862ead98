"""Phrases are counted at every place; notices are found as a plain comparison of all windows of words finds them."""

import re
from collections import Counter

from saaspulse.llm.license_scan import CONTAINED, NOTICES, PHRASES, STRIDE, scan_licenses, window_of
from tests.llm.rows import ODD_TEXTS, documents

NOTICE = "This source code form is subject to the terms of the Mozilla Public License, v. 2.0"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that"""
MPL = """ * This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy"""
SCATTERED = " filler filler ".join(NOTICE.split())
TEXTS = [
    "Released under the MIT License.\nfiller",
    "MIT-license mit\nLICENSE; the Apache License and GNU General Public License mit license",
    "permit license mitlicense mit licenses",
    "filler words here\n" + NOTICE + " indeed",
    NOTICE.replace("subject", "bound"),
    NOTICE.replace("subject", "bound").replace("terms", "rules").replace("form", "file"),
    "Licensed under CC BY-NC 4.0.",
    "Licensed under CC BY 4.0.",
    "mit é license",
    "license " * 3000 + "mit license",
    MIT,
    BSD,
    MPL,
    SCATTERED,
    *["filler " * n + BSD + " filler" * 50 for n in range(STRIDE - 9, 2 * STRIDE + 9, 3)],
]


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(doc_id, text):
    w = words(text)
    places = [(i, label) for p, label in PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    similar = {
        label
        for notice, label in NOTICES
        for i in range(len(w))
        if len(set(notice.split()) & set(w[i : i + window_of(notice)])) >= CONTAINED * len(set(notice.split()))
    }
    base = {label for _, label in places}
    starts = [i for i, _ in places]
    return (doc_id, len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | similar)))


def test_equals_comparing_every_window_with_every_notice(spark):
    rows = list(enumerate(TEXTS)) + ODD_TEXTS
    got = scan_licenses(documents(spark, rows)).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter(expected(*r) for r in rows)
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in got)
    assert {r.labels for r in got} >= {"mit", "mpl", "cc-by-nc", "apache,gpl,mit", ""}


def test_wrapped_notices_are_found_and_scattered_words_are_not(spark):
    got = scan_licenses(documents(spark, list(enumerate([MIT, BSD, MPL, SCATTERED])))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit", "bsd", "mpl", ""]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
