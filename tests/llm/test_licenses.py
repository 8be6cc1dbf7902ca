"""Licence lookups on texts that differ in form only."""

from __future__ import annotations

import re
import textwrap
import time

from tests.llm.rows import documents, odd_documents

from mediatag.llm.known_licenses import BSD_CLAUSES, BSD_DISCLAIMER, MIT, full_texts, known_texts
from mediatag.llm.licenses import find_licenses


def test_licences_are_found_whatever_their_form(spark):
    shouted = "Copyright (c) 2020 Nobody\n" + re.sub(r"\s+", "  ", MIT).upper().replace("LICENSE", "LICENCE")
    rows = odd_documents() + [
        (1, MIT), (2, shouted), (3, MIT + " And more."), (4, BSD_CLAUSES + BSD_DISCLAIMER),
        (5, "text\n  released under the MIT licence\n\nLicensed under CC BY-NC 4.0!\nend"),
        (6, "Licensed under the Apache License, Version 2.0."), (7, "Not released under the MIT License.")]
    rows = [r for i, r in enumerate(rows) if r[0] is None or r[0] > 7 or i >= len(odd_documents())]
    known = spark.createDataFrame(known_texts(), "license string, text string")
    found = {r.doc_id: (r.text_license, r.line_licenses)
             for r in find_licenses(documents(spark, rows), known).collect()}
    assert found.keys() == {i for i, _ in rows}
    expected = {1: ("MIT", []), 2: ("MIT", ["MIT"]), 4: ("BSD-2-Clause", []),
                5: (None, ["CC-BY-NC-4.0", "MIT"]), 6: ("Apache-2.0", ["Apache-2.0"])}
    assert {i: f for i, f in found.items() if f != (None, [])} == expected


def wrapped(text, width):
    """A text with other line ends; a line that names the copyright holder stays as it is."""
    holder = r"\s*Copyright (?:\(C\) [\d<]|\[).*"
    parts = re.split(rf"(?m)\n\s*\n|^({holder})$", text)
    return "\n\n".join(part if re.fullmatch(holder, part) else textwrap.fill(
        " ".join(part.split()), width, break_long_words=False, break_on_hyphens=False)
        for part in parts if part)


def test_whole_texts_are_found_at_any_width(spark):
    rows, expected = [], []
    for licence, text in full_texts().items():
        for width in (50, 65, 72, 79, 80, 100, 10_000):
            rows.append((len(rows), wrapped(text, width)))
            expected.append((licence, width))
    known = spark.createDataFrame(known_texts(), "license string, text string")
    found = {r.doc_id: r.text_license for r in find_licenses(documents(spark, rows), known).collect()}
    missed = [pair for i, pair in enumerate(expected) if found[i] != pair[0]]
    assert not missed


def test_headings_holders_and_appendices_do_not_matter(spark):
    texts = full_texts()
    bsd, apache, gpl = texts["BSD-3-Clause"], texts["Apache-2.0"], texts["GPL-2.0"]
    # Holders are made up.
    rows = [("MIT", MIT), ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n\n{MIT}"),
            ("MIT", f"Copyright The Nobody Authors\n(c) Nobody Inc.\nCopyright Nobody\n{MIT}"),
            ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright 2020, Nobody\nAll rights reserved.\n\n{bsd}"),
            ("Apache-2.0", apache.partition("APPENDIX")[0]),
            ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Nobody")),
            ("GPL-2.0", re.sub(r"51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
                               "59 Temple Place, Suite 330, Boston, MA  02111-1307", gpl)),
            (None, gpl.replace("You may", "You must", 1))]
    known = spark.createDataFrame(known_texts(), "license string, text string")
    docs = documents(spark, [(i, text) for i, (_, text) in enumerate(rows)])
    found = {r.doc_id: r.text_license for r in find_licenses(docs, known).collect()}
    assert [found[i] for i in range(len(rows))] == [licence for licence, _ in rows]


def test_blank_lines_take_linear_time(spark):
    known = spark.createDataFrame(known_texts(), "license string, text string")
    text = "\n" * 400_000 + "Copyright 2020 Nobody\n" + "\u2028" * 200_000 + MIT
    start = time.monotonic()
    [found] = find_licenses(documents(spark, [(1, text)]), known).collect()
    assert found.text_license == "MIT" and time.monotonic() - start < 60


def test_empty_tables(spark):
    known = spark.createDataFrame([], "license string, text string")
    assert find_licenses(documents(spark, []), known).count() == 0
    assert find_licenses(documents(spark, [(1, "MIT")]), known).collect() == [(1, None, [])]
