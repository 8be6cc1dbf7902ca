"""Repeated and edited lines, against a comparison of all pairs of lines."""

from __future__ import annotations

from tests.llm.rows import documents, odd_documents, prose

from mediatag.llm import line_dedup


def words_apart(a, b):
    """Levenshtein distance of two word lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def without_repeats(rows):
    """The texts that stay, by (id, text)."""
    places = sorted({(-1 if i is None else i, n, line.strip(" \t\r\v\f"), t)
                     for i, t in rows if t for n, line in enumerate(t.split("\n"))
                     if line.strip(" \t\r\v\f")}, key=lambda p: p[:2])
    seen, gone = [], set()
    for doc_id, n, line, text in places:
        words = line.split(" ")
        for earlier in seen:
            other = earlier.split(" ")
            if earlier == line or (min(len(words), len(other)) >= line_dedup.MIN_EDIT_WORDS
                                   and abs(len(words) - len(other)) <= 1
                                   and len(set(words) ^ set(other)) <= 2
                                   and words_apart(words, other) <= 1):
                gone.add((doc_id, text, n))
                break
        else:
            seen.append(line)
    return [(i, t and "\n".join(x for n, x in enumerate(t.split("\n"))
                                if (-1 if i is None else i, t, n) not in gone)) for i, t in rows]


def edited_lines():
    """A line of 14 words, and copies with one or two words changed, put in or left out."""
    base = [f"w{i}" for i in range(14)]
    rows = [(1000, " ".join(base))]
    for at in (0, 6, 7, 13):
        rows += [(1001 + at, " ".join([*base[:at], "new", *base[at + 1:]])),
                 (1020 + at, " ".join(base[:at] + base[at + 1:])),
                 (1040 + at, " ".join([*base[:at], "more", *base[at:]]))]
    rows += [(1100, " ".join(["new", *base[1:-1], "new"])), (1101, " ".join(base[::-1])),
             (1102, " ".join(base[1:] + ["w0"])), (1103, " ".join(["same"] * 12)),
             (1104, " ".join(["same"] * 13)), (1105, "five words allow an edit"),
             (1106, "five words allow any edit"), (1108, "four words do not"), (1109, "four words did not"), (1107, " ".join(base) + "  \t")]
    return rows


def test_kept_lines_match_a_comparison_of_all_pairs(spark):
    rows = [(i, t) for i, t in odd_documents() if len(t or "") < 50_000] + edited_lines()
    # A chain: each line is one word away from the line before.
    rows += [(1200 + n, " ".join(f"{'new' if i < n else 'old'}{i}" for i in range(12))) for n in range(13)]
    rows += [(2000 + n, f"{prose(n, n)}\n{prose(n, n).replace('word', 'w', 1)}") for n in range(3, 34)]
    docs = documents(spark, rows)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(
        without_repeats(rows), key=str)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0
