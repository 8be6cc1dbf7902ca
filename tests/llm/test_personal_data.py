"""Personal data, held against plain searches. All names and numbers are made up."""

from __future__ import annotations

import random
import re

from tests.llm.rows import documents, odd_documents

from mediatag.llm.personal_data import Finder, find_personal_data, passes_luhn

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def searched(text):
    """What the patterns find anywhere, tried one after another over the whole text."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    tests = {"email": (EMAIL, lambda m: True), "ip": (IP, lambda m: max(map(int, m[0].split("."))) <= 255),
             "card": (CARD, lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
             "phone": (PHONE, lambda m: 8 <= len(digits(m)) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text) if test(m)]
            for kind, (pattern, test) in tests.items()}


def test_random_texts_match_a_plain_search():
    finder, rng = Finder(), random.Random(4)
    pieces = ["@", "@", ".", ".", "+", "-", " ", "(", ")", "a", "Zé", "%", "_", "1", "25", "4", "255", "256", "🎉",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.7", "0001.2.3.4", "+49 30 1234567", "x@y.de"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 24)))
        found = finder.spans(text)
        assert {kind: found[kind] for kind in ("email", "ip", "card", "phone")} == searched(text), text


def test_context_gives_more_away():
    text = ("see https://ann:pw1@host.example/x or https://host.example/a@b, call tel:030 1234567, "
            "IBAN: DE89 3704 0044 0532 0130 00 today, IBAN DE88 3704 0044 0532 0130 00, "
            "account no. 12345678, on account of 3 reasons, accounting 12345678, passport C01234567")
    found = Finder().spans(text)
    assert [text[a:b] for a, b in found["address"]] == ["https://ann:pw1@host.example", "tel:030 1234567"]
    assert [text[a:b] for a, b in found["account"]] == [
        "DE89 3704 0044 0532 0130 00", "12345678", "C01234567"]


def test_long_runs_take_linear_time():
    for unit in ("1", "a", "@", "a@", "+1", "1.", "1 ", "+", ".", "iban ", "://", "a.b@"):
        assert Finder().spans(unit * (400_000 // len(unit))).keys()


def test_every_row_has_a_result(spark):
    rows = [*odd_documents(), (900, "Write to ann@mail.example, or +1 (555) 010-9999. Host 10.1.2.3"), (900, "x@y.z")]
    found = find_personal_data(documents(spark, rows)).collect()
    expected = []
    for doc_id, text in rows:
        spans = searched(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, places in spans.items() for a, b in places)
        expected.append((doc_id, *map(len, spans.values()), listed))
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    assert all(r.spans.startswith(r.pattern_spans) for r in found)
    assert find_personal_data(documents(spark, [])).count() == 0
