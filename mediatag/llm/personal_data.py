"""Personal data in whole texts, found by anchors and expanded around them.

One Aho-Corasick pass over a text finds the short strings that every piece of
personal data holds: an at-sign, a plus sign, a digit, a scheme such as ``://``
or a cue such as ``IBAN``. A parser for each kind then grows the anchor to its
boundaries and checks what it found. Parsers start from where the last one of
their kind stopped and never return, so the time grows with the text alone.

Mail and network addresses, card and phone numbers follow fixed patterns, leftmost
first and without overlap within a kind. Two more kinds need their context: an
``address`` is a login or a name behind a scheme (``https://user:pass@host``,
``sip:name@host``, ``tel:0301234567``), an ``account`` a number behind a cue, an
IBAN with the right check digits among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "address", "account")

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Schemes whose target names a person, and what must follow each.
LOGIN = re.compile(r"[^\s/?#@\"'<>]++@[A-Za-z0-9.-]+[A-Za-z0-9]")
SCHEMES = {"://": LOGIN, "sip:": LOGIN, "xmpp:": LOGIN, "tel:": re.compile(r"[0-9][ ().0-9-]{4,20}[0-9]")}
# Words that announce the number of an account or a document.
CUES = ("iban", "account", "acct", "konto", "kontonummer", "cuenta", "compte", "passport", "ssn")
CUED = re.compile(r"(?: ?(?:number|no\.?|nr\.?))?[ :#=]{1,4}(?=[A-Za-z0-9-]*[0-9])([A-Za-z0-9](?:[ -]?[A-Za-z0-9])++)",
                  re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
NUMBER = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}(?![A-Za-z0-9])")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last of the digits is the checksum of the others."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether the two digits behind the country are right for the rest."""
    letters = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in (("@", "email"), ("+", "phone"), *((str(d), "digit") for d in range(10))):
        found.add_word(word, (kind, 1))
    for scheme in SCHEMES:
        found.add_word(scheme, (scheme, len(scheme)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("cue", len(cue)))
    found.make_automaton()
    return found


class Finder:
    """Finds the spans of one text after another, by kind."""

    def __init__(self) -> None:
        self.anchors = _anchors()

    def spans(self, text: str) -> dict[str, list[Span]]:
        """``(start, end)`` in code points of every find, by kind and in order."""
        found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        done = dict.fromkeys(KINDS, 0)
        for last, (anchor, length) in self.anchors.iter(text):
            start, end = last + 1 - length, last + 1
            if anchor == "digit":
                if start >= done["card"]:
                    done["card"] = self._card(text, start, found["card"])
                if start >= done["ip"]:
                    done["ip"] = self._ip(text, start, found["ip"])
            elif anchor == "email":
                done["email"] = self._email(text, start, done["email"], found["email"])
            elif anchor == "phone":
                match = PHONE.match(text, start)
                if match and 8 <= sum(map(str.isdigit, match[0])) <= 15:
                    found["phone"].append(match.span())
            elif anchor == "cue":
                self._account(text, start, end, found["account"])
            else:
                self._address(text, start, anchor, found["address"])
        return found

    @staticmethod
    def _card(text: str, start: int, found: list[Span]) -> int:
        match = CARD.match(text, start)
        if not match:
            return start + 1
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(match.span())
        return match.end()

    @staticmethod
    def _ip(text: str, start: int, found: list[Span]) -> int:
        match = IP.match(text, start)
        if not match:
            return DIGITS.match(text, start).end()
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(match.span())
        return match.end()

    @staticmethod
    def _email(text: str, at: int, done: int, found: list[Span]) -> int:
        host = MAIL_HOST.match(text, at + 1)
        start = at
        while host and start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        if start == at:
            return done
        found.append((start, host.end()))
        return host.end()

    @staticmethod
    def _address(text: str, start: int, scheme: str, found: list[Span]) -> None:
        target = SCHEMES[scheme].match(text, start + len(scheme))
        if target:
            while scheme == "://" and start and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            found.append((start, target.end()))

    @staticmethod
    def _account(text: str, start: int, end: int, found: list[Span]) -> None:
        if start and text[start - 1].isalnum():
            return
        cued = CUED.match(text, end, end + 80)
        if not cued or found and cued.start(1) < found[-1][1]:
            return
        number = iban = IBAN.match(text, cued.start(1), cued.end(1))
        while number and not passes_iban(number[0]):  # capitals behind it may have been taken in
            number = IBAN.fullmatch(text, number.start(), text.rfind(" ", number.start(), number.end()))
        number = number if iban else NUMBER.match(text, cued.start(1))
        if number:
            found.append(number.span())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in the text of every row.

    Returns ``doc_id``, the number of finds of each pattern kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``) and two lists of them, ``pattern_spans``
    and ``spans``: ``kind:start:end`` joined by commas, by kind and then start,
    counted in code points, the end exclusive. The first list leaves out what
    only its context gives away. Every row gives one row, repeated ones too; a
    NULL or empty text has no finds. Other columns are ignored.
    """
    lists = ["pattern_spans", "spans"]
    names = ["doc_id", *(f"n_{kind}" for kind in PATTERN_KINDS), *lists]

    def listed(found: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
        return ",".join([f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder()
        for batch in batches:
            found = [finder.spans(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                *(pa.array([len(f[kind]) for f in found], pa.int64()) for kind in PATTERN_KINDS),
                pa.array([listed(f, PATTERN_KINDS) for f in found], pa.string()),
                pa.array([listed(f, KINDS) for f in found], pa.string())], names)

    schema = ", ".join(f"{name} {'string' if name in lists else 'long'}" for name in names)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
