"""Small made-up documents shared by the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, n_words long, row string, fingerprint string"
COMMON = [f"word{i}" for i in range(400)]


def prose(seed: int, words: int, lines: int = 1) -> str:
    chosen = random.Random(seed).choices(COMMON, k=words)
    step = max(1, words // lines)
    return "\n".join(" ".join(chosen[i:i + step]) for i in range(0, words, step))


def odd_documents() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, repeated rows and ids, NULLs, empty and very long texts."""
    texts: list[tuple[int | None, str | None]] = [(i, prose(i, 40 + 7 * i, 4)) for i in range(20)]
    texts += [(100 + i, prose(3, 61, 4)) for i in range(6)]
    texts += [(200 + i, prose(90, 400, 8).replace("word7 ", f"changed{i} ", 1)) for i in range(12)]
    texts += [(300, None), (301, ""), (302, " \t\n "), (303, "one"), (304, "two words"),
              (305, "Ünï cödé 🎉 text here"), (None, "no id at all"), (None, None),
              (306, prose(5, 30_000)), (5, prose(5, 75, 4)), (5, prose(5, 75, 4)),
              (307, "a  b   c\n\n\na  b   c\r\n"), (308, "<|endoftext|> inside <|endoftext|>")]
    return texts


def documents(spark, rows):
    """A documents table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], SCHEMA)
