"""Vocabulary of a SentencePiece BPE model, and the units its texts fall into."""

from __future__ import annotations

import re

from sentencepiece import SentencePieceProcessor

MARK = "▁"
UNITS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Vocabulary:
    """Pieces with their scores, and the bytes that stand in for unknown letters."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.ids = {self.pieces[i]: i for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        # No piece goes on past a word's end, so words are tokenised on their own.
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in self.ids)

    def units(self, text: str | None) -> list[str]:
        """The parts of a text that are tokenised apart, each without its first mark.

        Spaces become marks, and one more stands in front of the text. A text
        of single spaces is just split at them.
        """
        if not text:
            return []
        if not self.by_word:
            return [text.replace(" ", MARK)]
        if MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [unit[1:] for unit in UNITS.findall(MARK + text.replace(" ", MARK))]

    def cost(self, letter: str) -> int:
        """Tokens that a letter takes on its own: one, or its bytes if it is unknown."""
        return 1 if letter in self.ids else len(letter.encode("utf-8", "replace"))
