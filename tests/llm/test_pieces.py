"""Encoding texts piece by piece."""

from __future__ import annotations

from shelfwise.llm.pieces import PieceEncoder


def test_words_are_encoded_once_whatever_marks_follow_them():
    words, others = [], []

    def recorded(seen):
        def encode(pieces):
            seen.extend(pieces)
            return [p.encode() for p in pieces]
        return encode

    encoder = PieceEncoder(recorded([]), [], recorded(others), encode_words=recorded(words))
    text = "so größer größer. größer*** größer?! it's 12% größer\nEnd"
    assert encoder([text, text]) == [text.encode()] * 2
    assert words == [" größer"]
    assert sorted(others) == ["\nEnd", " 12%", " it's"]
