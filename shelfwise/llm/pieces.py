"""Encoding texts piece by piece, so that each distinct piece is tokenized once per worker.

Byte-level tokenizers of this family cut a text before a single blank or line
end, and between letters and a closing mark.  Texts are therefore taken apart
there, and the token ids of each piece are kept for the next time it occurs.
Longer runs of white space form tokens of their own; texts that hold them, or
special tokens, are encoded whole.

Most new pieces are single words of letters, perhaps with marks behind.  Such words
are cut at blanks alone, so they can be encoded without the tokenizer's own pattern.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import regex

# Two white spaces that no word follows: part of a longer run, or at the end.
UNSAFE = regex.compile(r"\s\s(?!\S)")
MARKS = ".,;:!?*#$%&"
# Letters of Latin and Cyrillic, in any version of Unicode.
WORD = regex.compile("[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ]+")
BATCH_CHARS = 1_000_000
CACHE_PIECES = 1_000_000
PIECES = 20_000


def in_batches(texts: Iterable[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Lists of whole texts with about ``chars`` characters, or one longer text."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > chars:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


class PieceEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    ``encode_all`` encodes a list of strings, special tokens included;
    ``encode_pieces``, by default the same, those that start with white space and
    end without; ``encode_words``, by default like pieces, a blank and letters each.
    At most about ``most`` pieces are kept.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], specials: Iterable[str],
                 encode_pieces: Callable[[list[str]], list[bytes]] | None = None, most: int = CACHE_PIECES,
                 encode_words: Callable[[list[str]], list[bytes]] | None = None):
        self.most = most
        self.encode_pieces = encode_pieces or encode_all
        self.encode_words = encode_words or self.encode_pieces
        self.encode_all = encode_all
        self.specials = tuple(specials)
        self.marks: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """The text's start, then pieces that begin with a line end or, left out, a blank."""
        if UNSAFE.search(text) is not None or any(s in text for s in self.specials):
            return [text]
        return text.replace("\n", " \n").split(" ")

    def _learn(self, new: set[str]) -> None:
        known = self.known
        if len(known) > self.most:
            known.clear()
            self.marks.clear()
        new = new.difference(known)
        marked = [(p, word, p[len(word):]) for p in new if p[-1:] in MARKS and (word := p.rstrip(MARKS))[-1:].isalpha()]
        marks = list({m for _, _, m in marked}.difference(self.marks))
        self.marks.update(zip(marks, self.encode_all(marks)))
        new.difference_update([p for p, _, _ in marked])
        new.update([word for _, word, _ in marked if word not in known])
        words = list(filter(WORD.fullmatch, new))
        new.difference_update(words)
        blank = [p for p in new if not p or p[-1].isspace()]
        known.update(zip(blank, self.encode_all([p if p[:1] == "\n" else " " + p for p in blank])))
        new.difference_update(blank)
        for encode, pieces in ((self.encode_words, words), (self.encode_pieces, list(new))):
            for k in range(0, len(pieces), PIECES):
                part = pieces[k:k + PIECES]
                known.update(zip(part, encode([p if p[0] == "\n" else " " + p for p in part])))
        known.update([(p, known[word] + self.marks[m]) for p, word, m in marked])

    def __call__(self, texts: list[str]) -> list[bytes]:
        pieces = [self._pieces(text) for text in texts]
        heads = self.encode_all([p.pop(0) for p in pieces])
        self._learn(set().union(*pieces))
        ids = self.known.__getitem__
        return [head + b"".join(map(ids, p)) for head, p in zip(heads, pieces)]
