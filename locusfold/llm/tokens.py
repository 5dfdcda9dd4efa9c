"""Token ids of whole texts, computed from a memo of their space-free pieces.

A tokenizer that drops white space encodes a text as the concatenation of its
space-free pieces, so each distinct piece is encoded once per worker and texts
are put together from the memo. Other tokenizers encode every text in full.
"""

from __future__ import annotations

from array import array

PIECES_KEPT = 1_000_000
PROBE = "Ab  cd\ncd, Ab"
MARKS = ".,;:?!"


class Memo(dict):
    """Piece (Latin-1 bytes, or text beyond Latin-1) -> its ids as little-endian 32-bit integers.

    Where the tokenizer splits words from marks, a word goes straight to its
    model, in the form in which the tokenizer's own splitter would hand it over.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        split = getattr(tokenizer.pre_tokenizer, "pre_tokenize_str", lambda _: [("", None)])
        self.letters = {ord(c): split(c)[0][0] for c in map(chr, range(256)) if c.isalpha() and c == c.lower()}
        whole, marked = "".join(map(chr, self.letters)), "abé" + MARKS
        self.words = ([part for part, _ in split(whole)] == [whole.translate(self.letters)]
                      and [part for part, _ in split(marked)] == ["abé".translate(self.letters), MARKS])

    def __missing__(self, piece):
        if len(self) >= PIECES_KEPT:
            self.clear()
        word = piece.rstrip(MARKS.encode()) if self.words and isinstance(piece, bytes) else b""
        text = word.decode("latin-1")
        if not (text.isalpha() and text.islower()):
            text = piece if isinstance(piece, str) else piece.decode("latin-1")
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif len(word) < len(piece):
            ids = self[word] + self[piece[len(word):]]
        else:
            ids = array("I", [token.id for token in self.tokenize(text.translate(self.letters))]).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts with one tokenizer file; ``encode`` gives ids as little-endian uint32 bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.memo = Memo(self.tokenizer)

        def ids(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_piece = ids(PROBE) == [i for piece in PROBE.split() for i in ids(piece)]
        self.lowers = self.by_piece and ids("ABÉ") == ids("abé")

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder for this file, shared by the tasks that run in the worker."""
        if getattr(cls, "loaded", (None,))[0] != path:
            cls.loaded = (path, cls(path))
        return cls.loaded[1]

    def encode(self, text: str) -> bytes:
        if not self.by_piece:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        try:
            # Latin-1 letters change case one by one, so lowering first changes no id.
            pieces = (text.lower() if self.lowers and "<|" not in text else text).encode("latin-1").split()
        except UnicodeEncodeError:
            pieces = text.split(" ")
        return b"".join(map(self.memo.__getitem__, pieces))
