"""Token ids of whole texts from the ids of their pieces.

The byte-pair tokenizers used here split a text into words before they merge: runs
of letters, of digits and of other characters, with the white space before them.
A text can therefore be cut where such a run ends, the distinct pieces of many texts
encoded once and their ids put together by position, which equals encoding the
whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The Unicode white space characters, as in the tokenizers' ``\s``.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_PIECES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Pieces that one worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED = 400_000
#: Pieces that are encoded at a time.
ENCODED = 5_000

SPACE, LETTER, DIGIT, APOSTROPHE, SIGN, WIDE = range(6)
#: The kind of each byte; characters beyond ASCII are ``WIDE``, but for the letters up to U+00FF.
KINDS = np.array([SPACE if chr(i) in " \t\n\v\f\r" else LETTER if chr(i).isalpha() else DIGIT if chr(i).isdigit()
                  else APOSTROPHE if chr(i) == "'" else SIGN for i in range(128)] + [WIDE] * 128, np.uint8)
#: A single word without endings, which the tokenizers merge as it is.
WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
#: Whether a text can be cut between two kinds.  Letters may belong to an apostrophe before them.
CUTS = np.zeros((6, 6), bool)
CUTS[[LETTER, DIGIT, APOSTROPHE, SIGN, WIDE], SPACE] = True
CUTS[LETTER, [DIGIT, APOSTROPHE, SIGN]] = True
CUTS[DIGIT, [LETTER, APOSTROPHE, SIGN]] = True
CUTS[SIGN, [LETTER, DIGIT]] = True
CUTS[APOSTROPHE, DIGIT] = True
#: The last two or three bytes of white space beyond ASCII, as numbers.
WIDE_SPACES = np.array([int.from_bytes(chr(i).encode()) for i in range(128, 1 << 14) if re.match(f"[{SPACES}]", chr(i))])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_pieces(texts: list[bytes], keeps_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, and the number of pieces before each text and in all."""
    ends = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    kinds = KINDS[data]
    latin = np.flatnonzero(data == 0xC3)  # all these characters but two signs are letters
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kinds[latin] = kinds[latin + 1] = LETTER
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = CUTS.ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]
    # white space is never cut, whatever characters it consists of
    after = np.flatnonzero(starts[1:-1] & (kinds[:-1] == WIDE)) + 1
    last = data[after - 2].astype(np.int64) << 8 | data[after - 1]
    starts[after[np.isin(last, WIDE_SPACES) | np.isin(data[after - 3].astype(np.int64) << 16 | last, WIDE_SPACES)]] = False
    starts[ends] = True
    if not keeps_spaces:
        data = np.where(kinds == SPACE, np.uint8(32), data)
    offsets = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces, np.searchsorted(offsets, ends)


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, keeps_spaces: bool):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        normalizer, spell = self.tokenizer.normalizer, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.spelling = {i: spell(chr(i))[0][0] for i in range(256) if WORD.fullmatch(chr(i)) or chr(i) == " "}
        self.keeps_spaces = keeps_spaces
        self.known: dict[bytes, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of single words, spelt as the tokenizer would and merged by its model."""
        joined = "\n".join(words if self.keeps_spaces else map(str.lstrip, words))
        spelt = (joined.lower() if self.lowers else joined).translate(self.spelling)
        merge = self.tokenizer.model.tokenize
        return [array("I", [token.id for token in merge(word)]).tobytes() for word in spelt.split("\n")]

    def _encode_others(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = pieces
        for start in range(0, len(new), ENCODED):
            some = [piece.decode() for piece in new[start:start + ENCODED]]
            words = [piece for piece in some if WORD.fullmatch(piece)]
            others = [piece for piece in some if not WORD.fullmatch(piece)] if len(words) < len(some) else []
            for own, encode in ((words, self._encode_words), (others, self._encode_others)):
                if own:
                    self.known.update(zip(map(str.encode, own), encode(own), strict=True))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        pieces, firsts = cut_pieces([(text or "").encode() for text in texts], self.keeps_spaces)
        distinct = pieces.dictionary_encode()
        own = self._ids_of(distinct.dictionary.to_pylist())
        lengths = np.fromiter(map(len, own), np.int64, len(own)) // 4
        starts = np.cumsum(lengths) - lengths
        which = distinct.indices.to_numpy()
        long = lengths[which]
        ends = np.concatenate([[0], np.cumsum(long)])
        places = np.repeat(starts[which] - ends[:-1], long) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(own), "<u4")[places].tobytes()
        bounds = (4 * ends[firsts]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


@lru_cache(maxsize=2)
def piece_encoder(path: str, keeps_spaces: bool) -> PieceEncoder:
    """The worker's encoder for a tokenizer file.

    ``keeps_spaces`` is false for tokenizers that drop white space.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path, keeps_spaces)
