"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut a text into runs of bytes.  Where two tokens end at the same
byte they are linked, and those places cut both sequences into groups that cover
the same bytes.  Counted over the corpus, the links show which token of one
vocabulary stands for which token of the other, as needed to carry embeddings or
token probabilities from one model to another.

Texts are shuffled whole, so that each distinct text is encoded and aligned once;
its links count once for each document that holds it, and its measures go back to
all of them.

Of two linked tokens the shorter one is the end of the longer one.  There are thus
no more different pairs than bytes in both vocabularies, and the table of pair
counts can be sent to all tasks whatever the size of the corpus.

Null and empty texts have no tokens, nor have texts that one of the tokenizers
does not give back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrow import append_columns, slices
from changeflow.llm.pieces import SPACES, piece_encoder
from changeflow.session import fresh_dir


def byte_of_character() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for: printable ones for themselves,
    all others, in order, for the characters from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


OTHER_SPACES = SPACES.replace(" ", "")
#: A text cut at each space that follows another character than white space.
WORDS = re.compile(f"[{SPACES}]*+[^{SPACES}]++(?:[{OTHER_SPACES}][{SPACES}]*+[^{SPACES}]++)*+(?:[{OTHER_SPACES}][{SPACES}]*+)?|[{SPACES}]++")
#: Words that one worker remembers before it starts afresh (about 400 bytes each).
REMEMBERED = 250_000
#: Bytes of text, or of token ids, that a worker takes at a time: their words and links need some 30 times as much.
PART_BYTES = 1 << 20
Aligned = tuple[bytes, bytes, bytes, bytes]


def _cut(numbers: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """32-bit numbers as bytes, cut at the given places."""
    packed, cuts = numbers.tobytes(), [0, *(4 * ends).tolist()]
    return [packed[i:j] for i, j in pairwise(cuts)]


class TokenAligner:
    """Encodes texts with a byte-level BPE (A) and a SentencePiece model (B), and aligns the tokens.

    Neither tokenizer joins a space to a character before it that is no white
    space, so texts are cut there, and each distinct word is encoded once.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str):
        from sentencepiece import SentencePieceProcessor

        self.a = piece_encoder(byte_bpe, True).tokenizer
        self.b = SentencePieceProcessor(model_file=piece_bpe)
        to_byte = byte_of_character()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(to_byte.get, token, b" " * len(token)))
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        if any(re.search(f"[^{SPACES}] ", p) for p in pieces):
            raise ValueError("a token joins a space to the character before it")
        self.space = self.b.piece_to_id("▁")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, Aligned | None] = {}

    def _align_words(self, words: list[str]) -> None:
        """Align all new words as if they were one text: their ends are ends of tokens on both sides."""
        # each word begins with a space, which B puts before a text itself
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = [ids or [self.space] for ids in self.b.encode([word[1:] for word in words], num_threads=1)]
        same = [b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == word.encode()
                for word, x, y in zip(words, a, b, strict=True)]
        self.known.update(dict.fromkeys(words))
        sides, ends, sizes = [], [], []
        for own, token_sizes in ((a, self.a_sizes), (b, self.b_sizes)):
            own = list(compress(own, same))
            sides.append(np.fromiter(chain.from_iterable(own), "<u4"))
            ends.append(np.cumsum(token_sizes[sides[-1]]))
            sizes.append(np.fromiter(map(len, own), np.int64, len(own)))
        if not sides[0].size:
            return
        both, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        word_ends = np.cumsum(sizes[0])
        groups = np.searchsorted(both, ends[0][word_ends - 1], side="right")
        parts = [_cut(ids, np.cumsum(n)) for ids, n in zip(sides, sizes, strict=True)]
        parts += [_cut(np.diff(x, prepend=-1).astype("<u4"), groups) for x in last]
        self.known.update(zip(compress(words, same), zip(*parts, strict=True), strict=True))

    def align(self, texts: list[str | None]) -> list[Aligned | None]:
        """For each text the ids of A and B, and how many of them each group has; None without tokens.

        All four are little-endian unsigned 32-bit integers.
        """
        cut = [WORDS.findall(f" {text}") if text else [] for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(chain.from_iterable(cut))
        new = list(new)
        for start in range(0, len(new), 20_000):
            self._align_words(new[start:start + 20_000])
        found = [list(map(self.known.__getitem__, words)) for words in cut]
        return [tuple(map(b"".join, zip(*own, strict=True))) if own and None not in own else None for own in found]


@lru_cache(maxsize=1)
def token_aligner(byte_bpe: str, piece_bpe: str) -> TokenAligner:
    """The worker's aligner for two tokenizer files."""
    return TokenAligner(byte_bpe, piece_bpe)


FIELDS = ("a_ids", "b_ids", "a_groups", "b_groups")


def align_texts(spark: SparkSession, docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """One row for each distinct text that has tokens.

    ``text_key`` is the SHA-256 of the text, ``copies`` the number of rows that
    hold it; ``a_ids, b_ids`` are its tokens and ``a_groups, b_groups`` the number of
    tokens in each group, as little-endian unsigned 32-bit integers.
    """
    def encode(rows: pa.RecordBatch) -> list:
        aligned = token_aligner(byte_bpe, piece_bpe).align(rows.column("text").to_pylist())
        return [[x and x[i] for x in aligned] for i in range(4)]

    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = append_columns(texts.withColumn("text_key", text_key()), ", ".join(f"{c} binary" for c in FIELDS), encode,
                             size=PART_BYTES)
    path = fresh_dir(spark, "aligned-texts")
    aligned.drop("text").where("a_ids is not null").write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def text_key(text: str = "text") -> F.Column:
    """What names a text in the results of ``align_texts``."""
    return F.unhex(F.sha2(text, 256))


def _flat(rows: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a column, and how many each row has."""
    own = rows.column(column).to_pylist()
    return np.frombuffer(b"".join(own), "<u4").astype(np.int64), np.array([len(x) // 4 for x in own])


def _linked(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of all texts in order, the last tokens of each group, and how many each text has."""
    last = []
    for x in "ab":
        sizes, per_text = _flat(rows, f"{x}_groups")
        last.append(_flat(rows, f"{x}_ids")[0][np.cumsum(sizes) - 1])
    return last[0] << 32 | last[1], per_text


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how often each pair of tokens is linked in the corpus, a pair being ``a_id << 32 | b_id``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_aligner.cache_clear()  # Spark reuses workers, which may still hold the words they encoded
        for batch in batches:
            for part in slices(batch, "a_ids", PART_BYTES):
                pairs, per_text = _linked(part)
                known, place = np.unique(pairs, return_inverse=True)
                n = np.zeros(len(known), np.int64)
                np.add.at(n, place, np.repeat(part.column("copies").to_numpy(), per_text))
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n)], ["pair", "n"])

    columns = aligned.select("copies", *FIELDS)
    return columns.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def groups_as_text(rows: pa.RecordBatch) -> pa.Array:
    """Token groups of each text as ``a1,a2|b1;a3|b2,b3``, in decimal."""
    def joined(parts: pa.Array, sizes: np.ndarray, by: str) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), parts), by)

    sides = []
    for x in "ab":
        sizes, per_text = _flat(rows, f"{x}_groups")
        sides.append(joined(pc.cast(pa.array(_flat(rows, f"{x}_ids")[0]), pa.string()), sizes, ","))
    return joined(pc.binary_join_element_wise(*sides, "|"), per_text, ";")


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def measure_links(spark: SparkSession, aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``text_key`` with the number of tokens, groups and links of each text, and its token groups as text.

    ``n_best`` counts the links that are their B token's most frequent one in the
    corpus, ties included; ``count_sum`` sums up how often each link's pair occurs.
    """
    table = pairs.orderBy("pair").toArrow()  # bounded by the vocabularies, see above
    known, n = (table.column(c).to_numpy() for c in ("pair", "n"))
    best = np.zeros(int((known & 0xFFFFFFFF).max()) + 1 if len(known) else 1, np.int64)
    np.maximum.at(best, known & 0xFFFFFFFF, n)
    shared = spark.sparkContext.broadcast((known, n, best))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            for rows in slices(batch, "a_ids", PART_BYTES):
                linked, per_text = _linked(rows)
                counts = n[np.searchsorted(known, linked)]
                starts = np.cumsum(per_text) - per_text
                measures = (_flat(rows, "a_ids")[1], _flat(rows, "b_ids")[1], per_text, per_text,
                            np.add.reduceat((counts == best[linked & 0xFFFFFFFF]).astype(np.int64), starts),
                            np.add.reduceat(counts, starts))
                yield pa.RecordBatch.from_arrays([rows.column("text_key"), *map(pa.array, measures), groups_as_text(rows)],
                                                 ["text_key", *MEASURES, "groups"])

    columns = aligned.select("text_key", *FIELDS)
    return columns.mapInArrow(measure, f"text_key binary, {', '.join(f'{c} long' for c in MEASURES)}, groups string")
