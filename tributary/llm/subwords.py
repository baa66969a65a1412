"""Byte-pair encoding with a SentencePiece model, and decoding, many texts at once.

A text is a flat array of code points, cut where no piece of the vocabulary
holds the two neighbours side by side: no merge can cross such a cut, so the
parts ("words") are encoded on their own, each distinct one once. All words are
merged together in rounds. A round finds the best pair of each word, merges its
leftmost occurrence, and drops finished words, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tributary.llm.common import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Code points that are encoded, and bytes that are decoded, at once.
WINDOW = 1 << 20
NO_PAIR = np.iinfo(np.int64).max

# A byte that is no valid UTF-8 decodes to one replacement character.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[i] ... starts[i] + sizes[i] - 1 of every i, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of neighbours that are about ``WINDOW`` long together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // WINDOW)) + 1
    yield from map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


class Vocabulary:
    """The tables of a byte-pair model with byte fallback.

    A symbol is the id of a piece, or a number above them for a code point that
    occurs in pieces but isn't one. Any other code point is symbol -1."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        self.size = model.get_piece_size()
        pieces = model.id_to_piece(list(range(self.size)))
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(self.size)]
        symbol = {p: i for i, p in enumerate(pieces) if not special[i]}
        letters = sorted({c for p in symbol for c in p})
        lone = [c for c in letters if c not in symbol]
        symbol_or_letter = symbol | {c: self.size + i for i, c in enumerate(lone)}

        self.first_byte = pieces.index("<0x00>")
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.of_letter = np.array([-1] + [symbol_or_letter[c] for c in letters])
        self.adjacent = np.zeros((len(letters) + 1,) * 2, bool)

        # Better scores have smaller ranks; equal scores share one.
        rank = dict(zip(sorted({model.get_score(i) for i in symbol.values()}, reverse=True), range(self.size)))
        pairs = []
        for piece, i in symbol.items():
            at = self.letter[[ord(c) for c in piece]]
            self.adjacent[at[:-1], at[1:]] = True
            for k in range(1, len(piece)):
                left, right = symbol_or_letter.get(piece[:k]), symbol_or_letter.get(piece[k:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank[model.get_score(i)], i))
        self.pair, self.rank, self.merged = (np.array(x, np.int64) for x in zip(*sorted(pairs), strict=True))

        surface = ["" if model.is_control(i) else model.decode([i]) if model.is_unknown(i) else p.replace(SPACE, " ")
                   for i, p in enumerate(pieces)]
        raw = [bytes([i - self.first_byte]) if model.is_byte(i) else s.encode() for i, s in enumerate(surface)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_sizes = np.array([len(r) for r in raw])
        self.raw_starts = _starts(self.raw_sizes)
        self.opens = np.array([p.startswith(SPACE) and not s for p, s in zip(pieces, special, strict=True)])

    def encode_words(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after another, and how many each has."""
        symbols = self.of_letter[self.letter[codes]]
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_at, done = [], []
        at = np.arange(len(codes))
        while len(word):
            key = symbols[:-1] << 32 | symbols[1:]
            found = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            hit = (self.pair[found] == key) & (word[:-1] == word[1:]) & (symbols[:-1] >= 0)
            # Rank first, then position: the smallest value is the leftmost best pair.
            order = np.append(np.where(hit, self.rank[found] * len(word) + np.arange(len(key)), NO_PAIR), NO_PAIR)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(order, first)
            open_ = best != NO_PAIR
            left = best[open_] % len(word)
            symbols[left] = self.merged[found[left]]
            keep = np.repeat(open_, np.diff(np.append(first, len(word))))
            done_at.append(at[~keep])
            done.append(symbols[~keep])
            keep[left + 1] = False
            symbols, word, at = symbols[keep], word[keep], at[keep]
        at = np.concatenate([*done_at, np.zeros(0, np.int64)])
        order = np.argsort(at, kind="stable")
        at, symbols = at[order], np.concatenate([*done, np.zeros(0, np.int64)])[order]
        owner = np.repeat(np.arange(len(sizes)), sizes)[at]
        return self._with_bytes(symbols, codes[at], owner, len(sizes))

    def _with_bytes(self, symbols, codes, owner, words):
        """Code points that are no piece become the pieces of their bytes."""
        unknown = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        spelt = [chr(c).encode("utf-8", "replace") for c in codes[unknown]]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = [len(s) for s in spelt]
        ids, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
        ids[_ranges(_starts(sizes)[unknown], sizes[unknown])] = np.frombuffer(b"".join(spelt), np.uint8).astype(np.int64) + self.first_byte
        return ids, np.bincount(owner, minlength=words)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        done = [self._encode_group(texts[group]) for group in _groups(np.array([len(t) for t in texts], np.int64))]
        return np.concatenate([ids for ids, _ in done]), np.concatenate([counts for _, counts in done])

    def _encode_group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked], np.int64)
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4")
        text_start = np.zeros(len(codes) + 1, bool)
        text_start[_starts(sizes)] = True
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        for a, cuts in self._cuts(codes, text_start):
            out, n = self._encode_distinct(codes[a : a + cuts[-1]], cuts)
            ids.append(out)
            counts += np.bincount(owner[a + np.append(0, cuts[:-1])], n, len(texts)).astype(np.int64)
        return np.concatenate(ids), counts

    def _cuts(self, codes: np.ndarray, text_start: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Start of each window and the ends of the words in it, counted from there."""
        a, width = 0, WINDOW
        while a < len(codes):
            b = min(a + width, len(codes))
            letter = self.letter[codes[a:b]]
            ends = np.flatnonzero(~self.adjacent[letter[:-1], letter[1:]] | text_start[a + 1 : b]) + 1
            if b == len(codes):
                ends = np.append(ends, b - a)
            if len(ends):
                yield a, ends
                a, width = a + int(ends[-1]), WINDOW
            else:
                width *= 2

    def _encode_distinct(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.append(0, ends[:-1])
        sizes = ends - starts
        power, inverse = _powers(max(WINDOW, 1 << int(len(codes)).bit_length()))
        total = np.append(np.uint64(0), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)]))
        digest = (total[ends] - total[starts]) * inverse[starts] + sizes.astype(np.uint64)
        _, first, which = np.unique(digest, return_index=True, return_inverse=True)
        same = sizes == sizes[first[which]]
        if not same.all() or (codes != codes[_ranges(starts[first[which]], sizes)]).any():
            # Two different words share a digest: take every word as distinct.
            first = which = np.arange(len(ends))
        ids, n = self.encode_words(codes[_ranges(starts[first], sizes[first])], sizes[first])
        return ids.astype(np.int32)[_ranges(_starts(n)[which], n[which])], n[which]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts[i]`` ids."""
        ends = np.append(0, np.cumsum(counts))
        # An id stands for about four bytes.
        return [text for group in _groups(4 * counts)
                for text in self._decode_group(ids[ends[group.start] : ends[group.stop]], counts[group])]

    def _decode_group(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        sizes = self.raw_sizes[ids]
        raw = self.raw[_ranges(self.raw_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))
        stops = np.cumsum(counts)
        # The space that encoding puts before a text goes again.
        visible = np.append(np.flatnonzero(sizes), len(ids))
        lead = visible[np.searchsorted(visible, stops - counts)]
        opened = (lead < stops) & np.append(self.opens[ids], False)[lead]
        return [raw[a + o : b].decode("utf-8", "each_byte")
                for a, b, o in zip(ends[stops - counts].tolist(), ends[stops].tolist(), opened.tolist(), strict=True)]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))


@lru_cache(maxsize=2)
def vocabulary(proto: bytes) -> Vocabulary:
    return Vocabulary(proto)


def model_proto(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_column(text: Column | str, proto: bytes) -> Column:
    """The piece ids of a text column, as array<int>; a null text has no ids.

    The model must be a byte-pair model with byte fallback that leaves the text
    as it is but for a space put before it."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = vocabulary(proto).encode(["" if t is None else t for t in texts.to_pylist()])
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(ids))

    return encode(text)


def decode_column(ids: Column | str, proto: bytes) -> Column:
    """The text of a column of piece ids; null has an empty text."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array(vocabulary(proto).decode(lists.flatten().to_numpy(zero_copy_only=False), counts), pa.string())

    return decode(ids)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of each text of ``documents``, and the text decoded from them:
    doc_id, n_tokens, and digests of the comma-separated ids and of the decoded
    text. Null texts count as empty; repeated rows each have a row."""
    proto = model_proto()
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode_column("text", proto).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_column("ids", proto).alias("text"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
