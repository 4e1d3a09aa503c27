"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a task works on. A single longer text is a step of its own.
STEP_BYTES = 4 << 20


def steps(batches: Iterator[pa.RecordBatch], column: str, step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts add up to about ``step_bytes``.

    Every row comes out exactly once and in order, so memory stays bounded
    by the step and by the longest single text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        step = (np.cumsum(sizes, dtype=np.int64) - sizes) // step_bytes
        cuts = np.flatnonzero(np.diff(step)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(int(start), int(end - start))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text, split at ASCII white space (null: no words).

    Returns offsets (words of row i are offsets[i]:offsets[i + 1]), the index
    of each word in the distinct words, and those distinct words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = offsets - offsets[0]
    filled = pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # leading, trailing and repeated white space leaves empty strings
        keep = filled[codes]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return offsets, codes, encoded.dictionary


class WordTokenizer:
    """Token ids of single words, for byte-level tokenizers that split at white space.

    Words of Latin letters, digits and marks are cut into pieces here, and the
    pieces go straight to the tokenizer's merge model; all other words take the full
    encoder. Recent words and pieces are kept, up to ``remembered`` of each.
    """

    LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff"
    SIMPLE = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
    PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")

    def __init__(self, path: str, remembered: int = 450_000):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.remembered, self.words, self.pieces = remembered, {}, {}
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = (b for b in range(256) if b not in shown)
        self.letters = {b: 256 + n for n, b in enumerate(hidden)}

    def encode(self, word: str) -> bytes:
        return array("I", self.full.encode(word, add_special_tokens=False).ids).tobytes()

    def piece(self, piece: str) -> bytes:
        if (found := self.pieces.get(piece)) is None:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            found = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return found

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        for kept in (self.words, self.pieces):
            if len(kept) > self.remembered:
                kept.clear()
        known, out = self.words, []
        for word in words:
            if (found := known.get(word)) is None:
                if self.SIMPLE.fullmatch(word) and "<|" not in word:
                    found = b"".join(map(self.piece, self.PIECES.findall(word.lower())))
                else:
                    found = self.encode(word)
                known[word] = found
            out.append(found)
        return out


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path)


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate values[start:start + length] over all ranges."""
    ends = np.cumsum(lengths)
    index = np.arange(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    return values[index + np.repeat(starts - (ends - lengths), lengths)]


def token_ids(texts: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of whole texts, as offsets per row and one flat uint32 array.

    For tokenizers that drop white space and never join across it: each
    distinct word is encoded once and its ids are copied to all its places.
    """
    offsets, codes, distinct = split_words(texts)
    encoded = load_tokenizer(tokenizer_path).ids(distinct.to_numpy(zero_copy_only=False).tolist())
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    starts = np.cumsum(lengths) - lengths
    ids = take_ranges(flat, starts[codes], lengths[codes])
    return np.concatenate([[0], np.cumsum(lengths[codes])])[offsets], ids


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches of sorted rows, cut so that no value of ``key`` is split between two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = pc.index(keys, keys[-1]).as_py()
        if held and (last or held[-1].column(key)[-1] != keys[0]):
            ready = [*held, batch.slice(0, last)]
            yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
