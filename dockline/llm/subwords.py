"""Byte-pair encoding of whole texts, and decoding.

A word's encoding follows from the last tokens of its prefixes: of all tokens
that end a prefix, exactly one also stands at the end of the prefix's own
encoding.  New words are put into a trie, which is walked depth first, so what
words have in common at their start is encoded once.  Read backwards from its
end, a word's chain of last tokens is its encoding.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Text whose new words are encoded together.
BLOCK_BYTES = 2 << 20
#: Rows that are decoded together.
DECODED = 256
#: Pieces of text whose encodings a task remembers; beyond it, it starts anew, which costs time only.
REMEMBERED = 1 << 19
#: Pairs of tokens, and ends of paths, of which a task remembers what it found out.
PAIRS, ENDINGS = 1 << 17, 1 << 15
#: Letters and signs that no normalisation changes, apart from case.
LATIN = "".join(filter(str.isprintable, map(chr, range(0x21, 0x100))))


class Vocabulary:
    """Tokens, ids and merges of a tokenizer file with word ends, and its own rules for where words begin and end."""

    def __init__(self, text: str) -> None:
        settings = json.loads(text)
        model = settings["model"]
        if model["type"] != "BPE" or any(model.get(key) for key in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-pair vocabularies are supported")
        if settings["decoder"] or settings["post_processor"]:
            raise ValueError("vocabularies with a decoder or a post-processor are not supported")
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
        self.ranks = {merge: rank for rank, merge in enumerate(merges)}
        self.made_of = {left + right: (rank, (left, right)) for (left, right), rank in self.ranks.items()}
        self.sizes = {token: len(token.removesuffix(self.word_end) if self.word_end else token) for token in self.ids}
        #: What a token begins with, whole tokens included.
        self.starts = {token[:end] for token, size in self.sizes.items() for end in range(size + 1)}
        steps = [*settings["normalizer"]["normalizers"], *settings["pre_tokenizer"]["pretokenizers"]]
        if [step["type"] for step in steps] != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            raise ValueError("only vocabularies for lower-case text that is split by a pattern are supported")
        self.pattern = regex.compile(steps[3]["pattern"]["Regex"])
        rules = Tokenizer.from_str(text)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.letters = str.maketrans({letter: self.splitter.pre_tokenize_str(letter)[0][0] for letter in LATIN})
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self._added = re.compile("|".join(["(?!)", *(re.escape(t) for t in sorted(self.added, key=len, reverse=True))]))
        self.fits, self.ending = lru_cache(maxsize=PAIRS)(self._fits), lru_cache(maxsize=ENDINGS)(self._ending)

    def words(self, piece: str) -> list[str | bytes]:
        """The words of a piece of text, in the tokens' alphabet; a token that is spelled out comes as its id."""
        if not self._added.search(piece):
            if piece.isprintable() and max(piece) <= LATIN[-1]:  # most pieces; the same by a shorter way
                words = self.pattern.findall(piece.lower())
                return words if piece.isascii() else [word.translate(self.letters) for word in words]
            return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))]
        words, at = [], 0
        for found in [*self._added.finditer(piece), None]:
            text = piece[at : found.start() if found else None]
            if text:
                words += self.words(text)
            if found:
                words.append(array("i", [self.added[found[0]]]).tobytes())
                at = found.end()
        return words

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """What stands at one edge of a token while it is being merged, and the merge that ends each."""
        until = float("inf")
        while token in self.made_of:
            yield token, until
            until, parts = self.made_of[token]
            token = parts[side]
        yield token, until

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are side by side: no earlier merge joins them across their border.

        Of equal merges the leftmost comes first.
        """
        starts = list(self._edge(right, 0))
        for end, end_until in self._edge(left, 1):
            for start, start_until in starts:
                rank = self.ranks.get((end, start))
                if rank is not None and rank < end_until and rank <= start_until:
                    return False
        return True

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """The ids of every word, four bytes each."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word[:-1]:
                node = node.setdefault(letter, {})
            node[word[-1] + self.word_end, word] = None
        found, last, fits, ending = {}, [], self.fits, self.ending  # last: token, size and id
        # For each open node: its depth, the end of the path above it with which a token begins, its letter, and what is below.
        open_nodes = [(0, "", letter, below) for letter, below in trie.items()]
        while open_nodes:
            depth, tail, letter, below = open_nodes.pop()
            word = None
            if below is None:
                letter, word = letter
            del last[depth:]
            tail, tokens = ending(tail + letter)
            for choice in tokens:
                token, size, _ = choice
                if size > depth or fits(last[depth - size][0], token):
                    last.append(choice)
                    break
            if word is None:
                depth += 1
                for letter in below:
                    open_nodes.append((depth, tail, letter, below[letter]))
            else:
                ids, at = [], depth
                while at >= 0:
                    _, size, i = last[at]
                    ids.append(i)
                    at -= size
                found[word] = array("i", ids[::-1]).tobytes()
        return found

    def _ending(self, path: str) -> tuple[str, list[tuple[str, int, int]]]:
        """The longest end of a path with which a token begins, and all tokens that end the path (token, size, id), longest first."""
        ends = [path[start:] for start in range(len(path) + 1)]
        return next(end for end in ends if end in self.starts), [(end, self.sizes[end], self.ids[end]) for end in ends if end in self.sizes]


class Encoder:
    """Encodes texts; pieces between blanks are remembered, as no word reaches over a blank."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        gc.disable()  # the trie's many small parts hold no cycles, so looking for some would only cost time
        try:
            words = [self.vocabulary.words(piece) for piece in pieces]
            encoded = self.vocabulary.encode({word for row in words for word in row if isinstance(word, str)})
            self.known |= {piece: b"".join([encoded.get(word, word) for word in row]) for piece, row in zip(pieces, words, strict=True)}
        finally:
            gc.enable()

    def __call__(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            reached = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0)).to_numpy() // BLOCK_BYTES
            for _, block in groupby(range(len(texts)), reached.__getitem__):
                if len(self.known) > REMEMBERED:
                    self.known = {}
                pieces = [_PIECES.findall(texts[i].as_py() or "") for i in block]
                self._learn(set(chain.from_iterable(pieces)).difference(self.known))
                rows = [b"".join(map(self.known.__getitem__, row)) for row in pieces]
                ends = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows), dtype=np.int32))


_PIECES = re.compile("[^ \t-\r]+")


@lru_cache(maxsize=2)
def _encoder(text: str) -> Encoder:
    encoder = Encoder(Vocabulary(text))
    gc.freeze()  # the vocabulary stays, so no garbage collection need look through it
    return encoder


@lru_cache(maxsize=2)
def _tokens(text: str) -> pa.Array:
    """Every id's token."""
    settings = json.loads(text)
    tokens = {i: token for token, i in settings["model"]["vocab"].items()} | {token["id"]: token["content"] for token in settings["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())


def _decoded(vocabulary: str, batch: pa.Array) -> Iterator[pa.Array]:
    """The texts of a column of ids, in parts."""
    for first in range(0, len(batch), DECODED):
        ids = batch.slice(first, DECODED)
        tokens = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), _tokens(vocabulary).take(ids.flatten()))
        yield pc.if_else(ids.is_valid(), pc.binary_join(tokens, " "), "")


def encode(
    docs: DataFrame, vocabulary: str, text_column: str = "text", ids_column: str = "ids", decoded_column: str | None = None
) -> DataFrame:
    """Add the ids of every whole text; ``vocabulary`` is the content of a tokenizer file.

    A missing text counts as empty and has no ids.  Special tokens that a text
    spells out get their own ids.  With ``decoded_column``, the ids are also
    decoded again, in the same pass.  All other columns stay as they are; those
    named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoder(shared.value)(batches):
            texts = pa.concat_arrays(_decoded(shared.value, ids)) if decoded_column else pa.nulls(len(ids), pa.string())
            yield pa.StructArray.from_arrays([ids, texts], ["ids", "decoded"])

    made = docs.withColumn(ids_column, coded(F.col(text_column)))
    columns = {ids_column: F.col(ids_column)["ids"]}
    if decoded_column:
        columns[decoded_column] = F.col(ids_column)["decoded"]
    return made.withColumns(columns)


def decode(docs: DataFrame, vocabulary: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of every row's ids: their tokens, parted by blanks, as for all vocabularies without a decoder.

    Missing ids count as none, which gives an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _decoded(shared.value, batch)

    return docs.withColumn(text_column, texts(F.col(ids_column)))
