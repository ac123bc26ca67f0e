"""BPE encoding and decoding with batched merge rounds.

The distinct words of a batch lie one after the other in a flat array of
symbols.  Each round looks up all neighbouring pairs by binary search over
the sorted pair keys, finds the lowest-ranked pair of every word and merges
it, until no word has a known pair left.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces kept with their ids in each worker before the cache starts again.
CACHED_PIECES = 100_000
NO_MERGE = np.iinfo(np.int64).max
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BpeTokenizer:
    """Encodes and decodes with a lower-casing BPE vocabulary with word ends.

    ``path`` is a tokenizer file in JSON whose model has an end-of-word suffix,
    read on first use.  Strings of its added tokens stand for those tokens.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.vocab: dict[str, int] = dict(model["vocab"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(regex.escape(t) for t in self.added)) if self.added else None
        self.tokens = np.empty(1 + max([*self.vocab.values(), *self.added.values()]), object)
        for token, i in [*self.vocab.items(), *self.added.items()]:
            self.tokens[i] = token
        letters = byte_alphabet()
        self.inner = np.array([self.vocab[c] for c in letters], np.int64)
        self.last = np.array([self.vocab[c + self.end] for c in letters], np.int64)
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]
        left, right, made = np.array(merges, np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        #: Ids of known pieces as 32-bit integers.
        self.known: dict[str, bytes] = {}

    def merge_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number for each word."""
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data], np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        rank = self._pair_ranks(symbols, word, np.arange(len(word)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(lowest, sizes)
            finished = lowest == NO_MERGE
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            merged = _first_of_runs((rank == lowest) & ~finished)
            symbols[merged] = self.made[rank[merged]]
            stay = ~finished
            stay[1:] &= ~merged[:-1]
            symbols, word, rank, merged = symbols[stay], word[stay], rank[stay], merged[stay]
            changed = merged.copy()
            changed[:-1] |= merged[1:]
            changed = np.flatnonzero(changed)
            rank[changed] = self._pair_ranks(symbols, word, changed)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the symbols at ``at`` with the next of their word."""
        after = np.minimum(at + 1, len(word) - 1)
        keys = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.ranks[found], NO_MERGE)

    def split(self, text: str) -> list[str]:
        """Pieces of ``text`` between white space, in the vocabulary's normal form.

        Strings of added tokens are pieces of their own, marked by a blank
        before them: in capitals they are ordinary text.
        """
        if self.special is None or not self.special.search(text):
            return self._pieces(text)
        pieces, at = [], 0
        for m in self.special.finditer(text):
            pieces += [*self._pieces(text[at : m.start()]), " " + m[0]]
            at = m.end()
        return pieces + self._pieces(text[at:])

    def _pieces(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower case goes letter by letter: a final sigma is no special case.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split() takes the separators U+001C to U+001F for white space; vocabularies don't.
        return self.words.findall(text) if SEPARATORS.search(text) else text.split()

    def learn(self, pieces: set[str]) -> None:
        """Add the ids of ``pieces`` to the cache of known pieces."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        if not self.known:
            self.known = {" " + t: np.int32(i).tobytes() for t, i in self.added.items()}
        new = list(pieces.difference(self.known))
        words = [self.words.findall(p) for p in new]
        flat = [w for ws in words for w in ws]
        if not flat:
            return
        ids, counts = self.merge_words(flat)
        data = ids.astype(np.int32).tobytes()
        ends = np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum([len(ws) for ws in words])]].tolist()
        for piece, start, end in zip(new, ends, ends[1:], strict=False):
            self.known[piece] = data[4 * start : 4 * end]

    def encode(self, text: str) -> list[int]:
        pieces = self.split(text)
        self.learn(set(pieces))
        return np.frombuffer(b"".join([self.known[p] for p in pieces]), np.int32).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """Tokens joined by a space, as a vocabulary without a decoder rule gives them."""
        return " ".join(self.tokens[np.asarray(ids, np.int64)].tolist()) if len(ids) else ""


def _first_of_runs(hit: np.ndarray) -> np.ndarray:
    """Of overlapping pairs (a a a), keep every other one from the left."""
    if not (hit[1:] & hit[:-1]).any():
        return hit
    index = np.arange(len(hit))
    run_start = np.maximum.accumulate(np.where(hit & np.r_[True, ~hit[:-1]], index, 0))
    return hit & ((index - run_start) % 2 == 0)


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> BpeTokenizer:
    return BpeTokenizer(json.loads(spec))


def _broadcast_spec(table: DataFrame, tokenizer_path: str) -> Broadcast[str]:
    with open(tokenizer_path, encoding="utf-8") as f:
        return table.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(
    table: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of every text.

    With ``decode``, the ids are turned back into text at once, as ``decoded``;
    a second Python step would hold the vocabulary again.  NULL and empty texts
    have no ids and decode to an empty text.  Repeated rows give a row each, an
    empty table none.  Texts are encoded whole; one must fit in a task's memory.
    """
    spec = _broadcast_spec(table, tokenizer_path)
    rows = table.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(spec.value)
        tokens = pa.array(bpe.tokens.tolist(), pa.string()) if decode else None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [bpe.split(t.as_py()) for t in part.column(1)]
                bpe.learn(set().union(*texts))
                data = [b"".join([bpe.known[p] for p in pieces]) for pieces in texts]
                ends = np.cumsum([0, *map(len, data)]) // 4
                ids = pa.array(np.frombuffer(b"".join(data), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                decoded = {"decoded": _texts(lists, tokens)} if decode else {}
                yield pa.RecordBatch.from_arrays([part.column(0), lists, *decoded.values()], [id_col, "ids", *decoded])

    return rows.mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>" + ", decoded string" * decode)


def _texts(ids: pa.ListArray, tokens: pa.StringArray) -> pa.StringArray:
    """The tokens of each list joined by a blank; NULL for NULL."""
    one = [pc.binary_join(pa.ListArray.from_arrays([0, len(i)], tokens.take(i.values)), " ")[0].as_py() if i.is_valid else None for i in ids]
    return pa.array(one, pa.string())


def decode_documents(table: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``table`` with ``decoded``, the text that the token ids of ``ids_col`` stand for; NULL for NULL.

    A column ``decoded`` of the table is replaced.
    """
    spec = _broadcast_spec(table, tokenizer_path)
    table = table.drop("decoded")
    schema = table.withColumn("decoded", F.lit(None).cast("string")).schema
    at_ids = table.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(_tokenizer(spec.value).tokens.tolist(), pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _texts(part.column(at_ids), tokens)], schema.names)

    return table.mapInArrow(decode, schema)
