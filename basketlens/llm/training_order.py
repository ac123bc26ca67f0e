"""Token shards in a random global training order.

Texts are tokenized and packed, one after the other, into sequences of a fixed
number of 16-bit token ids.  A keyed Feistel permutation gives every sequence
a slot of the training order without any list of slots: numbers that fall
outside the range walk on along their cycle until they are inside.  Slots are
dealt to shards of equal size, written in slot order with a fixed stride, so a
reader finds slot s in shard s // rows at byte (s % rows) * stride and can stop
and resume anywhere.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.shingles import mix
from basketlens.llm.tables import materialize

#: Splits text into words with their leading space before byte-pair merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Two line feeds close each sequence in a shard: one more 16-bit number in the stride.
END_OF_ROW = "\n\n"


def training_slots(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of sequences ``index``: a permutation of 0 to ``size`` - 1 set by ``key``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = np.asarray(index).astype(np.uint64)
    open_ = np.ones(len(out), bool)
    while open_.any():
        left, right = out[open_] >> np.uint64(half), out[open_] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn + 1) % (1 << 62))) & low)
        out[open_] = left << np.uint64(half) | right
        open_ &= out >= size
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("shards", pat_str=WORDS, mergeable_ranks=merges, special_tokens={})


def pack_sequences(docs: DataFrame, ranks_path: str, length: int) -> DataFrame:
    """Packed sequences (``part``, ``nth``, compressed ``data``) with the documents that start in each.

    Each text is followed by one end-of-text id (the number of ranks); the
    last sequence of a part is filled up with it.  NULL counts as empty.
    """
    with open(ranks_path, encoding="ascii") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        end, squeeze = encoding.n_vocab, zstandard.ZstdCompressor(level=6)
        held, waiting, starts, nth = np.zeros(0, np.uint16), 0, [], 0

        def cut(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal starts, nth
            rows = len(tokens) // length
            own: list[list[dict]] = [[] for _ in range(rows)]
            for at, doc, n in starts:
                if at < rows * length:
                    own[at // length].append({"doc_id": doc, "at": at % length, "n_tokens": n})
            starts = [(at - rows * length, doc, n) for at, doc, n in starts if at >= rows * length]
            data = [squeeze.compress(r.tobytes()) for r in tokens[: rows * length].reshape(rows, length)]
            numbers = pa.array(range(nth, nth + rows), pa.int64())
            nth += rows
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("n_tokens", pa.int64())]))
            return pa.RecordBatch.from_arrays([numbers, pa.array(data, pa.binary()), pa.array(own, kind)], ["nth", "data", "docs"])

        for batch in batches:
            texts = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = encoding.encode_ordinary(text)
                starts.append((len(held) + waiting, doc, len(tokens)))
                texts.append(np.array([*tokens, end], np.uint16))
                waiting += len(tokens) + 1
                if waiting > 2_000_000:
                    held = np.concatenate([held, *texts])
                    yield cut(held)
                    held, texts, waiting = held[len(held) // length * length :], [], 0
            held, waiting = np.concatenate([held, *texts]), 0
            yield cut(held)
            held = held[len(held) // length * length :]
        if len(held):
            yield cut(np.r_[held, np.full(length - len(held), end, np.uint16)])

    packed = rows.mapInArrow(pack, "nth long, data binary, docs array<struct<doc_id long, at int, n_tokens long>>")
    return packed.select(F.spark_partition_id().alias("part"), "nth", "data", "docs")


def write_training_shards(
    docs: DataFrame, path: str, ranks_path: str, length: int = 2048, shard_rows: int = 8192, key: int = 0
) -> DataFrame:
    """Write all texts of ``docs`` as shards below ``path`` and return where each document starts.

    The result has ``doc_id``, ``n_tokens``, the ``slot``, ``shard`` and byte
    ``position`` of the sequence the document starts in, and ``at``, its first
    token there.  A sequence's successor in its part goes on where it ends.
    """
    packed = materialize(pack_sequences(docs, ranks_path, length), "packed-sequences")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = packed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    size = packed.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = pa.array(training_slots(batch.column(0).to_numpy(), size, key))
            yield pa.RecordBatch.from_arrays([slots, batch.column(1)], ["slot", batch.schema.names[1]])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data = pa.array([expand.decompress(d) for d in part.column(1).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), data], ["slot", "data"])

    numbered = packed.join(F.broadcast(parts), "part").withColumn("index", F.col("first") + F.col("nth"))
    shard = F.floor(F.col("slot") / shard_rows)
    (
        numbered.select("index", "data").mapInArrow(place, "slot long, data binary")
        .repartition(max(1, -(-size // shard_rows)), shard)
        .mapInArrow(unpack, "slot long, data binary")
        .withColumn("shard", shard)
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("data").cast("string").alias("value"))
        .write.partitionBy("shard").option("lineSep", END_OF_ROW).text(path)
    )
    kind = packed.schema["docs"].dataType.simpleString()
    return (
        numbered.select("index", "docs").mapInArrow(place, f"slot long, docs {kind}")
        .select("slot", F.explode("docs").alias("doc"))
        .select(
            "doc.doc_id", "doc.n_tokens", "slot", shard.alias("shard"),
            (F.col("slot") % shard_rows * (2 * length + len(END_OF_ROW))).alias("position"), "doc.at",
        )
    )


def read_slots(shard: bytes, length: int) -> np.ndarray:
    """The sequences of one shard file, or of any run of whole rows of it."""
    return np.frombuffer(shard, np.uint16).reshape(-1, length + 1)[:, :length]
