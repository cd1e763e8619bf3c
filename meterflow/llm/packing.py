"""Packing tokenized documents into training sequences.

Documents are tokenized where they lie and cut into pieces of at most one
sequence.  Pieces then go to shards of bounded size, and each shard fills
sequences by vector bin packing: a sequence has limits on tokens, on segments
and on loss-bearing tokens, and the next piece is the one that fits and whose
demands have the largest dot product with what is left of all three.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


# White space in a row from which the fast tokenizer's stack may overflow.
_LONG_SPACE = 100_000


@lru_cache(maxsize=1)
def byte_bpe(ranks_path: str) -> tiktoken.Encoding:
    """Tokenizer from a file of base64 tokens and their ids; no text is read as a special token."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class TextTokenizer:
    """Ids of texts under a byte-level BPE vocabulary.

    ``vocabulary`` is its JSON file; a rank file of the same name beside it
    serves all texts but those that hold a token added to the vocabulary, which
    is one id, or extremely long white space.
    """

    def __init__(self, vocabulary: str):
        self.ranks = byte_bpe(f"{vocabulary.removesuffix('.json')}.tiktoken")
        self.whole = Tokenizer.from_file(vocabulary)
        self.added = [token.content for token in self.whole.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> list[int]:
        spaced = len(text) >= _LONG_SPACE and re.search(rf"\s{{{_LONG_SPACE}}}", text)
        if spaced or any(token in text for token in self.added):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.ranks.encode_ordinary(text)


def tokenized_pieces(docs: DataFrame, vocabulary: str, end_id: int, max_tokens: int) -> DataFrame:
    """Pieces of every document: full sequences from its start, then the rest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = TextTokenizer(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*tokenizer.ids(text or ""), end_id], "<u4").tobytes()
                for at in range(0, len(ids), 4 * max_tokens):
                    piece = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECE)


def fill_sequences(demand: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and position in it for every item.

    ``demand`` has a row per item and a column per limit; the first column is
    the length that positions count.  Items alike in every demand are handled
    together, and ties go to the first such group in ascending order.
    """
    kinds, kind_of, left = np.unique(demand, axis=0, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(kind_of, kind="stable"), np.cumsum(left)[:-1])
    shares = kinds / limits
    sequence, position = np.empty(len(demand), np.int64), np.empty(len(demand), np.int64)
    number, room, placed = 0, limits.copy(), 0
    while placed < len(demand):
        fits = (left > 0) & (kinds <= room).all(axis=1)
        if not fits.any():
            number, room = number + 1, limits.copy()
            continue
        best = int(np.argmax(np.where(fits, shares @ (room / limits), -1.0)))
        left[best] -= 1
        item = members[best][left[best]]
        sequence[item], position[item] = number, limits[0] - room[0]
        room = room - kinds[best]
        placed += 1
    return sequence, position


def pack_pieces(
    pieces: DataFrame, shards: int, max_tokens: int = 2048, max_segments: int = 128, max_loss_tokens: int = 2048
) -> DataFrame:
    """``pieces`` (doc_id, start, length, loss_tokens and more) with sequence_id and offset.

    Shards take pieces by a hash, so a long document or a hot source spreads
    over all of them; each leaves one sequence or so unfilled.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens], np.int64)

    def pack(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        demand = np.column_stack([batch["length"], np.ones(len(batch), np.int64), batch["loss_tokens"]])
        sequence, position = fill_sequences(demand, limits)
        return batch.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=position)

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    return sharded.groupBy("shard").applyInPandas(
        lambda key, batch: pack(key, batch.drop(columns="shard")), f"{schema}, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 1, max_tokens: int = 2048, shard_documents: int = 8192
) -> DataFrame:
    """Every token of every document in exactly one place of one sequence.

    One row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of its little-endian 32-bit ids), doc_tokens (with the end id),
    loss_tokens, sequence_id and offset.  NULL and empty texts are the end id
    alone; repeated rows are packed again; other columns are ignored; an empty
    table gives no rows.
    """
    shards = max(1, round(docs.count() / shard_documents))
    pieces = tokenized_pieces(docs, vocabulary, end_id, max_tokens)
    return pack_pieces(pieces.withColumn("loss_tokens", F.col("length")), shards, max_tokens, max_loss_tokens=max_tokens)
