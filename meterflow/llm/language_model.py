"""Language-model scores from a weighted backoff automaton.

The model is a smoothed bigram model of the training texts.  As an automaton,
every word is a state: an arc leads on for each word seen after it, and a
failure arc leads to the root state, which has an arc for every word.  A text
is scored in one traversal from left to right.

Neither the counts nor the automaton ever sit in one place.  Texts form blocks;
each block sends its distinct words and word pairs, as sorted hashes, to the
tasks that add them up, and gets back the totals in the same order.  From them
it builds the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import stored, word_hashes, words_of

# Neither can be a word, since words hold no white space.
END, START = word_hashes([b"\n", b" "])
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, so runs of equal bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Block:
    """Tokens of a block of texts and its distinct words and pairs in hash order."""

    def __init__(self, texts: pd.Series):
        words = [words_of(t, lower=True) for t in texts]
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)
        ends = np.cumsum(self.lengths) - 1
        tokens = np.empty(int(self.lengths.sum()), np.uint64)
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner], tokens[ends] = word_hashes([w for ws in words for w in ws]), END
        before = np.roll(tokens, 1)
        before[np.concatenate([[0], ends[:-1] + 1])] = START
        pairs = (before ^ (before >> np.uint64(32))) * _PAIR ^ tokens
        pairs = (pairs ^ (pairs >> np.uint64(29))) * _PAIR
        self.words, self.word_at = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair_first, self.pair_at = np.unique(pairs, return_index=True, return_inverse=True)


def _count_grams(parts: int):
    """Function from a block to its gram counts, one row for each order and part of the hash range."""
    bounds = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)

    def count(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("doc_id", ignore_index=True)
        block = _Block(batch["text"])
        trains = np.repeat(batch["trains"].to_numpy(bool), block.lengths)
        rows = []
        for order, grams, at in ((1, block.words, block.word_at), (2, block.pairs, block.pair_at)):
            counts = np.bincount(at[trains], minlength=len(grams)).astype(np.uint32)
            cuts = [0, *np.searchsorted(grams, bounds), len(grams)]
            # Parts without a gram of the block get no row, so rows never outnumber grams.
            for part in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[part], cuts[part + 1]
                steps = np.diff(grams[a:b], prepend=np.uint64(0))
                rows.append((order, part, key[0], _packed(steps), _packed(counts[a:b])))
        return pd.DataFrame(rows, columns=["order", "part", "block", "grams", "counts"])

    return count


def _add_up(batch: pd.DataFrame) -> pd.DataFrame:
    """Totals over all blocks for one part of the hash range, returned to each block in its own order.

    The first row also says how many grams of the part occur in training, and how often in all.
    """
    grams = [np.cumsum(_unpacked(g, "u8"), dtype=np.uint64) for g in batch["grams"]]
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(at, weights=np.concatenate([_unpacked(c, "u4") for c in batch["counts"]]))
    replies = np.split(totals[at].astype(np.uint64), np.cumsum([len(g) for g in grams])[:-1])
    first = np.arange(len(batch)) == 0
    return batch[["order", "part", "block"]].assign(
        totals=[_packed(r) for r in replies], known=first * int((totals > 0).sum()), tokens=first * int(totals.sum())
    )


class Automaton:
    """States, arcs and failure arcs that the texts of one block can reach; weights are log10."""

    def __init__(self, block: _Block, word_totals: np.ndarray, pair_totals: np.ndarray, tokens: int, known: int, pull: float):
        n = self.size = len(block.words)
        self.start = n
        root = (word_totals + 1) / (tokens + known + 1)
        # How often a state was left: a word as often as it occurred, the start once per training text.
        left = np.append(word_totals, word_totals[np.searchsorted(block.words, END)]).astype(float)
        first = np.concatenate([[0], np.cumsum(block.lengths)[:-1]])
        state_at = np.roll(block.word_at, 1)
        state_at[first] = self.start
        seen = np.flatnonzero(pair_totals > 0)
        state, word = state_at[block.pair_first[seen]], block.word_at[block.pair_first[seen]]
        weight = np.log10((pair_totals[seen] + pull * root[word]) / (left[state] + pull))
        self.arcs = dict(zip((state * n + word).tolist(), weight.tolist()))
        self.root = np.log10(root).tolist()
        self.failure = np.log10(pull / (left + pull)).tolist()

    def score(self, tokens: list[int]) -> float:
        """Log-probability of a text from the start state to its end token."""
        state, total = self.start, 0.0
        for word in tokens:
            weight = self.arcs.get(state * self.size + word)
            total += self.failure[state] + self.root[word] if weight is None else weight
            state = word
        return total


def _score_block(pull: float, tokens: int, known: int):
    """Function from a block's texts and its totals to their scores."""

    def score(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("doc_id", ignore_index=True)
        block, replies = _Block(texts["text"]), replies.sort_values(["order", "part"])
        words, pairs = replies[replies["order"] == 1], replies[replies["order"] == 2]
        word_totals = np.concatenate([_unpacked(t, "u8") for t in words["totals"]])
        pair_totals = np.concatenate([_unpacked(t, "u8") for t in pairs["totals"]])
        automaton = Automaton(block, word_totals, pair_totals, tokens, known, pull)
        starts = np.concatenate([[0], np.cumsum(block.lengths)[:-1]])
        root = np.array(automaton.root)[block.word_at]
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"],
                "trains": texts["trains"],
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((word_totals > 0)[block.word_at].astype(np.int64), starts),
                "train_tokens": tokens,
                "base_score": np.add.reduceat(root, starts),
                "score": [automaton.score(block.word_at[a : a + n].tolist()) for a, n in zip(starts, block.lengths)],
            }
        )

    return score


def score_texts(docs: DataFrame, trains: Column, pull: float = 400.0, block_chars: int = 3_000_000) -> DataFrame:
    """Log10 probability of every document under a bigram model of those where ``trains`` holds.

    Returns doc_id, trains, n_tokens (words and one end), n_known (tokens that
    occur in training), train_tokens, base_score (each word by its own smoothed
    frequency) and score.  ``pull`` is how many observations the word
    frequencies count for after each word.  Words are compared with A-Z in
    lower case.  NULL and empty texts are an end alone; repeated rows count and
    are scored each; other columns are ignored; an empty table gives no rows.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    parts = 1 + blocks // 4
    blocked = docs.select(
        "doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    )
    grams = blocked.groupBy("block").applyInPandas(
        _count_grams(parts), "order int, part int, block long, grams binary, counts binary"
    )
    totals = grams.groupBy("order", "part").applyInPandas(
        _add_up, "order int, part int, block long, totals binary, known long, tokens long"
    )
    totals = stored(totals, "gram-totals")
    tokens, known = totals.where(F.col("order") == 1).agg(F.sum("tokens"), F.sum("known")).first()
    return blocked.groupBy("block").cogroup(totals.drop("tokens", "known").groupBy("block")).applyInPandas(
        _score_block(pull, tokens or 0, known or 0),
        "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
