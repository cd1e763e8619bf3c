"""What the text operators share: words, word hashes and tables kept between steps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.sources.workspace import new_run_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def id_remainder(id_col: Column, modulus: int) -> Column:
    """Fold of a row: the CRC-32 of its id written as text, modulo ``modulus``."""
    return F.crc32(id_col.cast("string").cast("binary")) % modulus


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text as UTF-8 bytes; ``lower`` folds A-Z only.

    ``bytes.split`` and ``bytes.lower`` know ASCII white space and ASCII
    letters only, which is exactly the word rule above.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes] | list[str]) -> np.ndarray:
    """Stable 64-bit hash of every word."""
    if not words:
        return np.empty(0, np.uint64)
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` consecutive word hashes, order included."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so later steps don't recompute it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
