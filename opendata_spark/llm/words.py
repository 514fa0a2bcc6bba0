"""Words of a text as arrays of hashes, for operators that run Python on batches.

Texts come as UTF-8 bytes: ``bytes.split`` and ``bytes.lower`` know ASCII white
space and ASCII letters only, which is how these operators define words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
SPACE = re.compile(rb"[ \t-\r]")
BLOCK = 1 << 22  # bytes hashed at once, which bounds the memory that a very long text needs


def utf8(text: str | None) -> bytes:
    """A null text is an empty one; half surrogate pairs, which some JSON texts hold, are kept."""
    return (text or "").encode("utf-8", "surrogatepass")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    inside = ~IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64)
    powers = np.cumprod(powers, dtype=np.uint64)
    return mixed(np.add.reduceat((codes[inside].astype(np.uint64) + np.uint64(1)) * powers[place], first))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each run of characters other than ASCII white space."""
    if len(data) <= BLOCK:
        return _block_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:
            end += 1
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def word_runs(data: bytes, shortest: int, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """All runs of ``shortest`` to ``longest`` words, joined by a space, in lists of bounded size.

    With each list comes the number of words that are new in it."""
    at, before = 0, []
    while at < len(data):
        end = SPACE.search(data, at + BLOCK)
        end = end.start() if end else len(data)
        new = data[at:end].split()
        words = before + new
        runs = []
        for n in range(shortest, longest + 1):
            # Runs that end among the new words.
            part = words[max(0, len(before) - n + 1) :]
            runs += part if n == 1 else map(b" ".join, zip(*(part[i:] for i in range(n)), strict=False))
        yield len(new), runs
        at, before = end, words[len(words) - longest + 1 :] if len(words) >= longest else words


def word_lines(data: bytes) -> np.ndarray:
    """The number of the line, from 0, that holds each of the words of ``word_hashes``."""
    codes = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(~IS_SPACE[codes] & np.append(True, IS_SPACE[codes[:-1]])[: len(codes)])
    return np.searchsorted(np.flatnonzero(codes == 10), starts)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each ``n`` words in a row."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + count]
    return mixed(out)


def map_rows(df: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Runs ``each`` over the rows of every partition; it takes and yields tuples."""
    names = StructType.fromDDL(schema).names

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = each(frame.itertuples(index=False, name=None))
            # Results go out in small parts, since a row may hold much.
            while part := list(islice(rows, 1000)):
                yield pd.DataFrame(part, columns=names)

    return df.mapInPandas(batches, schema)
