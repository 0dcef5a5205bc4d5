"""Byte-level BPE: texts to token ids and back, by a local rank file.

A rank file has a base64 token and its rank on each line. Ids are kept as
packed unsigned 32-bit little-endian integers, which take a quarter of the
memory of a long array and no conversion; `ids_array` unpacks them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.texts import pieces

#: How the vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match of the pattern never holds white space after other characters, so one can cut where white space begins.
CUT = re.compile(r"(?<=\S)[ \n]")
PART_CHARS = 200_000
#: White space (as the pattern's \s) of a length that the pattern's look-ahead can't take; it is encoded apart.
GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
WHOLE = r"(?s).+"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """`text` in parts of at least `size` characters that the pattern splits as it splits the whole."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def stretches(text: str) -> Iterator[tuple[str, bool]]:
    """`text` in parts to encode one by one, and whether a part is a single match of the pattern.

    Very long white space is one match but for its last character, which goes with what follows.
    """
    start = 0
    for gap in GAP.finditer(text):
        yield from ((part, False) for part in parts(text[start : gap.start()]))
        start = gap.end() - (gap.end() < len(text))
        yield text[gap.start() : start], True
    yield from ((part, False) for part in parts(text[start:]))


def encode_text(encoding: tiktoken.Encoding, whole: tiktoken.Encoding, text: str | None) -> bytes:
    """The packed ids of `text`; `whole` has the same ranks and doesn't split."""
    ids = ((whole if single else encoding).encode_to_numpy(part, disallowed_special=()) for part, single in stretches(text or ""))
    return b"".join(i.astype("<u4").tobytes() for i in ids)


def encode(documents: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """`documents` with the token ids of each whole text in column `ids`, packed; `text` goes.

    Strings of special tokens are ordinary text. NULL and the empty text have no
    ids. The driver reads the rank file, a few MB at most, and sends it along.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, whole = _encoding(ranks.value, pattern), _encoding(ranks.value, WHOLE)
        for part in pieces(frames, text):
            yield part.drop(columns=text).assign(**{ids: [encode_text(encoding, whole, t) for t in part[text]]})

    schema = documents.drop(text, ids).withColumn(ids, F.lit(b"")).schema
    return documents.select(*(c for c in documents.columns if c != ids or c == text)).mapInPandas(run, schema)


def decode(tokens: DataFrame, rank_file: str, ids: str = "ids", to: str = "decoded", pattern: str = PATTERN) -> DataFrame:
    """`tokens` with the bytes that the packed ids stand for in column `to`.

    Bytes, not text: a token may end inside a character. An unknown id fails the job.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks.value, pattern)
        for part in frames:
            yield part.assign(**{to: [encoding.decode_bytes(np.frombuffer(x or b"", "<u4").tolist()) for x in part[ids]]})

    return tokens.mapInPandas(run, tokens.drop(to).withColumn(to, F.lit(b"")).schema)


def n_tokens(ids: str = "ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")


@F.pandas_udf(T.ArrayType(T.LongType()))
def ids_array(ids: pd.Series) -> pd.Series:
    """Packed ids as an array."""
    return ids.map(lambda x: None if x is None else np.frombuffer(x, "<u4").astype(np.int64))
