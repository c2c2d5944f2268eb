"""Byte-level BPE: whole texts to token ids and back.

A long text is cut into overlapping chunks that are split into pre-tokens in parallel. Each chunk but the first starts
at an arbitrary character, so its first pre-tokens may be wrong, but a split depends only on what follows: from the first
boundary that two neighbouring chunks share, both go on alike. There the chunks are stitched together. The pieces between
stitches are encoded in parallel, and their ids joined in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.texts import map_texts

# How the vocabularies of this kind split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLITTER = regex.compile(SPLIT)
_WORD_END = regex.compile(r"(?<=\S)(?=\s)")


def ranks_path() -> str:
    """The vocabulary used by default, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def read_encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary of a file of ranks, loaded once in each Python process."""
    with open(path, "rb") as lines:
        return encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def chunks(text: str, size: int, overlap: int) -> Iterator[tuple[int, str]]:
    """(start, chunk) pairs that cover `text`. A chunk reaches `overlap` characters into the next one, and then to the end
    of a word: every split has a boundary between a word and white space, so neighbours share one there at the latest."""
    for start in range(0, len(text), size):
        end = _WORD_END.search(text, start + size + overlap) if start + size < len(text) else None
        yield start, text[start : end.start() if end else len(text)]


def boundaries(chunk: str, start: int = 0) -> list[int]:
    """Where the pre-tokens of a chunk begin and end, counted from the beginning of its text."""
    return list(accumulate(map(len, _SPLITTER.findall(chunk)), initial=start))


def stitch(parts: list[tuple[int, str, list[int]]]) -> list[str]:
    """Cut a text into pieces that can be encoded on their own, from its chunks as (start, chunk, boundaries) in order.

    Neighbours are cut at their first common boundary behind the last cut that does not follow white space, where the
    split would look at what comes next."""
    pieces, cut = [], 0
    for (start, chunk, ends), (_, _, others) in zip(parts, parts[1:]):
        shared, last = set(others), start + len(chunk)
        stop = next(e for e in ends if e >= cut and e in shared and (e == last or not chunk[e - start - 1].isspace()))
        pieces.append(chunk[cut - start : stop - start])
        cut = stop
    start, chunk, _ = parts[-1]
    return [*pieces, chunk[cut - start :]]


def _encoded(texts: DataFrame, path: str, keep: tuple[str, ...]) -> DataFrame:
    def encode_all(batch: list[bytes]) -> dict:
        coder = read_encoder(path)
        return {"ids": [coder.encode_ordinary(t.decode("utf-8", "replace")) for t in batch]}

    return map_texts(texts, encode_all, "ids array<int>", keep)


def encode(docs: DataFrame, path: str | None = None, key: str = "doc_id", size: int = 65_536, overlap: int = 256) -> DataFrame:
    """`key` and the token `ids` of every text, without special tokens: their strings are ordinary text.

    `path` is a file of ranks that every machine can open. Texts of up to `size` characters are encoded where they lie,
    without a shuffle; only longer ones are cut up. Null and empty texts have no ids; bytes that are not UTF-8 count as
    U+FFFD. Repeated rows and null keys are kept, other columns are ignored, and an empty table gives an empty one.
    """
    path = path or ranks_path()
    texts = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    short = _encoded(texts.where(F.char_length("text") <= size), path, ("key",))

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for start, chunk in chunks(row.text, size, overlap):
                    yield pd.DataFrame({"key": pd.Series([row.key], dtype=batch["key"].dtype), "copies": row.copies, "of": row.of, "start": start, "text": chunk})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ends=[boundaries(c, s) for c, s in zip(batch["text"], batch["start"])])

    def stitched(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("start")
        pieces = stitch(list(zip(group["start"], group["text"], group["ends"])))
        return group[["key", "copies", "of"]].assign(start=range(len(group)), text=pieces)

    kind = texts.schema["key"].dataType.simpleString()
    schema = f"key {kind}, copies bigint, of bigint, start bigint, text string"
    long = texts.where(F.char_length("text") > size).groupBy("key", "text").agg(F.count(F.lit(1)).alias("copies"))
    spread = long.withColumn("of", F.xxhash64("text")).mapInPandas(cut_up, schema).repartition("of", "start")
    pieces = spread.mapInPandas(split, f"{schema}, ends array<bigint>").groupBy("key", "copies", "of").applyInPandas(stitched, schema)
    encoded = _encoded(pieces.repartition("of", "start"), path, ("key", "copies", "of", "start"))
    joined = encoded.groupBy("key", "copies", "of").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts"))
    joined = joined.select("key", F.flatten("parts.ids").alias("ids"), F.explode(F.sequence(F.lit(1), "copies")))
    return short.unionAll(joined.select("key", "ids")).select(F.col("key").alias(key), "ids")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """`encoded` with `bytes`, the bytes of its `ids` one after another. Null ids give null."""
    path = path or ranks_path()

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        coder = read_encoder(path)
        return ids.map(lambda row: None if row is None else coder.decode_bytes(row.tolist()))

    return encoded.withColumn("bytes", joined("ids"))
