"""What the text operators share: word splitting on bytes, learning folds, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.session import shared_dir

_AT_ONCE = 4_000_000  # bytes of text that a task works on together

_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_LETTERS = bytes(32 if 48 <= b <= 57 else b for b in _ALPHANUMERIC)


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case. UTF-8 keeps those bytes for ASCII alone."""
    return text.lower().split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_ALPHANUMERIC).split()


def letter_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def fold(key: Column, folds: int) -> Column:
    """A row's fold, 0 to folds - 1, from its key alone, so that every run and machine agrees; null key: 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def is_held_out(key: Column, folds: int) -> Column:
    """Whether the row is kept from learning: one fold of `folds`."""
    return fold(key, folds) == 0


def settled(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that no later step computes them again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def map_texts(
    docs: DataFrame, label: Callable[[list[bytes]], pd.DataFrame | dict], schema: str, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Add to the `keep` columns what `label` returns for a list of whole texts (null: empty), as UTF-8 bytes.

    Runs on Arrow batches where the rows lie, without a shuffle; a lost task is simply run again.
    """
    rows = docs.select(*keep, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "text")

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = (batch["text"].map(len).cumsum() // _AT_ONCE).to_numpy()
            for _, part in batch.groupby(bounds):
                found = pd.DataFrame(label(part["text"].tolist()))
                yield pd.concat([part.drop(columns="text").reset_index(drop=True), found], axis=1)

    return rows.mapInPandas(label_batches, f"{fields}, {schema}")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, folds: int) -> tuple[list[bytes], np.ndarray]:
    """Up to `per_class` whole texts of each class (0 and 1) outside the held-out fold, with their labels.

    The documents with the smallest key hashes are taken, so that reruns learn the same. Only this bounded
    sample reaches the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id"), folds))
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).unionAll(
        known.where("label = 1").orderBy(*order).limit(per_class)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return [bytes(t) for t in rows["text"]], rows["label"].to_numpy(dtype=np.int64)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = logistic(x @ w)
        slope = x.T @ (p - labels) + ridge * len(x) * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + (ridge * len(x) + 1e-9) * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
