"""Shards along a Hilbert curve through the metadata of documents.

Source, language and size are quantised to a small grid, and the curve visits its
cells so that neighbours on the curve are neighbours in every dimension. Shards
are runs of the curve with near-equal bytes, so each covers a small box of
metadata, and readers that filter on any of the dimensions can skip most files.
Documents with equal texts form a group with one place on the curve, that of the
smallest doc_id, and are never cut apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pricefeed.llm.order import running_totals
from pricefeed.llm.scratch import settled

#: Bits of each dimension: the grid has 32 cells a side.
BITS = 5
_TEXT = ["text_hash", "text_crc32", "size"]


def hilbert_index(axes: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Place on the curve of points with whole coordinates below ``2 ** bits``.

    From the highest bit down, each sub-cube's turn and mirroring is undone, then
    the bits of all axes are Gray-coded and interleaved.
    """
    x = [axis.astype(np.int64) for axis in axes]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(len(x)):
            inverted = (x[k] >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swapped)
            x[k] = x[k] ^ swapped if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ flip) >> bit) & 1
    return index


@F.pandas_udf(LongType())
def _curve(source: pd.Series, lang: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index([source.to_numpy(), lang.to_numpy(), size.to_numpy()]))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"text_hash": F.xxhash64(text), "text_crc32": F.crc32(text), "size": (F.octet_length(text) + 1).cast("long")})


def _placed(keyed: DataFrame, shards: int) -> DataFrame:
    """Place on the curve and shard of each distinct text."""
    cell = lambda name: F.pmod(F.xxhash64(F.coalesce(F.col(f"first.{name}").cast("string"), F.lit(""))), F.lit(1 << BITS))
    groups = keyed.groupBy(*_TEXT).agg(F.min(F.struct("doc_id", "source", "lang")).alias("first"), F.sum("size").alias("bytes"))
    groups = groups.withColumn("curve", _curve(cell("source"), cell("lang"), F.least(F.floor(F.log2("size")), F.lit((1 << BITS) - 1))))
    placed = settled(running_totals(groups.drop("first"), ["curve", *_TEXT], "bytes", "before"))
    total = placed.agg(F.sum("bytes")).first()[0] or 1
    middle = (F.col("before") + F.col("bytes") / 2) * shards / total
    return placed.select(*_TEXT, "curve", F.least(F.floor(middle), F.lit(shards - 1)).cast("int").alias("shard"))


def hilbert_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard, curve``: one row for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; null texts count as empty.
    Shards have near-equal bytes (law ``bytes``), up to half a group of equal texts
    on either side. ``slot`` counts from 0 within a shard, along the curve.
    """
    keyed = settled(_keyed(docs.select("doc_id", "text", "source", "lang")).drop("text"))
    rows = keyed.drop("source", "lang").join(_placed(keyed, shards), _TEXT).withColumn("one", F.lit(1))
    ordered = settled(running_totals(rows, ["curve", *_TEXT, "doc_id"], "one", "place"))
    starts = ordered.groupBy("shard").agg(F.min("place").alias("start"))
    return ordered.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def sharded_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` and ``curve``, sorted along the curve and cut into files by it."""
    keyed = _keyed(docs.select("doc_id", "text", "source", "lang")).drop("text")
    placed = _placed(settled(keyed), shards)
    rows = docs.select("text", F.struct(*(c for c in docs.columns if c not in ("shard", "curve"))).alias("row"))
    found = _keyed(rows).join(placed, _TEXT).select("row.*", "shard", "curve")
    return found.repartitionByRange("shard", "curve", "doc_id").sortWithinPartitions("shard", "curve", "doc_id")
