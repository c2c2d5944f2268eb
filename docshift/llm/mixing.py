"""Mixing sources to target weights, dealt out among output shards without a draw per document.

Each source's documents fall into blocks by a hash. Whole blocks are drawn until the source's target is met; only the
last one is split. A multivariate-hypergeometric tree then halves the drawn blocks again and again until every output
shard has its exact quota of each source, as if the blocks had been shuffled all together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.texts import settled

_BLOCKS = 1024


def targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Shares of `total` by weight, none above `most` times its size; what is cut goes to the others by weight."""
    found, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(found[i] for i in range(len(sizes)) if i not in open_)
        weight = sum(weights[i] for i in open_)
        for i in open_:
            found[i] = left * weights[i] / weight
        above = {i for i in open_ if found[i] > most * sizes[i]}
        if not above:
            break
        for i in above:
            found[i] = most * sizes[i]
        open_ -= above
    return found


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """How many blocks of each source every shard gets, (shards, sources), by recursive halving."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, random), split_quotas(quotas - taken, shards - left, random)])


def draw_mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, shards: int = 64, seed: int = 0
) -> DataFrame:
    """`docs` with `size` (words), `source_size`, `target` and `draws`, the output shards that take the document.

    Sources in code-point order, null last, take `weights` in turn and share `share` times all words; none gives a
    document more than twice. Null and empty texts have no words, and go where their block goes. Rows are drawn by a
    hash of doc_id and text, so reruns agree and exact repeats of a row are drawn together. Only sizes per source
    reach the driver; the number of sources is taken to be small. Columns of the new names are replaced.
    """
    size = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))).cast("bigint")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.col("source").alias("name"), F.pmod(place, F.lit(_BLOCKS)).cast("int").alias("block"), place.alias("place"), size.alias("size")
    )
    sized = settled(sized)
    blocks = settled(sized.groupBy("name", "block").agg(F.sum("size").alias("size")))
    totals = [(r["name"], r["size"]) for r in blocks.groupBy("name").agg(F.sum("size").alias("size")).collect()]
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [n for _, n in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))

    # Words still wanted after the whole rounds through a source decide its last block, and there the last document.
    spark = docs.sparkSession
    rest = [(name, int(t // n) if n else 0, float(t % n) if n else 0.0) for (name, n), t in zip(totals, wanted)]
    rest = spark.createDataFrame(rest, "of string, rounds int, rest double")
    upto = F.sum("size").over(Window.partitionBy("name").orderBy("block"))
    last = (blocks.withColumn("upto", upto).join(F.broadcast(rest), F.col("name").eqNullSafe(F.col("of")))
            .where("upto > rest and upto - size <= rest").select("of", "rounds", F.col("block").alias("last"), (F.col("rest") - F.col("upto") + F.col("size")).alias("rest")))
    split = sized.join(F.broadcast(last), F.col("name").eqNullSafe(F.col("of")) & (F.col("block") == F.col("last")))
    split = split.groupBy("of", "rest", "place").agg(F.sum("size").alias("size"))
    split = split.withColumn("upto", F.sum("size").over(Window.partitionBy("of").orderBy("place")))
    cuts = {r["of"]: r["cut"] for r in split.where("upto - size / 2 <= rest").groupBy("of").agg(F.max("place").alias("cut")).collect()}
    lasts = {r["of"]: r["last"] for r in last.collect()}

    random = np.random.default_rng(seed)
    rounds = [int(t // n) if n else 0 for n, t in zip(sizes, wanted)]
    drawn = np.array([k * _BLOCKS + lasts.get(name, -1) + 1 for (name, _), k in zip(totals, rounds)], dtype=np.int64)
    quotas = split_quotas(drawn, shards, random) if len(drawn) else np.zeros((shards, 0), dtype=np.int64)
    plan = []
    for i, (name, n) in enumerate(totals):
        dealt = np.empty(drawn[i], dtype=np.int64)
        dealt[random.permutation(drawn[i])] = np.repeat(np.arange(shards), quotas[:, i])
        plan.append((name, n, float(wanted[i]), rounds[i], lasts.get(name, -1), cuts.get(name, -(2**63)), dealt.tolist()))
    plan = spark.createDataFrame(plan, "__of string, source_size bigint, target double, __rounds int, __last int, __cut bigint, __dealt array<int>")

    block = F.pmod(place, F.lit(_BLOCKS)).cast("int")
    extra = (block < F.col("__last")) | ((block == F.col("__last")) & (place <= F.col("__cut")))
    times = F.col("__rounds") + extra.cast("int")
    draws = F.transform(F.sequence(F.lit(0), F.lit(1)), lambda k: F.when(k < times, F.get("__dealt", k * _BLOCKS + block)))
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "draws")]
    joined = docs.select(*kept).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("__of")), "left")
    return joined.select(*kept, size.alias("size"), "source_size", "target", F.filter(draws, lambda s: s.isNotNull()).alias("draws"))


def mixed(docs: DataFrame, shards: int = 64, seed: int = 0, **options) -> DataFrame:
    """The mix itself: each row of `docs` once per draw, with `shard` behind its columns, shuffled inside each shard.

    A shard is spread over as many partitions as `spark.sql.shuffle.partitions` allows, so that tasks stay small at any size.
    All columns of `docs` stay as they are, but for one named `shard`, which is replaced. Null and empty texts may be
    drawn like any other, and a repeated row is drawn with each of its copies; an empty table gives an empty mix.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    rows = draw_mix(rows, shards=shards, seed=seed, **options).select("doc_id", "row", F.posexplode("draws").alias("time", "place"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed + 1), "doc_id", "time"))
    rows = rows.repartition("place", F.pmod("order", F.lit(4096))).sortWithinPartitions("place", "order")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "shard"], F.col("place").alias("shard"))
