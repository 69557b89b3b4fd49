"""A uniform shuffle of a table into shards whose row counts differ by one at most.

How many rows each part of the table sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle follows.  Each part
then deals its rows out in random order by exactly these counts, and each shard
orders what it gets at random again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.saved import free_name, saved

#: numpy draws exactly below this population.
_LARGEST = 1_000_000_000


def _drawn(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good."""
    if good + bad < _LARGEST:
        return int(rng.hypergeometric(good, bad, n)) if good and n else 0
    # Rejection from the binomial law, which is close while the draw is a small share of the rows.
    total, share = good + bad, good / (good + bad)

    def log_ratio(k: int) -> float:
        choose = lambda a, b: math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
        return choose(good, k) + choose(bad, n - k) - choose(total, n) - choose(n, k) - k * math.log(share) - (n - k) * math.log1p(-share)

    if bad == 0 or good == 0:
        return n if good else 0
    top = log_ratio(min(good, max(n - bad, round(n * share)))) + 1e-3
    while True:
        k = int(rng.binomial(n, share))
        if k <= good and n - k <= bad and math.log(rng.random()) <= log_ratio(k) - top:
            return k


def communication_matrix(parts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each part (given by its size) to each shard; shard sizes differ by one at most."""
    total = sum(parts)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    rng = np.random.default_rng([seed, 0])
    out = np.zeros((len(parts), shards), np.int64)
    for p, left in enumerate(parts):
        rest = sum(free)
        for s in range(shards):
            rest -= free[s]
            out[p, s] = _drawn(rng, free[s], rest, left)
            left -= out[p, s]
            free[s] -= out[p, s]
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 42, block_rows: int = 50_000) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Columns of these names are replaced.  The table is written once, so that the
    parts and their order are the same whenever a task runs again.  The driver
    holds one number per part and shard.  Within a shard, rows are ordered in
    random blocks of about ``block_rows``, so no task sorts a whole shard.
    """
    df = df.drop("shard", "slot")
    part, row, key, block, before = (free_name(df, n) for n in ("part_of_table", "row_in_part", "random_key", "random_block", "rows_before"))
    number = F.monotonically_increasing_id()
    rows = saved(df.withColumn(part, F.shiftright(number, 33).cast("int")).withColumn(row, number.bitwiseAND(F.lit((1 << 33) - 1))), "shards-input")
    sizes = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
    order = sorted(sizes)
    matrix = dict(zip(order, communication_matrix([sizes[p] for p in order], shards, seed), strict=True))

    current: dict[int, np.ndarray] = {}  # the shards of the part that a task is reading

    @F.pandas_udf("int")
    def dealt(parts, numbers):
        import pandas as pd

        out = np.zeros(len(parts), np.int32)
        for p in parts.unique():
            if p not in current:
                current.clear()
                current[p] = np.repeat(np.arange(shards, dtype=np.int32), matrix[p])
                np.random.default_rng([seed, 1, int(p)]).shuffle(current[p])
            here = (parts == p).to_numpy()
            out[here] = current[p][numbers[here]]
        return pd.Series(out)

    blocks = max(1, -(-sum(sizes.values()) // (shards * block_rows)))
    sent = rows.withColumn("shard", dealt(part, row)).withColumn(key, F.xxhash64(F.lit(seed), part, row))
    sent = sent.withColumn(block, F.pmod(F.col(key), F.lit(blocks)))
    first = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", block).count().select("shard", block, F.coalesce(F.sum("count").over(first), F.lit(0)).alias(before))
    inner = Window.partitionBy("shard", block).orderBy(F.xxhash64(key), part, row)
    ranked = sent.withColumn("slot", F.row_number().over(inner).cast("long") - 1)
    return ranked.join(saved(starts, "shards-starts"), ["shard", block]).select(
        *[ranked[c] for c in df.columns], "shard", (F.col("slot") + F.col(before)).alias("slot")
    )
