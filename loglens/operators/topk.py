"""Top-k selection without pulling k rows from every task into one.

``orderBy().limit(k)`` keeps k rows per task and merges them in one task; for
k in the tens of thousands over thousands of tasks that merge is large.
Here a threshold on a numeric key is taken from an approximate quantile
(whose rank error is at most n / accuracy), widened by that error so that at
least k rows pass; the exact sort and limit then run over the few rows left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def top_k(df: DataFrame, key: str, k: int, order: Sequence[Column], accuracy: int = ACCURACY) -> DataFrame:
    """The first k rows of ``order``, whose leading term is ascending numeric column ``key``.

    Rows with a NULL key sort last and are only kept if fewer than k rows
    have a key.
    """
    n = df.agg(F.count(key)).first()[0]
    share = min(1.0, (k + 2 * (n // accuracy + 1)) / max(n, 1))
    bound = df.agg(F.percentile_approx(key, F.lit(share), F.lit(accuracy)).alias("bound")).first()["bound"]
    near = F.col(key) <= F.lit(bound)
    return df.where(near if n >= k else near | F.col(key).isNull()).orderBy(*order).limit(k)
