"""When words flared up: unbroken runs of periods in which a word was used far more than usual.

Each word is either calm or bursting in a period. In a burst it is expected twice
as often as usual, and to begin one costs something. The cheapest course over all periods
is found for all words of a batch at once, period by period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window


def cheapest_course(uses: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each row, in which periods a word bursts; of equally cheap courses, that with the fewest.

    ``uses`` holds a word's occurrences by period, ``words`` those of all words. Costs are
    those beyond a course without bursts. A word must make up less than half of all words.
    """
    rows, periods = uses.shape
    p = (uses.sum(axis=1) / words.sum(axis=1))[:, None]
    extra = -uses * np.log(2) - (words - uses) * (np.log1p(-2 * p) - np.log1p(-p))
    start = np.log(periods)
    # Cost and number of burst periods of the best course that ends calm, or in a burst.
    calm, burst = np.zeros((rows, 2)), np.column_stack([np.full(rows, np.inf), np.zeros(rows)])
    from_burst = np.zeros((2, periods, rows), bool)

    def cheaper(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = np.isclose(a[:, 0], b[:, 0], rtol=1e-12, atol=1e-9)
        return np.where(same, a[:, 1] < b[:, 1], a[:, 0] < b[:, 0])

    for i in range(periods):
        begun = calm + [start, 0]
        from_burst[0, i], from_burst[1, i] = cheaper(burst, calm), cheaper(burst, begun)
        calm, burst = np.where(from_burst[0, i][:, None], burst, calm), np.where(from_burst[1, i][:, None], burst, begun)
        burst = burst + np.column_stack([extra[:, i], np.ones(rows)])
    state = cheaper(burst, calm).astype(int)
    found = np.zeros((rows, periods), bool)
    for i in reversed(range(periods)):
        found[:, i] = state == 1
        state = from_burst[state, i, np.arange(rows)].astype(int)
    return found


def bursts(counts: DataFrame, by: str, period: str) -> DataFrame:
    """``by, word, first, last, n``: the unbroken runs of burst periods of each word.

    ``counts`` has ``by`` (not null), ``word``, ``period`` and ``n``. The periods of a group are those in which it has
    words. Words that make up half of all words or more are left out.
    """
    periods = counts.groupBy(by, period).agg(F.sum("n").alias("words")).groupBy(by)
    periods = periods.agg(F.array_sort(F.collect_list(F.struct(F.col(period).alias("at"), "words"))).alias("periods"))
    used = counts.groupBy(by, "word").agg(F.map_from_entries(F.collect_list(F.struct(period, "n"))).alias("used"))
    rows = used.join(periods, by).select(
        by,
        "word",
        F.col("periods.at").alias("at"),
        F.col("periods.words").alias("words"),
        F.transform("periods", lambda p: F.coalesce(F.col("used")[p["at"]], F.lit(0).cast("bigint"))).alias("uses"),
    )
    total = [F.aggregate(c, F.lit(0).cast("bigint"), lambda a, n: a + n) for c in ("uses", "words")]
    rows = rows.filter(total[0] * 2 < total[1])

    @pandas_udf("array<boolean>")
    def course(uses: pd.Series, words: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(uses), uses.index, dtype=object)
        # Groups may differ in their number of periods.
        for _, some in uses.groupby(uses.map(len)):
            flags = cheapest_course(np.stack(some), np.stack(words[some.index]))
            found[some.index] = list(flags)
        return found

    marked = rows.withColumn("bursting", course.asNondeterministic()("uses", "words")).filter(F.exists("bursting", lambda b: b))
    each = marked.select(by, "word", F.posexplode(F.arrays_zip("at", "uses", "bursting")).alias("i", "p")).filter("p.bursting")
    # Periods that follow each other keep their distance to their rank among the burst periods.
    run = F.col("i") - F.row_number().over(Window.partitionBy(by, "word").orderBy("i"))
    runs = each.withColumn("run", run).groupBy(by, "word", "run")
    return runs.agg(F.min("p.at").alias("first"), F.max("p.at").alias("last"), F.sum("p.uses").alias("n")).drop("run")
