"""Small made-up corpora with everything that is odd about real ones."""

from __future__ import annotations

import random

# Names that the operators use themselves; a table may have them too.
EXTRA = {"size": 1, "part": 2, "block": "x", "score": 0.5, "shard": 3, "count": 4, "label": 5}


def texts(seed: int = 1, count: int = 60, words: int = 40) -> list[tuple]:
    """``(doc_id, text)``: random words, passages that repeat, near and exact copies, null, empty
    and blank texts, a very long one, ties, a repeated row and a row without id."""
    rng = random.Random(seed)
    names = [a + b for a in ("th", "re", "Oü", "é", "st") for b in ("an", "ing", "e,", "on.", "a-b", "")]
    some = lambda n: [rng.choice(names) for _ in range(n)]
    passage, rows = some(25), []
    for i in range(count):
        own = some(rng.randint(1, words))
        if i % 4 == 0:
            own[len(own) // 2: len(own) // 2] = passage
        rows.append((i * 3 + 1, rng.choice((" ", "  ", "\n", " \t")).join(own)))
    long = some(120)
    rows += [(500 + i, " ".join(long[:i * 20] + ["changed"] + long[i * 20:])) for i in range(5)]
    rows += [(600, rows[3][1]), (601, rows[3][1]), (602, None), (603, ""), (604, " \n\t "), (605, "one"),
             (606, "same " * 50), (607, " ".join(some(5000))), (608, "no-break space here   and  there ")]
    return rows + [rows[5], (None, rows[5][1])]


def table(spark, rows: list[tuple], schema: str = "doc_id long, text string", **extra):
    """The rows in several partitions, with columns whose names may clash."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows, schema).repartition(4).withColumns(
        {k: F.lit(v) for k, v in {**EXTRA, **extra}.items() if k not in schema})
