"""Small invented texts for the tests of this folder."""

import random

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "su") for b in ("ra", "ten", "vi", "dor") for c in ("", "s", "na")]


def prose(seed, n_words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n_words))


def documents(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)
