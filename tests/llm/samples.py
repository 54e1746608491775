"""Synthetic test data and shared helpers for the LLM tests."""

import random
import re

import numpy as np
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """audit bag block bucket class_id copy digest found group host ids items key length load n offset part
    phrase piece place prefix response root row rule score seed segments shard size spans start state stretch tokens
    training turns valid weight window word""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Same Text",
    "Same Text",
    "É 누수 x 🙂\x00\x1c\x0bend",
    "<|endoftext|> it's",
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def random_words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(num_words, seed, vocabulary=5000):
    return " ".join(random_words(num_words, seed, vocabulary))


def substitute_words(words, positions, prefix="x"):
    return [
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
