"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.literals import create_literal_df

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = """
    row variant words size hash slot bucket member group blocks offset count _key0 _salt _block a.b
""".split()


def generate_prose(seed: object, n_words: int) -> str:
    """Generate a single line of sentences made of random words."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("abdeghiklmnoprstuz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        word + "." * (index % 9 == 8 or index == n_words - 1)
        for index, word in enumerate(words)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Randomly replace, insert or delete words. New words come from a small vocabulary, so identical edits recur."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["so", "or", "we"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    return create_literal_df(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES})


def check_and_drop_conflicting_columns(result: DataFrame) -> pa.Table:
    """Assert that the columns added by `with_conflicting_columns` are unchanged and return the result without them."""
    table = result.toArrow()
    assert {
        value for name in INTERNAL_COLUMN_NAMES for value in table[name].to_pylist()
    } == {"extra"}
    return table.drop_columns(INTERNAL_COLUMN_NAMES)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return total


def generate_noisy_texts(count: int) -> list[str | None]:
    """Generate texts with both passing and failing lines for every quality rule."""
    rng = random.Random(0)
    noise_tokens = [
        "|",
        "»",
        "a|b",
        "!!",
        "#*",
        "?",
        "end.”",
        "。x",
        "USA",
        "7",
        "é",
        "so so so",
        "Click here,",
        "",
        "\t",
    ]

    def generate_line() -> str:
        words = generate_prose(rng.randrange(30), rng.choice([0, 3, 22, 40])).split()
        words += rng.choices(noise_tokens, k=rng.choice([0, 0, 3, 9]))
        return " ".join(words).replace(".", rng.choice([".", ".", ".", ""]))

    return [
        None,
        "",
        *(
            "\n".join(generate_line() for _ in range(rng.randrange(12)))
            for _ in range(count)
        ),
    ]
