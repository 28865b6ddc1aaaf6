"""Small document tables for the tests; all texts and keys in them are made up."""

import random

SPACES = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, shard int, size string, n_words string, score string, part int, hash long"


def prose(seed: int, words: int = 60) -> str:
    """Made-up sentences of a small vocabulary."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ver", "lo", "mi", "stra", "ne", "pol") for b in ("den", "ta", "rin", "sok", "ma", "liv")]
    return " ".join(rng.choice(vocabulary) for _ in range(words)).capitalize() + "."


def texts() -> list[str | None]:
    shared = "This made-up licence line is found in many of the documents"
    base = prose(1, 300)
    return [
        None,
        "",
        " \t\n ",
        "A",
        "one two three",
        prose(2),
        prose(2),
        base,
        base.replace("verta", "molta", 1),
        base.upper(),
        f"{prose(3)}\n{shared}\n{prose(4)}",
        f"  {shared.upper()}  \n{prose(5)}\n{shared}",
        f"{prose(6)}\n\n{shared}\r\n",
        "\n".join([prose(7)] * 5),
        "é Ünï ß 日本語 𝒳   mixed spaces " + prose(8),
        "same same same same same same same same same same same same",
        prose(9, 6000),
        "#$% ### *** || && " * 8,
    ]


def documents(spark, rows=None):
    """The texts above with ids, columns whose names operators use themselves, a repeated row and null ids."""
    data = []
    for i, text in enumerate(texts() if rows is None else rows):
        data.append((i, text, ["en", "de", None][i % 3], ["b", None, "a"][i % 3], 7, "x", None, "y", 1, 2))
    if rows is None:
        data += [data[5], (None, prose(10), None, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(data, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
