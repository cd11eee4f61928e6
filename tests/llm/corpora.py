"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of stop words and random words, with distinct text for each seed."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 0:
            return rng.choice(["the", "of", "and", "to", "in"])
        random_word = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 8))
        )
        return f"{random_word}." if position % 12 == 11 else random_word

    return " ".join(map(generate_word, range(num_words))).removesuffix(".") + "."


def replace_words(text: str, positions: list[int], prefix: str = "x") -> str:
    """Replace the word at each given position with the prefix followed by that position."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    " one \n",
    "Two words",
    "É é   \x1c 　 \x00 𠮷 é İ ΣΑΣ",
    "a a a a a a a",
    "line\n\n \nline\nline \nline\r\n \n#1 <b> 5% & $|*",
    "▁marks▁ ▁ <s></s><unk> <0x41> <|endoftext|>x it's",
    "spaces" + " " * 37 + "after" + " " * 15,
    "w" * 5000 + " " + "w" * 5001,
    generate_prose(400_000, seed=0),
]


def create_documents_df(
    spark, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, list(rows), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own, plus one that requires quoting."""
    return df.withColumns(dict.fromkeys([*column_names.split(), "a.b c"], F.lit("own")))
