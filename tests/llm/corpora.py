"""Small test corpora. All texts, insults and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "ein ich sch der ung ge be zu keit ü ß".split(),
    "fr": "eau ment le ré ou oi que tion é è ç".split(),
    "es": "ción do ra ar os ue ñ ll ci bo ó".split(),
}
_FUNCTION_WORDS = {
    "en": "the of and to a is".split(),
    "de": "der die und zu mit ist".split(),
    "fr": "le les et des pour est".split(),
    "es": "el los y del por para".split(),
}

TOXIC_WORDS = ("nincompoop", "blockhead", "dimwit")

# Null and blank texts, null and duplicate ids, duplicate rows, and characters that break tokenizers.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (None, "a row without an id"),
    (None, None),
    (9004, "a row that is there twice"),
    (9004, "a row that is there twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-9006, "\0 nul\0byte no break İstanbul ÄÖÜ 😀😀 日本語   \x1c \x85"),
]


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, about a third of which are function words."""

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(_FUNCTION_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def add_toxic_words(
    rng: random.Random, text: str, toxic_words: Sequence[str] = TOXIC_WORDS
) -> str:
    words = text.split()
    for _ in range(2):
        words.insert(rng.randint(0, len(words)), rng.choice(toxic_words))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a multi-partition (id, text) DataFrame, with dummy columns to test name collisions."""
    docs = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns({name: F.lit("clash") for name in conflicting_columns})


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    return make_df(spark, rows, f"doc_id bigint, {label_column} bigint")


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
