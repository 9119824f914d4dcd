"""Small test corpora. All texts, URLs and credentials in these tests are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from costlake.llm.joins import BROADCAST_BYTES_SETTING
from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Column names that the operators use internally.
CLASHING_NAMES = (
    "row document findings kept quality profile words spans gaps tail owner rank node count score size shard position "
    "host path rule token tokens mined blocked content part open _salt"
).split()

# Stop words and syllables for two synthetic languages.
LANGUAGES = {
    "aa": ("the of and to in is".split(), "ba ren sto mi wel th ing or".split()),
    "bb": ("der und zu für ein".split(), "schä kü pfo zei ung lich ßa gek".split()),
}


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language, deterministically for a given seed."""
    rng, (stop_words, syllables) = Random(seed), LANGUAGES[lang]

    def generate_word(position: int) -> str:
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=4))
        )
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


def make_unique_words(start: int, stop: int) -> str:
    """Return a space-separated string of distinct, numbered words."""
    return " ".join(f"w{i}" for i in range(start, stop))


EDGE_CASE_ROWS = [
    (1, None, "aa", "s"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r ", "aa", "s"),
    (4, "One", "aa", "s"),
    (5, " ÉCOLE\xa0İ 𠮷野家\u2003x\x1cy\x85z\x00\n", "bb", ""),
    *[(6, generate_prose(6, 80), "aa", "s")] * 3,
    (6, generate_prose(60, 70, "bb"), "bb", "t"),
    (7, generate_prose(6, 80), None, "s"),
    (None, generate_prose(8, 90), "aa", "s"),
    (None, None, None, None),
    (-9, generate_prose(9, 60_000), "aa", "s"),
]


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str | None = "aa"
) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and sequential IDs starting at 0."""
    return documents_from_rows(
        spark, [(doc_id, text, lang, "s") for doc_id, text in enumerate(texts)]
    )


def documents_from_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blanks, unusual Unicode, duplicate rows and IDs, a very long text, and column name collisions."""
    return with_clashing_columns(documents_from_rows(spark, EDGE_CASE_ROWS))


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]
