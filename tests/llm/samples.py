"""Small test corpora covering edge cases. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "an be ci do eu fa gö hi ja ko lu mé no pa qui ro su ta ve 語".split()

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    """key row bucket hash spans score copies rate lot origin size target chunks
              fingerprint language vector a.b""".split()
)


def generate_text(seed: int, words: int) -> str:
    """Generate text of mostly unique words, so that unrelated texts share no shingles."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents covering nulls, blanks, duplicate rows and ids, and long or periodic text.

    About a third of the documents fall into one near-duplicate cluster.
    """
    article = generate_text(1, 120)
    boilerplate = generate_text(2, 45)
    passage = generate_text(3, 70)
    chain = generate_text(4, 400)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, None),
        (None, passage),
        (4, "Two words"),
        (5, "two\vWORDS "),
        (6, "two words"),
        (7, generate_text(5, 60)),
        (7, generate_text(5, 60)),
        (7, generate_text(6, 60)),
        (-8, f"{generate_text(7, 30)}\n{passage}\n\n{generate_text(8, 30)}"),
        (2**62, f"{passage} \x00 {passage}"),
        (9, "a" * 3000),
        (10, "la " * 700),
        (11, "la " * 4 + "\n<|endoftext|>  x   \n y's 🙂🙂"),
        (12, f"{generate_text(9, 3000)} {passage} {generate_text(10, 3000)}"),
    ]
    rows += [
        (20 + i, " ".join(chain.split()[10 * i : 10 * i + 100])) for i in range(12)
    ]
    rows += [(100 + i, article) for i in range(20)]
    rows += [(200 + i, replace_words(article, 5 * i, 119 - 3 * i)) for i in range(20)]
    rows += [(300 + i, replace_words(article, 60, word=f"w{i}")) for i in range(4)]
    rows += [
        (
            400 + i,
            f"{generate_text(50 + i, 20)} {boilerplate} {generate_text(90 + i, i)}",
        )
        for i in range(25)
    ]
    return rows


def make_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to two partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
