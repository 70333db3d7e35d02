"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key document kept score position start end ids row part seed spans lines line hash n_words n_lines address"
    " sequence license toxic is_trusted version origin keep_flips kept_text component_id offset"
).split()

_SYLLABLES = "ka lo mi ren tu sha vé ño ber qui".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = rng.choices(
        range(vocabulary), [1 / (rank + 2) for rank in range(vocabulary)], k=n_words
    )
    words = [
        "".join(_SYLLABLES[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty, blank and very long texts, unusual characters, and duplicate ids and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (None, generate_text(903, 70)),
        (None, None),
        (904, generate_text(904, 60)),
        (904, generate_text(904, 60)),
        (904, generate_text(905, 65)),
        (-(2**63), "Solo"),
        (
            2**63 - 1,
            "ÉCOLE École école İstanbul ΟΔΟΣ 中文字符 🙂 a\x00b   x́ <|endoftext|> #*$%&|<> it's",
        ),
        (906, "x" * 70_000),
        (907, generate_text(907, 30_000, vocabulary=5000)),
        (908, "again " * 300),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in CONFLICTING_COLUMNS."""
    docs_df = make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )
    extra_columns = (
        f"if(doc_id % 2 = 0, 'extra', NULL) AS `{name}`" for name in CONFLICTING_COLUMNS
    )
    return docs_df.repartition(n_partitions).selectExpr("*", *extra_columns)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
