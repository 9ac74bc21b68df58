"""Small edge-case datasets and helpers for brute-force reference results. All text is synthetic."""

import random
import re
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm.tokenizing import default_tokenizer
from tests.support import make_df

SYLLABLES = ("an", "Th", "er", "ing", "ou", "é", "st", "語", "re", "on", "ble", "ñ")
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """
    doc_key document size count spans kept score key node group shard slot start length block row_key taken held_out
    values digest lists rank toxic copy copies chunk
""".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).rstrip()


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null and duplicate IDs, and an exact duplicate."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "  two WORDS\x1fÉ\x00 here \n\n"),
        (905, generate_text("long", 20_000)),
        (906, generate_text("repeated", 90)),
        (906, generate_text("repeated", 90)),
        (907, generate_text("first under one id", 40)),
        (907, generate_text("second under one id", 40)),
        (None, generate_text("nameless", 50)),
        (-(2**63), generate_text("lowest", 30)),
        (2**63 - 1, generate_text("highest", 30)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    return with_conflicting_columns(
        make_df(
            spark,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
            rows,
        )
    )


def make_embeddings_df(
    spark: SparkSession, rows: list[tuple], element_type: str = "double"
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def token_ids(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def min_reachable_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each node's connected component. Nodes are indices into `ids`."""
    min_id_by_node = {}
    for root in range(len(ids)):
        if root not in min_id_by_node:
            component = [root]
            for node in component:
                component += [
                    other
                    for other in range(len(ids))
                    if has_edge(node, other) and other not in component
                ]
            non_null_ids = [ids[node] for node in component if ids[node] is not None]
            min_id_by_node |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_id_by_node[node] for node in range(len(ids))]
