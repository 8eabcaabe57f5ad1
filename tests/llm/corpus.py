"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ra ri ro na no mi mo ta te su shi".split(),
    "zu": "zur öl wen bach pf äch lich ung sch eit ver ßen".split(),
}
# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "id a b anchor bucket carried component component_id copies count digest doc draw held_out ids kept name owner row "
    "score shard size spans start tag target taken toxic turn vector weight"
).split()


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns that collide with the operators' internal column names, plus one with a dot in its name."""
    names = (
        name for name in [*_CLASHING_COLUMNS, "odd.name"] if name not in df.columns
    )
    return df.select("*", *(lit("clash").alias(name) for name in names))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with the clashing columns added. Rows may omit trailing fields."""
    return with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def load_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    """Load the ID and text of every document in ``data_dir``."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids
