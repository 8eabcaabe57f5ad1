"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input schema, whatever the column names. Empty input produces empty output at every stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    length,
    lit,
    regexp_extract_all,
    row_number,
    size,
    struct,
    when,
)

from gaugeline.llm.frames import read_table, stored
from gaugeline.llm.language_id import LETTER_PATTERN, fit_languages
from gaugeline.llm.minhash import MinHashConfig, find_near_duplicate_groups
from gaugeline.llm.mixing import WORD_PATTERN, assign_cyclic_weights, mix_sources
from gaugeline.llm.queries import SOURCE_WEIGHTS
from gaugeline.llm.repeats import remove_repeats
from gaugeline.llm.tokenization import PieceTokenizer

MIN_LANGUAGE_SCORE = 0.5
# Approximate lower bound on the size of 50 words of prose.
PASSAGE_BYTES = 250


def _replace_text(docs: DataFrame, row: Column, text: Column) -> Column:
    """Replace ``text`` in a document struct, and update ``n_chars`` if ``docs`` has that column."""
    row = row.withField("text", text)
    if "n_chars" in docs.columns:
        return row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the labelled languages, regardless of their own label.

    Null texts and texts with no letters are dropped. If no row has a ``lang`` to train on, all other rows are kept.
    Texts are classified without truncation, and duplicate rows are either all kept or all dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    return docs.filter(model.guess("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (80% similarity on five-word shingles).

    Rows that share an id are deduplicated to one row. Rows with a null id or no words belong to no group and are kept.
    Texts are compared without truncation.
    """
    groups = find_near_duplicate_groups(
        docs, MinHashConfig(shingle_words=5, threshold=0.8)
    )
    retained = docs.select("doc_id", struct("*").alias("row")).join(
        groups.filter("kept"), "doc_id", "left_semi"
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        retained.withColumn("turn", row_num)
        .filter("turn = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least ``PASSAGE_BYTES`` bytes and recompute ``n_chars``.

    Removed spans are extended to character boundaries. Documents left blank, such as long duplicate rows, are dropped.
    Null texts, empty texts and texts with no repeats are unchanged. Long texts are searched without truncation.
    """
    deduped = remove_repeats(
        docs, window=PASSAGE_BYTES, whole_characters=True, carry=["*"]
    )
    text = col("kept").cast("string")
    is_unchanged = size("spans") == 0
    updated_row = _replace_text(docs, col("carried"), text)
    retained = deduped.filter(is_unchanged | text.rlike(r"\S"))
    return retained.select(
        when(is_unchanged, col("carried")).otherwise(updated_row).alias("row")
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping them or repeating them up to three times with the same id.

    If a shard's blocks start or end inside a document, its last copy is truncated to the number of words sampled, so
    even a very long text cannot skew its source's share. A null source is treated as a separate source, duplicate rows
    are treated as separate documents, and documents with no words are dropped.
    """
    sampled = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), carry=["*"]
    ).filter("taken > 0")
    copies = sampled.selectExpr(
        "carried", "size", "explode(sequence(taken, 1, -size)) AS words_left"
    )
    words = regexp_extract_all("carried.text", lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    truncated = _replace_text(
        docs,
        col("carried"),
        array_join(F.slice(words, 1, col("words_left").cast("int")), ""),
    )
    row = when(expr("words_left < size"), truncated).otherwise(col("carried"))
    return copies.select(row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, token ``ids`` and whether they decode to the original text.

    Null text is treated as empty, long texts are encoded without truncation, and duplicate rows are preserved.
    """
    return PieceTokenizer.load(spark).encode_checked(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
