"""Queries that run each corpus operator on a full table from a data directory, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.embedding_dedup import find_near_duplicate_vectors
from gaugeline.llm.frames import fold, read_table
from gaugeline.llm.html_extraction import extract_main_text
from gaugeline.llm.katz import train_katz
from gaugeline.llm.language_id import fit_languages
from gaugeline.llm.minhash import MinHashConfig, find_near_duplicate_groups
from gaugeline.llm.mixing import assign_cyclic_weights, mix_sources
from gaugeline.llm.postings import build_index
from gaugeline.llm.repeats import remove_repeats
from gaugeline.llm.tokenization import PieceTokenizer
from gaugeline.llm.toxicity import fit_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    prediction = fit_languages(docs.filter(~held_out)).guess("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting evidence. 20% of the labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    scores = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 over two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=2, threshold=0.8),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte passages and return each document's removed spans and remaining ``text``.

    The digest is computed over the raw remaining bytes. In ``text``, truncated UTF-8 characters become U+FFFD.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), window=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a baseline; 10% are ``held_out`` from both."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(10) == 0
    model = train_katz(docs.filter(~held_out), order=3)
    baseline = model.unigram_baseline(docs)
    scores = model.score(docs).toDF("scored_id", "score")
    joined = baseline.join(scores, expr("doc_id <=> scored_id"))
    per_token = try_divide("score", "n_tokens").alias("score_per_token")
    return joined.select(
        "doc_id", held_out.alias("held_out"), *baseline.columns[1:], "score", per_token
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids and report whether decoding round-trips to the original text."""
    return PieceTokenizer.load(spark, model_path).encode_checked(
        read_table(spark, data_dir, "documents")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram word overlap with the benchmark, and the matching benchmark items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return find_contamination(
        index, read_table(spark, data_dir, "benchmark"), width=10
    ).selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(items)) AS n_items"),
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        *("contaminated", "items", "spans"),
    )
