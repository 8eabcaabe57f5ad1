"""Detect benchmark contamination in training documents by matching n-grams against a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from gaugeline.llm.frames import stored
from gaugeline.llm.postings import PositionalIndex, split_words


def extract_item_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct n-grams (``words``) per ``item_id``. A non-empty item shorter than ``width`` yields one."""
    items = benchmark.select("item_id", split_words("text").alias("all_words")).filter(
        "size(all_words) > 0"
    )
    ngram_starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(all_words) - {width - 1}, 1))) AS first",
    )
    return ngram_starts.selectExpr(
        "item_id", f"slice(all_words, first, {width}) AS words"
    ).distinct()


def _merge_matched_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans`` and count their words as ``n_hit``."""
    doc_window = Window.partitionBy("doc_no").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = matches.withColumn(
        "opens", when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    )
    grouped = with_span_starts.select(
        "doc_no", F.max("opens").over(doc_window).alias("start"), "stop"
    ).groupBy("doc_no", "start")
    spans_by_doc = grouped.agg(F.max("stop").alias("stop")).groupBy("doc_no")
    return spans_by_doc.agg(
        expr("sum(stop - start) AS n_hit"),
        expr("sort_array(collect_list(struct(start, stop))) AS spans"),
    )


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, width: int = 10, slack: int = 0
) -> DataFrame:
    """Flag the words in indexed documents that match an n-gram of ``width`` words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match may contain up to ``slack`` extra words, which also
    count as hits. Returns one row per indexed document with its ``doc_id``, ``n_words``, ``n_hit``, matched ``spans``
    (word offsets ``start`` and ``stop``), the sorted ids of the matched ``items``, and a ``contaminated`` flag.

    Null and empty texts have no words in either input, and long texts are searched in full. A word covered by several
    matches is counted once. Rows that share an ``item_id`` form one item. An item with a null id produces hits but is
    not listed in ``items``. Duplicate documents each get a row, other columns are ignored, and an empty benchmark
    flags no documents.
    """
    ngrams = stored(extract_item_ngrams(benchmark, width), "windows")
    distinct_ngrams = ngrams.select("words").distinct()
    phrases = stored(
        distinct_ngrams.withColumn("phrase_no", monotonically_increasing_id()),
        "phrases",
    )
    phrase_items = stored(ngrams.join(phrases, "words").drop("words"), "phrase-owners")
    matches = stored(index.find(phrases, slack), "matches")
    items_by_doc = (
        matches.select("doc_no", "phrase_no")
        .distinct()
        .join(phrase_items, "phrase_no")
        .groupBy("doc_no")
    )
    doc_hits = _merge_matched_spans(matches).join(
        items_by_doc.agg(sort_array(collect_set("item_id")).alias("items")), "doc_no"
    )
    return index.documents.join(doc_hits, "doc_no", "left").selectExpr(
        *(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
        ),
        *("coalesce(items, array()) AS items", "n_hit IS NOT NULL AS contaminated"),
    )
