"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks, using only the DataFrame API.

Each block is one seat. Blocks are allocated to sources by target word count, then to each source's shards by size.
A source with n documents has about √n shards, which limits every window to one row per source or about √n rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordering sources by code point with nulls last."""
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        docs_df.select("source")
        .distinct()
        .withColumn("weight", lit([float(weight) for weight in weights])[weight_index])
    )


def apportion_sainte_lague(
    parties_df: DataFrame, party_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``seats`` column that splits each partition's total (``house``) by highest ``votes`` / 1, 3, 5, ...

    Ties go to the lowest ``party_col`` value. Rounding changes the total for n parties by at most n/2 seats, so all
    but a few seats per party are guaranteed. Only the remaining quotients are ranked, however large ``house`` is.
    """
    group_window = Window.partitionBy(*partition_cols)
    vote_share = coalesce(
        try_divide("votes", F.sum("votes").over(group_window)), lit(0.0)
    )
    max_rounding_error = count("*").over(group_window) / 2
    bounds_df = parties_df.select(
        "*",
        greatest(
            lit(0), floor(vote_share * (col("house") - max_rounding_error) - 0.5)
        ).alias("certain"),
        floor(vote_share * (col("house") + max_rounding_error) + 0.5).alias("possible"),
    )
    candidate_seats_df = bounds_df.withColumn(
        "open", col("house") - F.sum("certain").over(group_window)
    ).withColumn("held", explode(sequence("certain", "possible")))
    rank = row_number().over(
        group_window.orderBy(expr("votes / (2 * held + 1)").desc(), party_col)
    )
    ranked_df = candidate_seats_df.withColumn("won", rank <= col("open"))
    return ranked_df.groupBy(*parties_df.columns).agg(
        expr("max(certain) + count_if(won) AS seats")
    )


def _add_capped_targets(
    sources_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Split the word budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. Treating a prefix of that order as capped implies a
    level (words per unit weight) for the remaining sources. The maximum of these levels exhausts the budget.
    """
    global_window = Window.partitionBy()
    cap = (col("source_size") * max_epochs).cast("double")
    cumulative_window = Window.orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "source_no"
    )
    allocated = F.sum(cap).over(cumulative_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cumulative_window)
        + col("weight")
    )
    budget = F.sum("source_size").over(global_window) * total_share
    levels_df = sources_df.withColumn(
        "level",
        when(col("weight") > 0, try_divide(budget - allocated, remaining_weight)),
    )
    max_level = coalesce(F.max("level").over(global_window), lit(0.0))
    return levels_df.select(
        "source_no",
        "source_size",
        least(cap, max_level * col("weight")).alias("target"),
    )


def _assign_shards(
    docs_df: DataFrame, weights_df: DataFrame, carry: Sequence[str], seed: int
) -> DataFrame:
    """Shard documents by a seeded hash (``draw``), adding their word count, source number and source weight."""
    doc_counts_df = docs_df.groupBy("source").count()
    valid_weights_df = weights_df.filter(
        "weight > 0 AND weight < double('inf')"
    ).select("source", "weight")
    sources_df = doc_counts_df.unionByName(
        valid_weights_df, allowMissingColumns=True
    ).groupBy(col("source").alias("name"))
    sources_df = sources_df.agg(
        expr("ceil(sqrt(max(count))) AS shards"),
        expr("coalesce(max(weight), 0D) AS weight"),
    )
    sources_df = sources_df.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("name")))
    )
    doc_sizes_df = docs_df.select(
        "doc_id",
        "source",
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        *([struct(*carry).alias("carried")] if carry else []),
    )
    joined_df = doc_sizes_df.join(
        materialize(sources_df, "sources"), expr("source <=> name")
    )
    return joined_df.withColumn("shard", pmod("draw", "shards")).drop("name", "shards")


def _compute_shard_quotas(
    sharded_df: DataFrame, total_share: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Compute the number of whole blocks to sample from each shard."""
    shards_df = sharded_df.groupBy("source_no", "weight", "shard").agg(
        F.sum("size").alias("shard_size")
    )
    sources_df = shards_df.groupBy("source_no", "weight").agg(
        F.sum("shard_size").alias("source_size")
    )
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_words
    ).cast("long")
    targets_df = _add_capped_targets(sources_df, total_share, max_epochs).withColumns(
        {"votes": col("target"), "house": total_blocks}
    )
    source_quotas_df = apportion_sainte_lague(targets_df, "source_no").selectExpr(
        "source_no", "source_size", "target", "seats AS house"
    )
    shard_votes_df = shards_df.join(source_quotas_df, "source_no").withColumn(
        "votes", col("shard_size")
    )
    return apportion_sainte_lague(shard_votes_df, "shard", ["source_no"]).selectExpr(
        "source_no", "shard", "shard_size", "source_size", "target", "seats AS quota"
    )


def _count_words_before(position: Column) -> Column:
    """Count a document's words in the range [0, ``position``), wrapping around at the end of its shard."""
    cycle_length = greatest("shard_size", lit(1))
    partial_cycle_words = least(
        greatest(position % cycle_length - col("offset"), lit(0)), "size"
    )
    return floor(position / cycle_length) * col("size") + partial_cycle_words


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 64,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sample words so that source proportions match ``weights_df`` (``source``, ``weight``).

    The mix contains ``total_share`` times the corpus word count and uses no word more than ``max_epochs`` times. Each
    shard's documents are ordered by a seeded hash, and its quota of blocks is read from a seeded starting block,
    wrapping around at the end.

    Returns each row's ``doc_id``, ``source``, ``shard`` and ``size`` in words, its source's ``source_size`` and
    ``target``, its shard's ``quota``, the number of words sampled (``taken``), and that amount rounded to whole
    ``copies``. Rounding only affects the two documents at the ends of a shard's sampled range. Columns listed in
    ``carry`` are passed through in the ``carried`` struct, and others are ignored. The result does not depend on the
    input partitioning.

    A null source is treated as a separate source. Sources without a finite positive weight are not sampled. Null and
    empty texts have size 0 and are not sampled. A long text spans multiple blocks. Duplicate rows and rows with a
    null id are treated as ordinary documents, and empty input produces an empty result.
    """
    sharded_df = materialize(
        _assign_shards(docs_df, weights_df, carry, seed), "sharded"
    )
    quotas_df = materialize(
        _compute_shard_quotas(sharded_df, total_share, max_epochs, block_words),
        "quotas",
    )
    shard_window = (
        Window.partitionBy("source_no", "shard")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = sharded_df.withColumn(
        "offset", F.sum("size").over(shard_window) - col("size")
    ).join(quotas_df, ["source_no", "shard"])
    num_blocks = floor(col("shard_size") / block_words) + 1
    start_offset = (
        pmod(xxhash64(lit(seed), "source", "shard"), num_blocks) * block_words
    )
    sampled_words = _count_words_before(
        start_offset + col("quota") * block_words
    ) - _count_words_before(start_offset)
    return offsets_df.withColumn(
        "taken", least(sampled_words, col("size") * max_epochs)
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "shard",
            "quota",
        ),
        "int(coalesce(round(try_divide(taken, size)), 0)) AS copies",
        *(["carried"] if carry else []),
    )
