"""Size-bounded membership filters that prefilter a large table by another table's keys before a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, explode, expr, get

from gaugeline.functions.columns import with_columns_once
from gaugeline.session import filter_bytes, materialize

_KEYS_PER_WORD = 4
_WORDS_PER_LIST = 4
# Each key sets one bit per offset into its hash. Shift distances are taken modulo 64, so no masking is needed.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def _hash_to_word_and_mask(
    keys: tuple[str, ...], num_words: int
) -> tuple[Column, Column]:
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {offset})))"
        for offset in _HASH_BIT_OFFSETS
    )
    return expr(f"int(pmod({hash_sql}, {num_words}))"), expr(mask_sql)


def _build_bit_array(word_masks: DataFrame, num_words: int) -> DataFrame:
    """Combine (word index, bitmask) rows with bitwise OR and materialize them as a single array of words."""
    zero_words = word_masks.sparkSession.range(num_words).selectExpr("int(id)", "0L")
    merged = (
        word_masks.union(zero_words)
        .toDF("word", "bits")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    return materialize(
        merged.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS bits"),
        "filter",
    )


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter with no false negatives and a false positive rate of about 0.5%.

    Its size is capped at ``spark.gaugeline.filterBytes``. Below two bytes per key the false positive rate
    rises, which only affects performance because an exact join follows.
    """

    stored: DataFrame
    words: int

    @classmethod
    def of(cls, keys: DataFrame, estimated_count: int) -> "KeyFilter":
        """Build a filter sized for ``estimated_count`` rows, using all columns of ``keys`` as a composite key."""
        num_words = max(
            1,
            min(
                estimated_count // _KEYS_PER_WORD + 1,
                filter_bytes(keys.sparkSession) // 8,
            ),
        )
        return cls(
            _build_bit_array(
                keys.select(*_hash_to_word_and_mask(tuple(keys.columns), num_words)),
                num_words,
            ),
            num_words,
        )

    def may_hold(self, *keys: str) -> Column:
        """Return a membership predicate for SQL key expressions, whose types must match those used to build the filter."""
        word_index, mask = _hash_to_word_and_mask(keys, self.words)
        return bitwise_not(get(self.stored.scalar(), word_index)).bitwiseAND(mask) == 0


@dataclass(frozen=True)
class PositionFilter:
    """A bitmap of each key's requested positions, stored as bit offsets from a word selected by the key's hash.

    Its size is capped at ``spark.gaugeline.filterBytes``. Keys with overlapping bit ranges can cause false positives.
    """

    stored: DataFrame
    first_word: Column

    @classmethod
    def of(cls, position_lists: DataFrame, key: str) -> "PositionFilter":
        """Build a filter from rows with a ``key`` and an array of zero-based ``positions``."""
        num_lists, max_word_offset = position_lists.selectExpr(
            "count(*)", "coalesce(max(array_max(positions)), 0) DIV 64"
        ).first()
        num_words = max(
            1,
            min(
                num_lists * _WORDS_PER_LIST,
                filter_bytes(position_lists.sparkSession) // 8 - max_word_offset,
            ),
        )
        first_word, _ = _hash_to_word_and_mask((key,), num_words)
        exploded = position_lists.select(
            first_word.alias("word"), explode("positions").alias("position")
        )
        word_masks = exploded.selectExpr(
            "word + shiftright(position, 6)", "shiftleft(1L, position)"
        )
        return cls(
            _build_bit_array(word_masks, num_words + max_word_offset), first_word
        )

    def with_mask(self, df: DataFrame, last_position: str) -> DataFrame:
        """Add a ``mask`` column for each row's key, covering positions up to the SQL expression ``last_position``."""
        num_words = expr(f"shiftright({last_position}, 6) + 1")
        return with_columns_once(
            df, mask=F.slice(self.stored.scalar(), self.first_word + 1, num_words)
        )

    @staticmethod
    def may_hold(position: str) -> str:
        """Return a SQL predicate that checks whether the bit for ``position`` is set in a row's ``mask``."""
        return f"(shiftright(mask[shiftright({position}, 6)], {position}) & 1) = 1"
