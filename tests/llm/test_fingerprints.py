"""Tests for fingerprint-based paragraph diffs against Python set differences."""

import xxhash

from gaugeline.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_versions,
    fingerprint,
    subtract_fingerprints,
)
from tests.llm.corpus import collect_dicts, with_clashing_columns
from tests.support import make_df


def lines(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph {number}, 川." for number in range(start, stop))


def digests(text: str | None) -> set[int]:
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh3_64_digest(paragraph), signed=True)
        for paragraph in paragraphs
    }


VERSION_PAIRS = [
    (lines(0, 50_000), lines(1, 50_001)),
    (lines(0, 3000), lines(2000, 4000)),
    *((lines(0, size), lines(size // 2, size + 3)) for size in range(60)),
    *[(lines(0, 9), lines(0, 9))] * 2,
    ("a\r\n\r\n b \na", "b\na"),
    *((None, ""), (None, "a"), (" \n", None)),
]


def versions(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "old string, new string"))


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    diffs = collect_dicts(
        versions(spark, VERSION_PAIRS)
        .select(compare_versions("old", "new").alias("found"))
        .select("found.*")
    )
    for row, (old, new) in zip(
        diffs, (map(digests, texts) for texts in VERSION_PAIRS), strict=True
    ):
        assert (sorted(row["removed"]), sorted(row["added"])) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
    assert diffs[0]["cells"] == DEFAULT_CELLS and 3000 < diffs[1]["cells"] < 10_000


def test_subtract_fingerprints_recovers_small_diffs_without_source_text(spark):
    fingerprints_df = versions(spark, VERSION_PAIRS).select(
        fingerprint("old").alias("a"),
        fingerprint("new").alias("b"),
        compare_versions("old", "new").alias("exact"),
    )
    rows = collect_dicts(
        fingerprints_df.withColumn("found", subtract_fingerprints("a", "b"))
    )
    assert len({len(row["a"]) for row in rows}) == 1
    for row in rows:
        assert (row["a"] == row["b"]) == (row["exact"]["likeness"] == 1)
        assert row["found"] == (
            row["exact"] if row["exact"]["cells"] == DEFAULT_CELLS else None
        )


def test_handles_malformed_fingerprints_and_empty_input(spark):
    malformed_df = versions(spark, [(None, "AAAA"), ("?", "")])
    assert (
        malformed_df.select(subtract_fingerprints("old", "new")).collect()
        == [(None,)] * 2
    )
    assert (
        versions(spark, [])
        .select(fingerprint("old"), compare_versions("old", "new"))
        .collect()
        == []
    )
