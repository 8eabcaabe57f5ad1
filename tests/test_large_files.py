"""Test that large files are written and read without a single task holding all their records. Inputs are synthetic."""

from gaugeline.sinks import files


def test_file_fragments_are_compacted_before_shuffle(spark, tmp_path, monkeypatch):
    def spy_spread(df, *keys):
        shuffle_stats.append(
            df.selectExpr("count(*)", "sum(octet_length(content))").first()
        )
        return df.repartition(2, *keys)

    shuffle_stats = []
    monkeypatch.setattr(files, "spread", spy_spread)
    fragments_df = spark.range(30_002, numPartitions=3).selectExpr(
        "'large.csv' AS path",
        "CASE id WHEN 20000 THEN 0 WHEN 7 THEN 2 ELSE 1 END AS place",
        r"array('head\n', '2021-01-01 00:00,1.25\n', 'tail\n')[place] AS content",
    )
    manifest = files.write_files(fragments_df, str(tmp_path), order=["place"]).collect()
    expected = "head\n" + "2021-01-01 00:00,1.25\n" * 30_000 + "tail\n"
    assert (tmp_path / "large.csv").read_text() == expected and manifest == [
        ("large.csv", len(expected))
    ]
    [(n_rows, n_bytes)] = shuffle_stats
    assert n_rows == 5 and n_bytes < len(expected) / 20
