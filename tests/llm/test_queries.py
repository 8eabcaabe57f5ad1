"""Tests for queries that train models on the sample tables, evaluated on held-out rows."""

import zlib
from pathlib import Path

import pandas as pd

from gaugeline.llm import queries
from tests.support import local


def held_out(result: pd.DataFrame, n_folds: int, fold: int) -> pd.DataFrame:
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in result.doc_id
    ]
    return result[result.held_out]


def test_toxicity_classifier_has_high_recall_and_low_false_positive_rate(
    spark, sample_dir
):
    # The smaller sample has only three or four toxic examples in some languages, too few to separate toxic terms from noise.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores = held_out(local(queries.toxicity_scores(spark, data_dir)), 5, 0)
    positive_rates = (
        scores.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.85


def test_language_id_meets_accuracy_threshold(spark, sample_dir):
    predictions = held_out(local(queries.document_languages(spark, sample_dir)), 4, 2)
    labelled = predictions.merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert (labelled.lang_pred == labelled.lang).mean() >= 0.98


def test_language_model_outperforms_baseline(spark, sample_dir):
    scores = held_out(local(queries.language_model_scores(spark, sample_dir)), 10, 0)
    assert scores.base_score.sum() < scores.score.sum() and (scores.score < 0).all()
