"""Toxicity scoring by exact k-nearest-neighbour search over labelled examples, using TF-IDF cosine similarity.

A few words can make a long text toxic, and a full bag-of-words vector would dilute them. The vocabulary is therefore
limited to terms (words and their prefixes) that predict the label. Cosine similarity cannot distinguish one occurrence
of a term from many, so repeat occurrences count as a separate term. Neighbours cast distance-weighted votes, which are
calibrated into probabilities by Platt scaling (Platt, 1999) fitted on leave-one-out predictions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from gaugeline.llm import arrays
from gaugeline.llm.block_max import BlockMaxIndex
from gaugeline.llm.frames import stored, sanitize_text

STEM_LENGTHS = (4, 5, 6)
# Suffixes that mark a term as a stem (word prefix) or as the repeat occurrences of another term.
STEM, REPEATS = "*", "+"

_SLICE_BYTES = 4 << 20
_SAMPLE_BUCKETS = 1024
_ASCII_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# A term must multiply the odds of a toxic label by this factor, even at its lower confidence bound.
_MIN_ODDS_RATIO = 3.0
# Votes are smoothed with a prior: the toxic rate of examples without terms, weighted like one fairly distant neighbour.
_PRIOR_WEIGHT, _LEAST_DISTANCE = 0.25, 0.05


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = np.flatnonzero(arrays.mark_run_starts(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return (row, word, count) arrays and the word forms: all distinct words, then their stems for each stem length."""
    data, offsets = arrays.flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    normalized = arrays.to_binary_array(
        np.frombuffer(data.tobytes().translate(_ASCII_TO_SPACE), np.uint8), offsets
    )
    words = arrays.encode_words(normalized.view(pa.large_string()))
    keys, counts = np.unique(
        np.repeat(np.arange(len(texts)) << 32, words.lengths) | words.indices,
        return_counts=True,
    )
    word_lengths = pc.utf8_length(words.distinct)
    stems = (
        pc.if_else(
            pc.greater_equal(word_lengths, size),
            pc.utf8_replace_slice(words.distinct, size, 2**31, STEM),
            None,
        )
        for size in STEM_LENGTHS
    )
    return (
        keys >> 32,
        keys & 0xFFFFFFFF,
        counts,
        pa.concat_arrays([words.distinct, *stems]),
    )


def _with_repeat_terms(vocabulary: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [vocabulary, pc.utf8_replace_slice(vocabulary, 2**31, 2**31, REPEATS)]
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return sorted (row, term, count) arrays and term names for the vocabulary (all terms if None) and its repeat terms."""
    rows, words, counts, word_forms = _count_words(texts)
    vocabulary = word_forms.drop_null().unique() if vocabulary is None else vocabulary
    term_ids = (
        pc.index_in(word_forms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )
    matched = np.flatnonzero((term_ids >= 0).any(axis=0)[words])
    terms = term_ids.T[words[matched]]
    entries = matched[np.nonzero(terms >= 0)[0]]
    keys, counts = _sum_counts_by_key(
        rows[entries] << 32 | terms[terms >= 0], counts[entries]
    )
    is_repeat = counts > 1
    keys, counts = _sum_counts_by_key(
        np.append(keys, keys[is_repeat] + len(vocabulary)),
        np.append(counts, counts[is_repeat] - 1),
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts, _with_repeat_terms(vocabulary)


def tf_idf(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return sublinear TF-IDF weights, ``(1 + ln(count)) * idf``, L2-normalized per row."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _compute_document_frequencies(
    texts: DataFrame, vocabulary: Broadcast | None
) -> DataFrame:
    """For each ``term``, count the ``documents`` that contain it and sum their ``toxic`` labels."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
            rows, terms, _, term_names = _count_terms(
                batch["text"], vocabulary and vocabulary.value
            )
            doc_counts = np.bincount(terms, minlength=len(term_names))
            label_sums = np.bincount(
                terms, batch["toxic"].to_numpy()[rows], len(term_names)
            ).astype(float)
            counts = pa.record_batch(
                {
                    "term": term_names.cast(pa.string()),
                    "documents": doc_counts,
                    "toxic": label_sums,
                }
            )
            yield counts.filter(doc_counts > 0)

    partial_counts = texts.select("text", "toxic").mapInArrow(
        count_documents, "term string, documents long, toxic double"
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("documents", "toxic"))
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    return (
        successes
        + z * z / 2
        - z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    ) / (trials + z * z)


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms with a toxic rate well above average, dropping those with a stem that is at least as predictive.

    Larger training sets contain more terms that look predictive by chance, so the z-score grows with the example count.
    """
    num_examples, toxic_rate = examples.agg(
        count("*"), coalesce(avg("toxic"), lit(0.0))
    ).first()
    threshold = min(
        _MIN_ODDS_RATIO * toxic_rate / (1 + (_MIN_ODDS_RATIO - 1) * toxic_rate),
        max(toxic_rate, 0.5),
    )
    lower_bound = _wilson_lower_bound(
        col("toxic"), col("documents"), z=math.sqrt(1.5 * math.log1p(num_examples))
    )
    candidates = _compute_document_frequencies(examples, None).filter(
        (col("toxic") > 0) & (lower_bound > threshold)
    )
    top_terms = (
        candidates.orderBy(lower_bound.desc(), "term")
        .limit(max_terms)
        .select("term", lower_bound)
        .collect()
    )
    bounds = {term.removesuffix(REPEATS): bound for term, bound in reversed(top_terms)}

    def outperforms_stems(term: str) -> bool:
        stems = {term[:size] + STEM for size in STEM_LENGTHS} - {term}
        return all(bounds.get(stem, 0) < bounds[term] for stem in stems)

    return pa.array(
        filter(outperforms_stems, sorted(bounds, key=bounds.get, reverse=True)),
        pa.large_string(),
    )


def _build_example_vectors(
    examples: DataFrame, vocabulary: Broadcast, max_postings: int
) -> DataFrame:
    """Build term-count vectors for the examples, sampled by hash bucket to keep the index within ``max_postings``."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
            rows, terms, counts, _ = _count_terms(batch["text"], vocabulary.value)
            lengths = np.bincount(rows, minlength=len(batch))
            batch = batch.drop_columns("text").append_column(
                "terms", arrays.to_list_array(terms, lengths)
            )
            yield batch.append_column("counts", arrays.to_list_array(counts, lengths))

    schema = "doc_id long, toxic double, terms array<long>, counts array<long>"
    vectors = stored(
        examples.select("doc_id", "toxic", "text").mapInArrow(vectorise, schema),
        "example-vectors",
    )
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_BUCKETS)).alias("draw")
    sizes = sorted(vectors.groupBy(bucket).agg(F.sum(F.size("terms"))).collect())
    totals = accumulate(postings for _, postings in sizes)
    return vectors.filter(
        bucket
        < next(
            (row.draw for row, total in zip(sizes, totals) if total > max_postings),
            _SAMPLE_BUCKETS,
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, with mild L2 regularization towards the identity transform."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    features = np.stack([logits, np.ones(len(logits))])
    identity = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, coefs @ features) - targets * (coefs @ features)
        ).sum() + sum((coefs - identity) ** 2) / 2

    coefs = identity
    while True:
        probabilities = _sigmoid(coefs @ features)
        hessian = (
            features * probabilities * (1 - probabilities)
        ) @ features.T + np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (probabilities - targets) + coefs - identity
        )
        next_coefs = min((coefs - step / 4**damping for damping in range(6)), key=loss)
        if loss(coefs) - loss(next_coefs) < 1e-9:
            return float(next_coefs[0]), float(next_coefs[1])
        coefs = next_coefs


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN classifier: the selected vocabulary, the indexed examples and the calibration coefficients."""

    vocabulary: Broadcast
    examples: Broadcast
    neighbours: int
    base_rate: float
    calibration: tuple[float, float] = (1.0, 0.0)

    def _vote(
        self,
        lengths: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each vector's vote logit and evidence. If given, ``exclude_ids`` holds one example to skip per vector."""
        idf, ids, labels, *index_fields = self.examples.value
        index = BlockMaxIndex(*index_fields)
        offsets = arrays.lengths_to_offsets(lengths)
        weights = tf_idf(
            np.repeat(np.arange(len(lengths)), lengths), terms, counts, idf
        )
        matches = [(ids[:0], ids[:0], weights[:0])]
        for row in np.flatnonzero(lengths):
            entries = slice(offsets[row], offsets[row + 1])
            nearest, cosines = index.nearest(
                terms[entries],
                weights[entries],
                self.neighbours + (exclude_ids is not None),
            )
            selected = (
                slice(None)
                if exclude_ids is None
                else np.flatnonzero(ids[nearest] != exclude_ids[row])[: self.neighbours]
            )
            matches.append(
                (
                    np.full(len(nearest), row)[selected],
                    nearest[selected],
                    cosines[selected],
                )
            )
        rows, nearest, cosines = map(np.concatenate, zip(*matches))
        votes = cosines**2 / (1 - cosines + _LEAST_DISTANCE)
        toxic_votes = (
            np.bincount(rows, votes * labels[nearest], len(lengths))
            + _PRIOR_WEIGHT * self.base_rate
        )
        clean_votes = np.bincount(
            rows, votes * (1 - labels[nearest]), len(lengths)
        ) + _PRIOR_WEIGHT * (1 - self.base_rate)
        evidence = pa.StructArray.from_arrays(
            [ids[nearest], cosines, labels[nearest]], ["doc_id", "cosine", "toxic"]
        )
        return np.log(toxic_votes / clean_votes), arrays.to_list_array(
            evidence, np.bincount(rows, minlength=len(lengths))
        )

    def _calibrated(self, vectors: DataFrame) -> "ToxicityModel":
        def predict_leave_one_out(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (terms, lengths), (counts, _) = arrays.flatten_lists(
                    batch["terms"]
                ), arrays.flatten_lists(batch["counts"])
                logits, _ = self._vote(
                    lengths, terms, counts, batch["doc_id"].to_numpy()
                )
                yield pa.record_batch({"logit": logits, "toxic": batch["toxic"]})

        predictions = vectors.mapInArrow(
            predict_leave_one_out, "logit double, toxic double"
        ).toArrow()
        predictions = predictions.sort_by(
            [(name, "ascending") for name in predictions.column_names]
        )
        return replace(
            self,
            calibration=_fit_platt_scaling(
                predictions["logit"].to_numpy(), predictions["toxic"].to_numpy()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, ``predicted`` label, matched vocabulary ``terms`` and ``evidence``.

        The evidence lists the nearest examples with their ``doc_id``, ``cosine`` and ``toxic`` label; ties are broken
        deterministically by index order. Texts are never truncated. A text that is null, empty or has no vocabulary
        terms gets no evidence and the calibrated base rate of such examples. A score depends only on the row's text,
        so duplicate rows get the same score. ``doc_id`` may be null, and empty input gives an empty result.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
                rows, terms, counts, term_names = _count_terms(
                    batch["text"], self.vocabulary.value
                )
                lengths = np.bincount(rows, minlength=len(batch))
                logits, evidence = self._vote(lengths, terms, counts)
                scores = _sigmoid(np.polyval(self.calibration, logits))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "predicted": (scores >= 0.5).astype(np.int32),
                        "terms": arrays.to_list_array(
                            term_names.take(terms).cast(pa.string()), lengths
                        ),
                        "evidence": evidence,
                    }
                )

        explanation_schema = "terms array<string>, evidence array<struct<doc_id long, cosine double, toxic double>>"
        return _texts(docs).mapInArrow(
            score_batches,
            f"doc_id long, score double, predicted int, {explanation_schema}",
        )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 100_000,
    max_terms: int = 50_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are sampled, ``max_terms`` terms selected and ``max_postings`` postings indexed,
    which bounds all data collected to the driver or broadcast. Document frequencies are computed over all of ``docs``.

    Null labels and labels without a matching document are ignored. Duplicate texts and labels are merged into one
    example with their mean label. With no examples, every score is just below 0.5. Other columns are ignored.
    """
    texts = _texts(docs)
    sc = docs.sparkSession.sparkContext
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(toxic) AS toxic"
    ).filter("toxic IN (0, 1)")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    grouped_by_text = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
    examples = stored(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), avg("toxic").alias("toxic")
        ),
        "examples",
    )

    vocabulary = sc.broadcast(_select_predictive_terms(examples, max_terms))
    term_names = _with_repeat_terms(vocabulary.value)
    frequencies = dict(
        _compute_document_frequencies(texts.withColumn("toxic", lit(0.0)), vocabulary)
        .drop("toxic")
        .collect()
    )
    idf = 1 + np.log(
        texts.count()
        / np.array([frequencies.get(name, 1) for name in term_names.to_pylist()], float)
    )

    vectors = _build_example_vectors(examples, vocabulary, max_postings)
    # Sort so that examples with the same leading terms share blocks, which keeps the other blocks' upper bounds low.
    table = vectors.orderBy("terms", "counts", "doc_id").toArrow()
    (terms, lengths), (counts, _) = (
        arrays.flatten_lists(table[name].combine_chunks())
        for name in ("terms", "counts")
    )
    ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    rows = np.repeat(np.arange(len(table)), lengths)
    index = BlockMaxIndex.build(
        rows, terms, tf_idf(rows, terms, counts, idf), len(term_names)
    )
    base_rate = (toxic[lengths == 0].sum() + 0.49) / (
        np.count_nonzero(lengths == 0) + 1
    )
    model = ToxicityModel(
        vocabulary,
        sc.broadcast((idf, ids, toxic, *index)),
        neighbours,
        float(base_rate),
    )
    return model._calibrated(vectors)
