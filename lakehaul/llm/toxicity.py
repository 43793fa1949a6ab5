"""Toxicity scores from a linear classifier over character n-grams with naive Bayes scaling.

This is the model of Wang and Manning, "Baselines and Bigrams" (2012). A feature is the strength of
an n-gram in a text times its log-count ratio between toxic and clean texts, and logistic regression
weighs the features. Because n-grams lie within words, unseen inflections of an insult still count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log
from pyspark.sql.types import StructType

from lakehaul import storage
from lakehaul.llm.arrays import (
    chain,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    mix_hash64,
)
from lakehaul.llm.frames import (
    iter_block_slices,
    sample_by_label,
    make_list_array,
    map_batches,
    materialize,
    make_text_udf,
    text_hash,
)
from lakehaul.llm.texts import Texts
from lakehaul.operators.joins import join_lookup_table

THRESHOLD = 0.5
LONGEST_NGRAM = 6

_HASH_BITS = 23
_SPACE = ord(" ")
# ASCII white space and the punctuation that clings to words read as a space. Symbols such as * and $
# stay, since they are used to disguise letters.
_IS_SEPARATOR = np.isin(np.arange(129), list(b' \t\n\v\f\r.,;:!?"()[]'))
# An n-gram has its full strength of 1 if it occurs once in about this many, which is a paragraph.
_PARAGRAPH_NGRAMS = 2_000
# About the characters of such a paragraph. Windows of this size overlap by half.
_WINDOW_CHARACTERS = 800
# An n-gram that says nothing about the label reaches this chi-squared statistic one time in 2,000.
_SIGNIFICANT = 12.0
_ROWS_PER_FIT_TASK = 4_000
_FILES_PER_FIT_TASK = 16
# N-grams take about 100 bytes a character, so a very long text is gone through in stretches.
_STRETCH_CHARACTERS = 1 << 19


class FeatureOccurrences(NamedTuple):
    """The piece of text and the feature of each occurrence, and how many n-grams each piece has in all."""

    pieces: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class NgramFeatures:
    """The hashes of the n-grams that tell the classes apart, and their log-count ratios."""

    hashes: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        numbers = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(self.hashes)))
        numbers[self.hashes] = np.arange(1, len(self.hashes) + 1)
        return numbers

    def values_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's number, the feature's number and the scaled value of every feature that occurs."""
        return self.values_by(self.find(*_to_code_points(texts)), np.arange(len(texts)))

    def find(self, characters: np.ndarray, offsets: np.ndarray) -> FeatureOccurrences:
        """The features in the pieces between ``offsets``. An n-gram belongs to the piece where it begins."""
        sizes = np.zeros(len(offsets) - 1, np.int64)
        found_pieces = []
        found_numbers = []
        for pieces, hashes in _iter_ngram_hashes(characters, offsets):
            sizes += np.bincount(pieces, minlength=len(sizes))
            numbers = self._numbers.take(hashes)
            known = np.flatnonzero(numbers)
            found_pieces.append(pieces[known])
            found_numbers.append(numbers[known] - 1)
        return FeatureOccurrences(chain(found_pieces), chain(found_numbers), sizes)

    def values_by(
        self, found: FeatureOccurrences, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`values_in` for the passages that result if each piece joins its one of ``groups``."""
        rows, numbers, counts = _count_pairs(groups[found.pieces], found.numbers)
        paragraphs = 1 + np.bincount(groups, found.sizes) / _PARAGRAPH_NGRAMS
        return (
            rows,
            numbers,
            np.minimum(counts / paragraphs[rows], 1) * self.ratios[numbers],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on scaled n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """How likely each text is toxic: the highest score of the whole and of all its windows."""
        characters, offsets = _to_code_points(texts)
        rows, halves = _split_half_windows(offsets)
        found = self.features.find(characters, halves)
        evidence = self._evidence(found, rows)
        for shift in (0, 1):
            windows = (np.arange(len(rows)) + shift) // 2
            firsts = np.arange(shift, len(rows) - 1, 2)
            firsts = firsts[rows[firsts] == rows[firsts + 1]]
            np.maximum.at(
                evidence, rows[firsts], self._evidence(found, windows)[windows[firsts]]
            )
        return pa.array(0.5 + 0.5 * np.tanh((self.intercept + evidence) / 2))

    def score(self, text: Column | str) -> Column:
        """:meth:`probabilities` for a column."""
        return make_text_udf(self.probabilities, "double")(text)

    def _evidence(self, found: FeatureOccurrences, groups: np.ndarray) -> np.ndarray:
        rows, numbers, values = self.features.values_by(found, groups)
        return np.bincount(
            rows, self.weights[numbers] * values, groups.max(initial=-1) + 1
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    texts_per_class: int = 10_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Learn from the documents for which ``labels`` has ``toxic`` 0 or 1 under their ``doc_id``.

    Null ids and labels teach nothing, copies of a text count once, and an id with both labels is
    toxic. Every n-gram that tells the classes apart is a feature, so those of a large group of near
    copies cannot crowd out others. If there is none, every text scores the smoothed share of toxic
    examples, which is a third if there is no example at all.

    Args:
        texts_per_class: The model is fitted on at most this many texts of each class.
        penalty: The strength of the L2 penalty, against the loss summed over the examples.
    """
    verdicts = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) AS label"))
    )
    labelled = join_lookup_table(
        docs.select("doc_id", text_hash()), verdicts, ["doc_id"]
    )
    with storage.temporary_folder(docs.sparkSession, "toxicity") as folder:
        sample = materialize(
            sample_by_label(docs, labelled, texts_per_class), "sample", folder
        )
        toxic, clean = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        features = _select_features(sample, toxic, clean)
        if len(features.hashes) == 0:
            return ToxicityModel(
                features, np.zeros(0), float(np.log((toxic + 1) / (clean + 2)))
            )
        tasks = 1 + (toxic + clean) // _ROWS_PER_FIT_TASK
        examples = _build_sparse_examples(sample, features, f"{folder}/examples", tasks)
        regression = LogisticRegression(
            regParam=penalty / (toxic + clean),
            standardization=False,
            tol=1e-4,
            maxIter=10_000,
        )
        fitted = regression.fit(examples)
    return ToxicityModel(features, fitted.coefficients.toArray(), fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` or a passage of it is toxic, in place of any such column.

    Every row is scored by itself, repeated rows and null ids included, and other columns pass
    through. A null or empty text has no features and gets the model's base rate. A very long one
    counts to its end: as a whole and in overlapping windows of a paragraph, of which the highest score
    wins, so clean text around a toxic passage does not hide it. An empty table stays empty.
    """
    return docs.withColumn("score", model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep, unchanged, the rows that score below ``threshold``. A score equal to it is toxic."""
    return docs.filter(model.score("text") < threshold)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case code points of all texts, each with a space around it, and where each text begins."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    characters = np.frombuffer(
        Texts.of(padded).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return characters, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def _split_half_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into equal pieces of at most half a window: their texts' numbers and their offsets."""
    lengths = np.diff(offsets)
    counts = -(-lengths // (_WINDOW_CHARACTERS // 2))
    rows = offsets_to_run_ids(lengths_to_offsets(counts))
    places = concat_ranges(np.zeros_like(counts), counts)
    return rows, np.append(
        offsets[rows] + places * lengths[rows] // counts[rows], offsets[-1]
    )


def _iter_ngram_hashes(
    characters: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The piece's number and the hash of all n-grams, from 3 up, of each word with a space around it."""
    for first in range(0, len(characters), _STRETCH_CHARACTERS):
        stretch = characters[first : first + _STRETCH_CHARACTERS + LONGEST_NGRAM]
        yield _hash_segment_ngrams(
            stretch, offsets_to_run_ids(np.clip(offsets - first, 0, len(stretch)))
        )


def _hash_segment_ngrams(
    characters: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that begin in a stretch, which comes with the characters that they reach into."""
    in_word = ~_IS_SEPARATOR.take(characters, mode="clip")
    characters = np.where(in_word, characters, _SPACE).astype(np.uint64)

    found_rows, found_hashes = [], []
    starts = np.flatnonzero(in_word[1 : _STRETCH_CHARACTERS + 1])
    hashes = mix_hash64(mix_hash64(characters[starts]) + characters[starts + 1])
    for size in range(3, LONGEST_NGRAM + 1):
        last = starts + (size - 1)
        hashes = mix_hash64(hashes + characters[last])
        found_rows.append(rows[starts])
        found_hashes.append((hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64))
        growing = np.flatnonzero(in_word[last])
        starts, hashes = starts[growing], hashes[growing]
    return np.concatenate(found_rows), np.concatenate(found_hashes)


def _count_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << _HASH_BITS | values, return_counts=True)
    return *np.divmod(pairs, 1 << _HASH_BITS), counts


def _select_features(sample: DataFrame, toxic: int, clean: int) -> NgramFeatures:
    if not (toxic and clean):
        return NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
    counts = map_batches(
        sample, _count_ngrams, "hash int, in_toxic bigint, in_clean bigint"
    )
    totals = counts.groupBy("hash").agg(
        *[F.sum(name).alias(name) for name in ("in_toxic", "in_clean")]
    )
    toxic_rate = col("in_toxic") / toxic
    clean_rate = col("in_clean") / clean
    rate = (col("in_toxic") + col("in_clean") + 1) / (toxic + clean + 2)
    chi_squared = (toxic_rate - clean_rate) ** 2 / (
        rate * (1 - rate) * (1 / toxic + 1 / clean)
    )
    ratio = log((col("in_toxic") + 1) / (toxic + 2)) - log(
        (col("in_clean") + 1) / (clean + 2)
    )
    significant = (
        totals.filter(chi_squared >= _SIGNIFICANT)
        .select("hash", ratio)
        .toArrow()
        .sort_by("hash")
    )
    return NgramFeatures(*[values.to_numpy() for values in significant.columns])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """In how many of a task's toxic and clean texts each n-gram occurs."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.uint32)
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            ngrams = _iter_ngram_hashes(*_to_code_points(batch["text"][block]))
            rows, hashes, _ = zip(*[_count_pairs(*found) for found in ngrams])
            rows, hashes, _ = _count_pairs(chain(rows), chain(hashes))
            labels, hashes, texts = _count_pairs(
                batch["label"][block].to_numpy()[rows], hashes
            )
            counts[labels, hashes] += texts.astype(np.uint32)
    seen = np.flatnonzero(counts.any(axis=0))
    yield {"hash": seen, "in_toxic": counts[1, seen], "in_clean": counts[0, seen]}


def _build_sparse_examples(
    sample: DataFrame, features: NgramFeatures, path: str, tasks: int
) -> DataFrame:
    """Each text's ``label`` and its ``features`` as a sparse vector, kept in a new table at ``path``.

    The ``tasks`` share out the table's files. A shuffle instead would run four times, since the fit
    plans its input anew for each use, and the vectors are several times the size of their texts.
    """
    columns = "label int, indices array<int>, values array<double>"
    vector = f"struct(0Y AS type, {len(features.hashes)} AS size, indices, values) AS features"
    rows = map_batches(
        sample, partial(_generate_feature_rows, features), columns
    ).selectExpr("label", vector)
    writer = rows.write
    if tasks > 1:
        # Small files make for even shares.
        writer = writer.option(
            "maxRecordsPerFile", _ROWS_PER_FIT_TASK // _FILES_PER_FIT_TASK
        )
    # No SQL function makes a sparse vector, but Parquet stores one as just this struct.
    writer.parquet(path, compression="zstd")
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return sample.sparkSession.read.schema(schema).parquet(path).coalesce(tasks)


def _generate_feature_rows(
    features: NgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            labels = batch["label"][block]
            rows, numbers, values = features.values_in(batch["text"][block])
            indices, values = (
                make_list_array(entries, rows, len(labels))
                for entries in (numbers, values)
            )
            yield {"label": labels, "indices": indices, "values": values}
