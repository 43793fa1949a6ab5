"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own probability for every piece (subword). The likelihood of a text is summed
over *all* of its segmentations with the forward algorithm, and the probabilities are learned from
the same lattices by expectation maximisation (EM). The vocabulary is never changed.

Pieces never span word boundaries, so a text's likelihood is the product of its word likelihoods,
which a task computes once per distinct word in a block.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakehaul import storage
from lakehaul.defaults import MIB
from lakehaul.llm.arrays import offsets_to_run_ids, concat_ranges
from lakehaul.llm.frames import (
    iter_block_slices,
    sample_by_label,
    map_batches,
    materialize,
    make_struct_array,
    make_text_udf,
    text_hash,
    with_struct_fields,
)
from lakehaul.llm.lattice import Lattice, PieceTrie
from lakehaul.llm.texts import Texts, WordSpans
from lakehaul.llm.tokenizing import get_tokenizer_path

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The models are shipped to every task and take four bytes per piece per language.
MAX_LANGUAGES = 500

_IS_WORD_BYTE = np.array([value >= 128 or chr(value).isalpha() for value in range(256)])
_MAX_WORD_BYTES = 128
_PRIOR_COUNT = 0.01
_BLOCK_BYTES = 6 * MIB
_MAX_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models: a log prior and a log probability for each piece."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log likelihood of each word in each language, marginalised over segmentations."""
        likelihoods = np.zeros((len(words), len(self.languages)))
        for block_slice in iter_block_slices(
            words, _MAX_LATTICE_CELLS // len(self.languages)
        ):
            lattice = Lattice(self.trie, Texts.of(words[block_slice]))
            weights = self.log_probabilities.take(lattice.pieces, axis=0)
            likelihoods[block_slice] = lattice.forward(weights)[lattice.last]
        return likelihoods

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words, word_ids, rows = _extract_words(texts)
        by_language = np.ascontiguousarray(self.word_likelihoods(words).T)
        log_joint = np.array(
            [
                np.bincount(rows, by_word[word_ids], len(texts))
                for by_word in by_language
            ],
            float,
        )
        log_joint += self.log_priors[:, None]
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return make_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(0)),
                UNDETERMINED,
            ),
            score=pc.if_else(
                has_letter, 1 / np.exp(log_joint - log_joint.max(0)).sum(0), 0.0
            ),
        )


def train_language_models(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    texts_per_language: int = 1_000,
    passes: int = 3,
) -> LanguageModels:
    """Train one model per ``lang`` on the ``text`` of its documents.

    Rows with a null ``lang`` are ignored, and duplicate texts are counted once.

    Args:
        vocabulary_path: A byte-level rank file. Defaults to the multilingual one in ``TOKENIZER_DIR``.
        texts_per_language: Maximum number of texts sampled per language. Texts are not truncated.
        passes: Number of EM iterations, starting from a uniform distribution.
    """
    trie = PieceTrie.read(vocabulary_path or get_tokenizer_path(VOCABULARY_FILE))
    labels = docs.select(text_hash(), col("lang").cast("string").alias("label"))
    with storage.temporary_folder(docs.sparkSession, "languages") as temp_dir:
        sample = materialize(
            sample_by_label(docs, labels, texts_per_language), "sample", temp_dir
        )
        sizes = dict(sorted(sample.groupBy("label").count().take(MAX_LANGUAGES + 1)))
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
        languages = list(sizes)
        priors = np.array([size / sum(sizes.values()) for size in sizes.values()])
        uniform = _counts_to_log_probs(np.zeros((trie.size, len(languages))))
        models = LanguageModels(trie, languages, np.log(priors), uniform)
        partial_counts = map_batches(
            sample,
            partial(_count_words, languages),
            "language int, word binary, n bigint",
        )
        words = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n")),
            "words",
            temp_dir,
        )
        for _ in range(passes):
            expected_counts = map_batches(
                words,
                partial(_compute_expected_counts, models),
                "cell bigint, n double",
            )
            totals = (
                expected_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            )
            counts = np.zeros(uniform.shape)
            counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
            models = replace(models, log_probabilities=_counts_to_log_probs(counts))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace ``lang_pred``, the predicted language of ``text``, and its probability ``score``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if no language was trained.
    Ties go to the language name that sorts first. Every row, including duplicates, is classified
    independently on its full text, without truncation. Other columns pass through unchanged,
    including nulls, and empty input produces empty output.
    """
    predict_udf = make_text_udf(
        models.predict, "struct<lang_pred string, score double>", _BLOCK_BYTES
    )
    return with_struct_fields(docs, predict_udf("text"))


def _extract_words(block: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, lowercased and space-prefixed, and each occurrence's word and row index."""
    texts = Texts.of(block).lower()
    spans = _split_long_runs(texts, texts.words(_IS_WORD_BYTE))
    encoded = texts.spell(spans).dictionary_encode()
    words = pc.binary_join_element_wise(
        " ", pc.utf8_lower(encoded.dictionary.cast(pa.string())), ""
    )
    return words, encoded.indices.to_numpy(), offsets_to_run_ids(spans.offsets)


def _split_long_runs(texts: Texts, spans: WordSpans) -> WordSpans:
    """Split long spans, as found in scripts without spaces, into words at UTF-8 character boundaries."""
    counts = -((spans.starts - spans.ends) // _MAX_WORD_BYTES)
    starts = np.repeat(spans.starts, counts) + _MAX_WORD_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    while (is_continuation_byte := texts.data[starts] >> 6 == 0b10).any():
        starts -= is_continuation_byte
    ends = np.repeat(spans.ends, counts)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], _BLOCK_BYTES):
            words, word_ids, rows = _extract_words(batch["text"][block_slice])
            language_ids = (
                pc.index_in(batch["label"][block_slice], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            packed_keys, counts = np.unique(
                language_ids[rows] << 32 | word_ids, return_counts=True
            )
            yield {
                "language": packed_keys >> 32,
                "word": words.take(packed_keys & 0xFFFFFFFF),
                "n": counts,
            }


def _compute_expected_counts(
    models: LanguageModels, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Compute the expected count of each piece per language with the forward-backward algorithm (E-step)."""
    counts = np.zeros(models.log_probabilities.size)
    for batch in batches:
        for block_slice in iter_block_slices(batch["word"], _MAX_LATTICE_CELLS):
            lattice = Lattice(models.trie, Texts.of(batch["word"][block_slice]))
            cells = (
                lattice.pieces * len(models.languages)
                + batch["language"][block_slice].to_numpy()[lattice.words]
            )
            weights = models.log_probabilities.ravel()[cells]
            log_alpha = lattice.forward(weights)
            log_beta = lattice.backward(weights)
            arc_log_probs = (
                log_alpha[lattice.sources] + weights + log_beta[lattice.targets]
            )
            posteriors = np.exp(arc_log_probs - log_alpha[lattice.last][lattice.words])
            np.add.at(
                counts,
                cells,
                posteriors * batch["n"][block_slice].to_numpy()[lattice.words],
            )
    nonzero_cells = np.flatnonzero(counts)
    yield {"cell": nonzero_cells, "n": counts[nonzero_cells]}


def _counts_to_log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PRIOR_COUNT
    return np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
