"""Credential detection and redaction using regex patterns and a randomness score.

Patterns match well-known formats. All other long strings are scored with two character-level Markov
models, one of random secrets and one of ordinary words and identifiers. A string is classified as a
secret if the log-likelihood ratio reaches a threshold.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lakehaul.llm.arrays import lengths_to_offsets, concat_ranges, run_sums
from lakehaul.llm.frames import (
    iter_block_slices,
    sample_by_label,
    map_batches,
    make_text_udf,
    text_hash,
)
from lakehaul.llm.texts import Texts

RANDOM_KIND = "random"
MIN_RANDOM_LENGTH = 16
MIN_LOG_RATIO = 12.0
PLACEHOLDER = "<SECRET>"


class SecretPattern(NamedTuple):
    """A known secret format. The secret is capture ``group``, which needs at least ``min_length`` characters."""

    kind: str
    expression: str
    group: int
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        1,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
SECRET_KINDS = (*[pattern.kind for pattern in SECRET_PATTERNS], RANDOM_KIND)

# Each finding is (start, index into SECRET_KINDS, end), which is also the sort order.
Findings = list[tuple[int, int, int]]

# The models' character vocabulary. Symbol 0 marks a string boundary.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(value)) + 1 for value in range(256)])
_ALPHABET_REGEX = r"[\w+/-]"

# Common key alphabets: hex, base32, base36, base62 and both base64 variants.
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
# Naming conventions for identifiers and paths, as (separator, case function) pairs.
_IDENTIFIER_STYLES = (
    ("", str.title),
    ("", str.lower),
    ("_", str.upper),
    ("_", str.lower),
    ("-", str.title),
    ("-", str.lower),
    ("/", str.lower),
)
# Words common in identifiers and paths, which a prose corpus may lack.
_CODE_WORDS = """
    abstract access account adapter address after allocate application argument array async backup base
    before block body buffer build byte cache callback change check child class client close column
    command common compare component config connection content context convert copy count create current
    data debug default delete description device directory display document download element enable
    encode engine error event exception execute export factory field file filter find first format
    function get global group handler hash header helper http image implement import index information
    input instance interface item java job join json key keyboard label layout length library limit list
    load local manager mapping max memory message method model module name network next node null number
    object offset open option output package parameter parse path platform process project property
    provider proxy public query queue range read record register request resource response result schema
    search server service session setting size socket source start state stream string support switch
    system table target template test thread timeout type update user util value version view window
    worker write zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of secret to ordinary strings, for each symbol given the previous two."""

    log_ratios: np.ndarray

    def score(self, strings: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each string. Positive values favour a secret."""
        encoded = Texts.of(pa.array(strings, pa.string()))
        return run_sums(self.log_ratios[_trigram_indices(encoded)], encoded.offsets)


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both second-order Markov models on all ``sample`` strings and their ``is_secret`` labels.

    Rows with a null in either column are ignored. Unless both labels are present, every string scores 0.
    """
    labelled = samples.select("sample", "is_secret").dropna()
    partial_counts = map_batches(labelled, _count_trigrams, "cell int, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    if not all(class_counts.any() for class_counts in counts):
        counts[:] = 0
    ordinary_probs, secret_probs = map(_transition_probabilities, counts)
    return SecretModel(np.log(secret_probs / ordinary_probs).astype(np.float32).ravel())


def build_training_samples(
    docs: DataFrame, texts: int = 1_000, num_synthetic: int = 40_000
) -> DataFrame:
    """Build labelled samples for :func:`train_secret_model` from an unlabelled corpus.

    Args:
        texts: Maximum number of texts to sample. Pattern matches in them are labelled as secrets;
            their words and numbers, and identifiers built from those words, are labelled as ordinary.
        num_synthetic: Number of synthetic samples to add of each type: random keys, identifiers built
            from common code words, and fillers such as ``xxxxxxxx``.
    """
    sampled_docs = sample_by_label(
        docs, docs.select(text_hash(), lit(0).alias("label")), texts
    )
    schema = "sample string, is_secret boolean"
    seeds = docs.sparkSession.range(
        0, num_synthetic, numPartitions=1 + num_synthetic // 10_000
    )
    samples = map_batches(sampled_docs, _extract_corpus_samples, schema).union(
        map_batches(seeds, _generate_synthetic_samples, schema)
    )
    return samples.distinct()


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace the ``secrets`` column, which holds each finding's ``kind``, ``start`` and ``end``.

    Positions are code point offsets into ``text``, and ends are exclusive. Matches of one pattern are
    leftmost and non-overlapping, but matches of different patterns may overlap. A string not covered
    by any pattern has kind ``random`` if it scores at least ``min_log_ratio``. Findings are sorted by
    start, then in :data:`SECRET_KINDS` order. Null or empty text has no findings, and long texts are
    not truncated. Rows are scanned independently, including duplicates. Other columns pass through,
    including nulls, and empty input gives empty output.

    By default a finding spans only the secret value, which is what :func:`redacted` replaces. With
    ``whole_matches`` it spans the full regex match, so an assignment starts at its keyword.
    """

    def scan_to_structs(texts: pa.Array) -> pa.Array:
        findings = _scan_texts(model, min_log_ratio, texts, whole_matches)
        finding_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        rows = [
            [(SECRET_KINDS[kind_index], start, end) for start, kind_index, end in spans]
            for spans in findings
        ]
        return pa.array(rows, pa.list_(finding_type))

    scan_udf = make_text_udf(
        scan_to_structs, "array<struct<kind string, start int, end int>>"
    )
    return docs.withColumn("secrets", scan_udf("text"))


def redacted(
    text: Column | str, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Replace secrets with :data:`PLACEHOLDER`, merging overlapping or adjacent findings. Nulls stay null."""
    redact_udf = make_text_udf(partial(_redact_texts, model, min_log_ratio), "string")
    return coalesce(redact_udf(text), text)


def _scan_texts(
    model: SecretModel,
    min_log_ratio: float,
    texts: pa.Array,
    whole_matches: bool = False,
) -> list[Findings]:
    findings = _match_patterns(texts, whole_matches)
    # Mask the pattern matches with spaces to preserve character offsets.
    masked = pa.array(
        [_replace(text, spans) for text, spans in zip(texts.to_pylist(), findings)],
        pa.string(),
    )
    candidates = list(
        _iter_regex_matches(
            masked, f"{_ALPHABET_REGEX}{{{MIN_RANDOM_LENGTH},}}={{0,2}}"
        )
    )
    scores = model.score([match[0].rstrip("=") for _, match in candidates])
    for index in np.flatnonzero(scores >= min_log_ratio):
        row, match = candidates[index]
        findings[row].append(
            (match.start(), SECRET_KINDS.index(RANDOM_KIND), match.end())
        )
    return [sorted(spans) for spans in findings]


def _match_patterns(texts: pa.Array, whole_matches: bool = False) -> list[Findings]:
    findings: list[Findings] = [[] for _ in range(len(texts))]
    for kind_index, pattern in enumerate(SECRET_PATTERNS):
        for row, match in _iter_regex_matches(texts, pattern.expression):
            if len(match[pattern.group]) >= pattern.min_length:
                start, end = match.span(0 if whole_matches else pattern.group)
                findings[row].append((start, kind_index, end))
    return findings


def _iter_regex_matches(texts: pa.Array, regex: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, prefiltering rows with Arrow's faster regex engine."""
    compiled = re.compile(regex, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, regex)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _redact_texts(
    model: SecretModel, min_log_ratio: float, texts: pa.Array
) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid serialising them back to the JVM."""
    redacted_texts = [
        _replace(text.as_py(), spans, PLACEHOLDER) if spans else None
        for text, spans in zip(texts, _scan_texts(model, min_log_ratio, texts))
    ]
    return pa.array(redacted_texts, pa.string())


def _replace(text: str, spans: Findings, placeholder: str | None = None) -> str:
    merged_spans: list[list[int]] = []
    for start, _, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    parts, cursor = [], 0
    for start, end in merged_spans:
        parts += [text[cursor:start], placeholder or " " * (end - start)]
        cursor = end
    return "".join([*parts, text[cursor:]])


def _trigram_indices(strings: Texts) -> np.ndarray:
    """Return the flat trigram table index for every symbol of every string."""
    positions = concat_ranges(
        lengths_to_offsets(strings.lengths + 2)[:-1] + 2, strings.lengths
    )
    symbols = np.zeros(len(strings.data) + 2 * len(strings), np.int64)
    symbols[positions] = _BYTE_TO_SYMBOL[strings.data]
    return (
        symbols[positions - 2] * _NUM_SYMBOLS + symbols[positions - 1]
    ) * _NUM_SYMBOLS + symbols[positions]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts = np.zeros(2 * _NUM_SYMBOLS**3, np.int64)
    for batch in batches:
        for block in iter_block_slices(batch["sample"]):
            strings = Texts.of(batch["sample"][block])
            is_secret = np.repeat(
                np.asarray(batch["is_secret"][block]), strings.lengths
            )
            np.add.at(
                counts, _trigram_indices(strings) + is_secret * _NUM_SYMBOLS**3, 1
            )
    nonzero_indices = np.flatnonzero(counts)
    yield {"cell": nonzero_indices, "n": counts[nonzero_indices]}


def _transition_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Interpolate each n-gram order with the next lower one, which retains weight even for frequent contexts."""
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        smoothed = (counts + _NUM_SYMBOLS * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + _NUM_SYMBOLS
        )
        probabilities = 0.75 * smoothed + 0.25 * probabilities
    return probabilities


def _extract_corpus_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        samples: list[tuple[str, bool]] = []
        for text, spans in zip(
            batch["text"].to_pylist(), _match_patterns(batch["text"])
        ):
            tokens = sorted(
                set(re.findall(f"{_ALPHABET_REGEX}+", _replace(text, spans), re.ASCII))
            )
            # Skip tokens that mix cases or letters and digits, as they may be secrets that no pattern matches.
            plain_words = [
                word
                for word in tokens
                if re.fullmatch(r"[A-Z]?[a-z]+|[A-Z]+|[\d/-]+", word)
            ]
            rng = random.Random(text)
            identifiers = [
                _generate_identifier(rng, plain_words)
                for _ in range(len(plain_words) // 16)
            ]
            samples += [(text[start:end], True) for start, _, end in spans]
            samples += [(word, False) for word in plain_words + identifiers]
        yield {
            "sample": [text for text, _ in samples],
            "is_secret": [label for _, label in samples],
        }


def _generate_synthetic_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        samples = []
        for rng in map(random.Random, batch["id"].to_pylist()):
            key = "".join(
                rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 64))
            )
            filler = rng.choice(ALPHABET) * rng.randint(4, 64)
            samples += [key, _generate_identifier(rng, _CODE_WORDS), filler]
        yield {"sample": samples, "is_secret": [True, False, False] * batch.num_rows}


def _generate_identifier(rng: random.Random, words: Sequence[str]) -> str:
    """Join two to four random words, and sometimes a number, using a random naming convention."""
    parts = rng.choices(words, k=rng.randint(2, 4))
    if rng.random() < 0.2:
        parts.append(str(rng.randrange(10 ** rng.randint(1, 16))))
    separator, convert_case = rng.choice(_IDENTIFIER_STYLES)
    return separator.join(map(convert_case, parts))
