"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. An n-gram vector binds its letter vectors: each is
rotated by its position, and they are multiplied element-wise. A text's profile bundles (sums) all
its n-gram vectors, and a language's prototype bundles all its labelled texts. A text is assigned
to the prototype with the highest cosine similarity (Joshi, Halseth and Kanerva, "Language
Geometry Using Random Indexing", 2016).
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED
from evenmeans.llm.columns import with_struct_fields
from evenmeans.llm.texts import slice_by_bytes
from evenmeans.sources.small import collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Letters are 16-bit symbols, so an n-gram of up to four letters packs into one 64-bit integer.
_SYMBOL_BITS = 16
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
# Symbols for the document separator and the word separator.
_BREAK, _GAP = 1, ord(" ")
# Number of vector elements unpacked at a time, sized to fit in the CPU cache.
_BLOCK_ELEMENTS = 1 << 17
# Text length at which the score threshold is half that of a long text.
_HALF_SCORE_CHARACTERS = 200


@dataclass(frozen=True)
class ProfileConfig:
    """The settings that profiles must share to be comparable."""

    dims: int = 2048
    ngram: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.dims % 64 or self.dims < 256 or not 1 <= self.ngram <= 4:
            raise ValueError(
                "dims must be a multiple of 64 from 256 on, and ngram 1 to 4"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one integer prototype vector per language."""

    space: ProfileConfig
    languages: tuple[str, ...]
    prototypes: np.ndarray


class TextProfiler:
    """Computes text profiles within a task. Vectors are bit-packed, so binding is XOR."""

    def __init__(self, config: ProfileConfig):
        self._space = config
        shape = (_SYMBOL_MASK + 1, config.dims // 64)
        self._letters = np.random.PCG64(config.seed).random_raw(shape)
        self._symbols = np.zeros(sys.maxunicode + 1, np.uint16)

    def symbols(self, text: str) -> np.ndarray:
        """Encode lowercased letters and marks, with `_GAP` around words and a final `_BREAK`."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        symbols = self._symbols[code_points]
        if not symbols.all():
            for code_point in np.unique(code_points[symbols == 0]).tolist():
                self._symbols[code_point] = _code_point_to_symbol(code_point)
            symbols = self._symbols[code_points]
        is_letter = symbols != _GAP
        symbols = symbols[1:][is_letter[1:] | is_letter[:-1]]
        padding = [_GAP] * (self._space.ngram - 1)
        return np.concatenate(
            [padding, symbols, [_BREAK]], dtype=np.uint64, casting="unsafe"
        )

    def profile(self, symbols: np.ndarray) -> np.ndarray:
        """Sum the vectors of all n-grams that do not cross a document boundary."""
        ngram, dims = self._space.ngram, self._space.dims
        num_ngrams = len(symbols) - ngram + 1
        shifts = [pos * _SYMBOL_BITS for pos in range(ngram)]
        ngrams = sum(
            symbols[pos:][:num_ngrams] << shift for pos, shift in enumerate(shifts)
        )
        ngrams, counts = np.unique(ngrams, return_counts=True)
        letters = np.array(
            [ngrams >> shift & _SYMBOL_MASK for shift in shifts], np.intp
        )
        counts[(letters == _BREAK).any(axis=0)] = 0

        # Integer sums are exact in float32 up to 2^24.
        weights = counts.astype(np.float32 if num_ngrams < 1 << 24 else np.float64)
        block_rows = max(1, _BLOCK_ELEMENTS // dims)
        bit_counts = np.zeros(dims, weights.dtype)
        for start in range(0, len(ngrams), 64 * block_rows):
            vectors = self._bind(letters[:, start : start + 64 * block_rows]).view(
                np.uint8
            )
            for offset in range(0, len(vectors), block_rows):
                bits = np.unpackbits(vectors[offset : offset + block_rows]).astype(
                    weights.dtype
                )
                bit_counts += weights[start + offset :][:block_rows] @ bits.reshape(
                    -1, dims
                )
        return counts.sum() - 2 * bit_counts.astype(np.int64)

    def _bind(self, letters: np.ndarray) -> np.ndarray:
        vectors = self._letters.take(letters[0], axis=0)
        for next_letters in letters[1:]:
            vectors = np.roll(vectors, 1, axis=1)
            vectors ^= self._letters.take(next_letters, axis=0)
        return vectors


def _code_point_to_symbol(code_point: int) -> int:
    """Map a code point to a 16-bit symbol. Non-BMP letters share the 2,048 surrogate values."""
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return _GAP
    return code_point if code_point <= _SYMBOL_MASK else 0xD800 + code_point % 0x800


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _bundle_by_language(
    config: ProfileConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    profiler = TextProfiler(config)
    bundles = defaultdict(int)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            symbols_by_lang = defaultdict(list)
            for text, lang in zip(*batch[row_slice].to_pydict().values(), strict=True):
                if _has_letter(text):
                    symbols_by_lang[lang].append(profiler.symbols(text))
            for lang, sequences in symbols_by_lang.items():
                bundles[lang] += profiler.profile(np.concatenate(sequences))
            if len(bundles) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} languages")
    for lang, bundle in bundles.items():
        yield pa.record_batch({"lang": [lang], "bundle": [bundle]})


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    config: ProfileConfig | None = None,
) -> LanguageModel:
    """Fit one prototype per language from labelled texts in a single pass.

    Rows with a null language, or a text that is null or has no letters, are ignored. Duplicate
    rows are each counted. The sums are integers, so they do not depend on partitioning. More than
    `MAX_LANGUAGES` distinct labels raises an error.
    """
    config = config or ProfileConfig()
    labelled = docs.select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    ).dropna()
    totals = (
        labelled.mapInArrow(
            partial(_bundle_by_language, config), "lang string, bundle array<bigint>"
        )
        .select("lang", F.posexplode("bundle").alias("dim", "value"))
        .groupBy("lang", "dim")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.array_sort(F.collect_list(F.struct("dim", "value")))["value"].alias(
                "prototype"
            )
        )
    )
    rows = sorted(collect_small(totals, "languages", MAX_LANGUAGES))
    prototypes = np.array([row.prototype for row in rows], np.int64).reshape(
        -1, config.dims
    )
    return LanguageModel(config, tuple(row.lang for row in rows), prototypes)


def _make_predictor(model: LanguageModel):
    norms = np.linalg.norm(model.prototypes, axis=1, keepdims=True)
    unit_prototypes = model.prototypes / np.maximum(norms, 1)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict(profiler: TextProfiler, text: str | None) -> tuple[str, float]:
        if not model.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        profile = profiler.profile(profiler.symbols(text)).astype(np.float64)
        cosines = unit_prototypes @ profile / max(np.linalg.norm(profile), 1)
        best = int(cosines.argmax())
        return model.languages[best], min(max(float(cosines[best]), 0.0), 1.0)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiler = TextProfiler(model.space)
        for texts in batches:
            yield pa.array(
                [predict(profiler, text.as_py()) for text in texts], result_type
            )

    return predict_language


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` (full-text cosine similarity) in one pass without a shuffle.

    Negative scores are clipped to 0, and ties go to the language that sorts first. Texts that are
    null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    Duplicate rows are preserved.
    """
    return with_struct_fields(docs, _make_predictor(model)(text))


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3, text: str = "text"
) -> DataFrame:
    """Filter to rows whose text matches one of the model's languages, leaving them unchanged.

    Long texts must score above `min_score`. Short texts have too few n-grams to score as high, so
    their threshold is lower, but never below three standard deviations of the cosine similarity
    between unrelated profiles. Texts that are null or have no letters are always dropped.
    """
    scaled_min_score = (
        min_score * F.length(text) / (F.length(text) + _HALF_SCORE_CHARACTERS)
    )
    threshold = F.greatest(scaled_min_score, F.lit(3 / model.space.dims**0.5))
    return docs.where(_make_predictor(model)(text)["score"] > threshold)
