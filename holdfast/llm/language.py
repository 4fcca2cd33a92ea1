"""Language identification using unigram models marginalised over all segmentations.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary. A
text's likelihood is the sum over all of its segmentations, computed with the forward algorithm
(:mod:`holdfast.llm.lattice`). Pieces never cross word boundaries, so the likelihood factorises:
training only needs the corpus word counts, and inference scores each distinct word once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.actions import collect_bounded
from holdfast.functions.sql import array_literal, aliased_columns
from holdfast.llm.documents import TEXT_EXPR
from holdfast.llm.lattice import Lattice, PieceTrie, load_vocabulary
from holdfast.llm.ragged import Ragged, concat_ranges, weighted_slices
from holdfast.llm.tasks import (
    Columns,
    WordCache,
    map_batches,
    map_text_blocks,
    iter_text_blocks,
)
from holdfast.llm.tokens import find_word_boundaries
from holdfast.storage.scratch import materialize

# Together with the vocabulary size, this limits the size of the model, which is collected to the
# driver and sent to every task.
MAX_LANGUAGES = 256
# Longer runs without spaces are split into multiple words to limit the lattice depth.
MAX_WORD_BYTES = 128

_BLOCK_BYTES = 2**22
# Size budget per lattice: total word bytes times the number of languages.
_LATTICE_CELLS = 2**17


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The log-probability of each piece (rows) in each language (columns)."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...] = field(repr=False)
    log_probabilities: np.ndarray = field(repr=False)


def fit_language_model(
    docs: DataFrame, vocabulary: str, iterations: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns using expectation maximisation.

    ``vocabulary`` is the path to a byte-level rank file. ``smoothing`` is the probability mass
    distributed uniformly over all pieces. Rows with a null label or null or empty text are
    ignored; all other rows are used, including duplicates.
    """
    pieces = load_vocabulary(vocabulary)
    labelled_df = docs.filter("lang IS NOT NULL AND text != ''").select("lang", "text")
    partial_counts_df = map_text_blocks(
        labelled_df,
        _count_words,
        "lang STRING, word BINARY, weight BIGINT",
        _BLOCK_BYTES,
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("lang", "word").agg(
            *aliased_columns(weight="sum(weight)")
        ),
        "words",
    )
    language_rows = collect_bounded(
        word_counts_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = tuple(sorted(row.lang for row in language_rows))

    shape = (len(pieces), len(languages))
    model = LanguageModel(
        languages, pieces, np.full(shape, -np.log(len(pieces)), np.float32)
    )
    for _ in range(iterations if languages else 0):
        expected_counts_df = map_batches(
            word_counts_df,
            partial(_compute_expected_counts, model),
            "piece INT, language INT, weight DOUBLE",
        )
        totals = (
            expected_counts_df.groupBy("piece", "language")
            .agg(*aliased_columns(weight="sum(weight)"))
            .toArrow()
        )
        counts = np.zeros(shape)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "weight"
        ]
        probabilities = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
            pieces
        )
        model = LanguageModel(
            languages, pieces, np.log(probabilities).astype(np.float32)
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, predicted from its full text only.

    ``score`` is the posterior probability of the predicted language under a uniform prior. Ties
    resolve to the first language in sorted order. Null texts and texts without letters get ``und``
    and 0, as do all texts if the model has no languages. Null and duplicate ids are passed through.
    """
    if not model.languages:
        return docs.selectExpr("doc_id", "'und' AS lang_pred", "0D AS score")
    scored_df = map_batches(
        docs.selectExpr("doc_id", TEXT_EXPR).selectExpr(
            "*", r"text RLIKE r'\p{L}' AS has_letter"
        ),
        partial(_score_texts, model),
        "doc_id BIGINT, has_letter BOOLEAN, winner INT, score DOUBLE",
    )
    return scored_df.selectExpr(
        "doc_id",
        f"IF(has_letter, {array_literal(model.languages, 'STRING')}[winner], 'und') AS lang_pred",
        "IF(has_letter, score, 0D) AS score",
    )


@lru_cache(maxsize=1)
def _get_trie(pieces: tuple[bytes, ...]) -> PieceTrie:
    return PieceTrie(pieces)


def _words(texts: Ragged) -> Ragged:
    boundaries = find_word_boundaries(texts)
    chunk_counts = -(-np.diff(boundaries) // MAX_WORD_BYTES)
    starts = (
        np.repeat(boundaries[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * MAX_WORD_BYTES
    )
    return Ragged(texts.values, np.append(starts, len(texts.values)))


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    labels = batch["lang"].dictionary_encode()
    for code, language in enumerate(labels.dictionary.to_pylist()):
        yield language, batch.filter(labels.indices.to_numpy() == code)


def _iter_lattices(
    model: LanguageModel, words: pa.Array, num_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    trie = _get_trie(model.pieces)
    for rows in weighted_slices(
        Ragged.of_bytes(words).lengths, _LATTICE_CELLS // num_languages
    ):
        yield rows, Lattice(trie, Ragged.of_bytes(words[rows]))


def _count_words(block: pa.RecordBatch, _: Ragged) -> Columns:
    labels, counts = [], []
    for language, rows in _group_by_language(block):
        counts.append(_words(Ragged.of_bytes(rows["text"])).to_binary().value_counts())
        labels.append(pa.repeat(language, len(counts[-1])))
    return [pa.concat_arrays(labels), *pa.concat_arrays(counts).flatten()]


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(model.log_probabilities.shape)
    for language, words in (
        group for batch in batches for group in _group_by_language(batch)
    ):
        language_index = model.languages.index(language)
        weights = words["weight"].to_numpy()
        log_probabilities = model.log_probabilities[:, language_index].astype(float)
        for rows, lattice in _iter_lattices(model, words["word"], 1):
            counts[:, language_index] += lattice.expected_counts(
                log_probabilities, weights[rows]
            )
    nonzero_indices = np.nonzero(counts)
    yield [*nonzero_indices, counts[nonzero_indices]]


def _score_texts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    num_languages = len(model.languages)

    def score_words(words: pa.Array) -> pa.Array:
        scores = np.empty((len(words), num_languages), np.float32)
        for rows, lattice in _iter_lattices(model, words, num_languages):
            scores[rows] = lattice.log_likelihoods(model.log_probabilities)
        return Ragged(
            scores.ravel(), np.arange(len(words) + 1) * num_languages
        ).to_binary()

    cache = WordCache(score_words)
    for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
        words = _words(texts)
        packed_scores, word_indices = cache.look_up(words.to_binary())
        scores = (
            Ragged.of_bytes(packed_scores)
            .values.view(np.float32)
            .reshape(-1, num_languages)
        )
        rows = texts.row_of(words.offsets[:-1])
        log_likelihoods = np.stack(
            [
                np.bincount(rows, language_scores[word_indices], len(block))
                for language_scores in scores.T
            ]
        )
        posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
            axis=0
        )
        yield [
            block["doc_id"],
            block["has_letter"],
            log_likelihoods.argmax(axis=0),
            posterior,
        ]
