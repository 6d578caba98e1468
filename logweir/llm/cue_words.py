"""Extract toxic cue words and sentences from a bounded, labelled sample.

Candidates are words and their stems, scored by their frequency in toxic texts relative to clean
ones. Each toxic text then votes for its top few candidates. Capping votes per text means a text
with many near-duplicates contributes no more landmarks than any other, so common toxic patterns
do not crowd out rare ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from logweir.llm.arrays import (
    search_sorted_keys,
    hash_ranges,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    sum_by_key,
)
from logweir.llm.string_kernel import OPEN_END, Landmarks, Sentences
from logweir.llm.tasks import Columns, map_text_partitions
from logweir.llm.texts import CHUNK_ROWS, TextBatch, to_byte_buffers

STEM_LETTERS = range(3, 9)
MAX_WORD_LETTERS = 24

# Each text votes for at most this many words, which must score above this share of its top score.
VOTES_PER_TEXT = 6
MIN_SHARE_OF_BEST = 0.2

# Misspellings of words with at least this many votes are added to the toxic sentences.
MIN_VOTES_TO_MISSPELL = 4

# Maximum number of top-scoring candidates to broadcast for voting.
_MAX_CANDIDATES = 50_000

# Additive smoothing for a candidate's clean count, which down-weights rare candidates.
_CLEAN_PRIOR = 3.0

# Returns each word's score and the byte length of the prefix that produced it.
WordScorer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_cues(
    sample_df: DataFrame, max_toxic: int, max_clean: int
) -> tuple[Landmarks, np.ndarray, pa.Array]:
    """Return the landmarks, their initial weights, and the tokenized toxic sentences.

    The landmarks are up to ``max_toxic`` cues plus the ``max_clean`` most similar clean words.
    """
    toxic_df = sample_df.filter("label")
    clean_df = sample_df.filter("NOT label")
    sc = sample_df.sparkSession.sparkContext
    odds_bc = sc.broadcast(_best_candidates(toxic_df, clean_df))
    cues, sentences = _select_cues_by_vote(
        toxic_df, lambda words: _score_stems(words, *odds_bc.value), max_toxic
    )
    cue_weights = np.log1p(list(cues.values()), dtype=np.float32)
    landmarks_bc = sc.broadcast(Landmarks(list(cues)))

    def score_similarity(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return landmarks_bc.value.weigh(words, cue_weights), _stem_sizes(words)[:, 0]

    words = list(cues | _select_cues_by_vote(clean_df, score_similarity, max_clean)[0])
    frequent_cues = (
        cue for cue, votes in cues.items() if votes >= MIN_VOTES_TO_MISSPELL
    )
    sentences += [
        (variant,) for cue in frequent_cues for variant in _generate_misspellings(cue)
    ]
    weights = np.pad(cue_weights, (0, len(words) - len(cues)))
    return Landmarks(words), weights, pa.array(sentences, pa.list_(pa.binary()))


def _best_candidates(
    toxic_df: DataFrame, clean_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and odds of the stems with the highest toxic-to-clean odds."""
    counts_df = map_text_partitions(
        toxic_df, _count_stems, "stem long, toxic long"
    ).unionByName(
        map_text_partitions(clean_df, _count_stems, "stem long, clean long"),
        allowMissingColumns=True,
    )
    odds = (F.sum("toxic") / (F.sum("clean") + _CLEAN_PRIOR)).alias("odds")
    odds_df = counts_df.fillna(0).groupBy("stem").agg(odds)
    top_stems = (
        odds_df.orderBy(desc("odds"), "stem")
        .limit(_MAX_CANDIDATES)
        .toArrow()
        .sort_by("stem")
    )
    return top_stems["stem"].to_numpy(), top_stems["odds"].to_numpy()


def _select_cues_by_vote(
    texts_df: DataFrame, scorer: WordScorer, top_k: int
) -> tuple[dict[bytes, int], list[tuple]]:
    """Return the ``top_k`` words and stems by vote count, and all votes' distinct sentences."""

    def vote(portions: Iterator[TextBatch]) -> Iterator[Columns]:
        return (_collect_votes(Sentences.of(batch), scorer) for batch in portions)

    # Drop words far longer than any landmark: they contribute little to the sentence's kernel.
    sentence = F.filter("sentence", lambda word: length(word) <= 8 * MAX_WORD_LETTERS)
    votes = map_text_partitions(texts_df, vote, "word binary, sentence array<binary>")
    votes = votes.withColumn("sentence", sentence).toArrow()
    top_words = Counter(sorted(votes["word"].to_pylist())).most_common(top_k)
    return dict(top_words), sorted(set(map(tuple, votes["sentence"].to_pylist())))


def _build_vocabulary(sentences: Sentences) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct words, and the word ID and row ID of each occurrence."""
    encoded = sentences.words.dictionary_encode()
    row_ids = offsets_to_segment_ids(sentences.word_offsets[sentences.text_offsets])
    return encoded.dictionary, encoded.indices.to_numpy(), row_ids


def _stem_sizes(words: pa.Array) -> np.ndarray:
    """Return the byte lengths of each word and its stems, longest first."""
    letter_counts = np.array([MAX_WORD_LETTERS, *reversed(STEM_LETTERS)])
    return np.minimum(np.diff(to_byte_buffers(words)[1])[:, None], 2 * letter_counts)


def _stem_hashes(words: pa.Array) -> np.ndarray:
    (data, offsets), sizes = to_byte_buffers(words), _stem_sizes(words)
    starts = np.repeat(offsets[:-1], sizes.shape[1])
    return (
        hash_ranges(data, starts, starts + sizes.ravel())
        .view(np.int64)
        .reshape(sizes.shape)
    )


def _count_stems(portions: Iterator[TextBatch]) -> Iterator[Columns]:
    """Count the stems in a partition, log-scaling the term frequency within each text."""
    stems = [np.zeros(0, np.int64)]
    counts = [np.zeros(0, np.int64)]
    for batch in portions:
        words, word_ids, row_ids = _build_vocabulary(Sentences.of(batch))
        unique_hashes, stem_ids = np.unique(_stem_hashes(words), return_inverse=True)
        is_distinct_stem = np.diff(_stem_sizes(words), prepend=0) != 0
        stem_row_keys = (stem_ids[word_ids] * CHUNK_ROWS + row_ids[:, None])[
            is_distinct_stem[word_ids]
        ]
        stem_row_keys, term_freqs = np.unique(stem_row_keys, return_counts=True)
        stems.append(unique_hashes)
        counts.append(np.bincount(stem_row_keys // CHUNK_ROWS, np.frexp(term_freqs)[1]))
    yield sum_by_key(np.concatenate(stems), np.concatenate(counts))


def _score_stems(
    words: pa.Array, stems: np.ndarray, odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = _stem_hashes(words)
    scores, (found, positions) = np.zeros(hashes.shape), search_sorted_keys(
        stems, hashes.ravel()
    )
    scores.flat[found] = odds[positions]
    return (
        scores.max(axis=1),
        _stem_sizes(words)[np.arange(len(words)), scores.argmax(axis=1)],
    )


def _collect_votes(
    sentences: Sentences, scorer: WordScorer
) -> tuple[list[bytes], pa.Array]:
    """Return the scored prefixes of each text's top distinct words, with a sentence for each."""
    words, word_ids, row_ids = _build_vocabulary(sentences)
    scores, sizes = scorer(words)
    positions = np.unique(
        word_ids.astype(np.int64) * CHUNK_ROWS + row_ids, return_index=True
    )[1]
    positions = positions[
        np.lexsort((positions, -scores[word_ids[positions]], row_ids[positions]))
    ]
    row_offsets = run_offsets(row_ids[positions])
    vote_counts = np.minimum(np.diff(row_offsets), VOTES_PER_TEXT)
    top_scores = np.repeat(scores[word_ids[positions[row_offsets[:-1]]]], vote_counts)
    positions = positions[concat_ranges(row_offsets[:-1], vote_counts)]
    positions = positions[scores[word_ids[positions]] > MIN_SHARE_OF_BEST * top_scores]
    selected = (
        (words[word_id].as_py(), sizes[word_id]) for word_id in word_ids[positions]
    )
    votes = [word[:size] + OPEN_END * int(size < len(word)) for word, size in selected]
    return votes, sentences.chosen(
        np.searchsorted(sentences.word_offsets, positions, "right") - 1
    )


def _generate_misspellings(cue: bytes) -> list[bytes]:
    """Return variants of a whole word with a letter doubled, inserted or (if long) deleted."""
    if cue.endswith(OPEN_END):
        return []
    offsets = range(2, len(cue), 2)
    filler = "x".encode("utf-16-le")
    insertions = [
        cue[:i] + letter + cue[i:]
        for i in offsets
        for letter in (cue[i : i + 2], filler)
    ]
    return insertions + [
        cue[:i] + cue[i + 2 :] for i in offsets[:-1] if len(offsets) >= 5
    ]
