"""Local sequence alignment (Smith and Waterman, 1981) in linear space."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its start and end offsets in ``passage``."""
    score, query_end, passage_end = _find_best_alignment_end(query, passage)
    _, _, match_length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - match_length, passage_end


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and the query and passage end offsets where it first occurs."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row_scores = np.zeros(len(passage) + 1, np.int64)
    best_alignment = 0, 0, 0
    for query_end, token in enumerate(query, 1):
        diagonal_scores = row_scores[:-1] + np.where(passage == token, MATCH, MISMATCH)
        row_scores[1:] = np.maximum(
            np.maximum(diagonal_scores, row_scores[1:] + GAP), 0
        )
        # With a linear gap penalty, all horizontal gaps reduce to a single cumulative maximum.
        row_scores = np.maximum.accumulate(row_scores - gap_penalties) + gap_penalties
        passage_end = int(row_scores.argmax())
        if row_scores[passage_end] > best_alignment[0]:
            best_alignment = int(row_scores[passage_end]), query_end, passage_end
    return best_alignment
