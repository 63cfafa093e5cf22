"""Best-path and n-best search over the lattice of subword segmentations."""

from heapq import heappop, heappush
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    get_bytes_and_offsets,
    build_list_column,
    lengths_to_offsets,
)
from starloom.llm.piece_model import NO_PIECE_ID, PieceModel

UNREACHABLE_SCORE = -(1 << 60)

# Longer words are too rare to benefit from vectorisation.
_MAX_VECTORISED_WORD_BYTES = 48


class Path(NamedTuple):
    """A segmentation, with its score and the piece ids of each word."""

    score: int
    ids: list[list[int]]


class BestPaths(NamedTuple):
    """The piece ids and score of each word's best path, and the score of its second-best path."""

    ids: pa.ListArray
    best: np.ndarray
    second: np.ndarray


def find_n_best_paths(model: PieceModel, words: list[bytes], n: int) -> list[Path]:
    """Return up to `n` best segmentations of a word sequence, in descending score order.

    A forward Viterbi pass computes the best score from the start to every position. An A* search
    then extends paths backwards from the end, using that score as its heuristic. The heuristic is
    exact, so paths complete in score order and no others are expanded (Soong and Huang, 1991).
    """
    text = b"".join(words)
    byte_to_word = [index for index, word in enumerate(words) for _ in word]
    word_offsets = list(accumulate(map(len, words), initial=0))

    def get_incoming_edges(end: int) -> list[tuple[int, int]]:
        word_idx = byte_to_word[end - 1]
        return _find_pieces_ending_at(
            model, text, word_offsets[word_idx], end, len(words[word_idx]) == 1
        )

    forward_scores = [0]
    for end in range(1, len(text) + 1):
        candidate_scores = [
            forward_scores[start] + model.scores[piece_id]
            for start, piece_id in get_incoming_edges(end)
        ]
        forward_scores.append(max(candidate_scores, default=UNREACHABLE_SCORE))

    counter = count()
    # Break score ties in favour of the path closest to the start, to avoid search fan-out.
    heap = [(-forward_scores[-1], len(text), next(counter), 0, None)]
    paths = []
    while heap and len(paths) < n:
        _, end, _, score, tail = heappop(heap)
        if end == 0:
            paths.append(Path(score, _collect_ids_by_word(tail, len(words))))
            continue
        for start, piece_id in get_incoming_edges(end):
            new_score = score + model.scores[piece_id]
            step = (byte_to_word[start], piece_id, tail)
            heappush(
                heap,
                (
                    -forward_scores[start] - new_score,
                    start,
                    next(counter),
                    new_score,
                    step,
                ),
            )
    return paths


def find_best_paths(model: PieceModel, words: pa.Array) -> BestPaths:
    """Find each word's best path and second-best score with a vectorised Viterbi pass."""
    content, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    # Lattice nodes are byte boundaries, so a word of n bytes has n + 1 nodes.
    word_starts = offsets[:-1] + np.arange(len(lengths))
    content = np.insert(content, offsets[1:], 0)
    best_scores, second_scores = np.full((2, len(content)), UNREACHABLE_SCORE)
    last_piece_ids, backpointers = np.full((2, len(content)), NO_PIECE_ID, np.int32)
    best_scores[word_starts] = 0
    transitions, node_piece_ids = model.trie
    scores = np.append(model.scores, UNREACHABLE_SCORE)

    is_vectorised = (lengths > 1) & (lengths <= _MAX_VECTORISED_WORD_BYTES)
    active_words = np.flatnonzero(is_vectorised)
    for prefix_length in range(1, lengths[is_vectorised].max(initial=0) + 1):
        active_words = active_words[lengths[active_words] >= prefix_length]
        ends = word_starts[active_words] + prefix_length
        trie_nodes = np.zeros(len(active_words), np.int32)
        for piece_length in range(1, prefix_length + 1):
            trie_nodes = transitions.take(
                256 * trie_nodes + content.take(ends - piece_length)
            )
            matched = trie_nodes.nonzero()[0]
            if len(matched) == 0:
                break
            ends = ends.take(matched)
            trie_nodes = trie_nodes.take(matched)
            piece_ids = node_piece_ids.take(trie_nodes)
            starts = ends - piece_length
            piece_scores = scores.take(piece_ids)
            current_scores = best_scores.take(ends)
            candidate_scores = best_scores.take(starts) + piece_scores
            runner_up_scores = np.maximum(
                second_scores.take(ends), second_scores.take(starts) + piece_scores
            )
            second_scores[ends] = np.maximum(
                runner_up_scores, np.minimum(current_scores, candidate_scores)
            )
            improved = (candidate_scores > current_scores).nonzero()[0]
            improved_ends = ends.take(improved)
            (
                best_scores[improved_ends],
                last_piece_ids[improved_ends],
                backpointers[improved_ends],
            ) = (
                candidate_scores[improved],
                piece_ids[improved],
                improved_ends - piece_length,
            )

    path_ids = np.full(len(content), NO_PIECE_ID, np.int32)
    ends = (word_starts + lengths)[is_vectorised]
    while len(ends):
        path_ids[ends] = last_piece_ids[ends]
        ends = backpointers[ends]
        ends = ends[last_piece_ids[ends] != NO_PIECE_ID]

    single_byte_starts = word_starts[lengths == 1]
    path_ids[single_byte_starts] = np.take(model.byte_ids, content[single_byte_starts])
    best_scores[single_byte_starts + 1] = scores[path_ids[single_byte_starts]]
    for word_idx in np.flatnonzero(lengths > _MAX_VECTORISED_WORD_BYTES):
        best_path, *other_paths = find_n_best_paths(model, [words[word_idx].as_py()], 2)
        path_ids[word_starts[word_idx] :][: len(best_path.ids[0])] = best_path.ids[0]
        end = word_starts[word_idx] + lengths[word_idx]
        best_scores[end], second_scores[end] = best_path.score, (
            other_paths[0].score if other_paths else UNREACHABLE_SCORE
        )

    has_piece = path_ids != NO_PIECE_ID
    ids = build_list_column(
        path_ids[has_piece],
        lengths_to_offsets(has_piece)[np.append(word_starts, len(content))],
    )
    return BestPaths(
        ids, best_scores[word_starts + lengths], second_scores[word_starts + lengths]
    )


def _find_pieces_ending_at(
    model: PieceModel, text: bytes, word_start: int, end: int, is_single_byte: bool
) -> list[tuple[int, int]]:
    """Return the start and id of each piece ending at `end`, within the word at `word_start`."""
    if is_single_byte:
        return [(word_start, model.byte_ids[text[word_start]])]
    matches, suffixes = [], model.endings
    for start in range(end - 1, word_start - 1, -1):
        piece_id = suffixes.get(text[start:end])
        if piece_id is None:
            break
        if piece_id != NO_PIECE_ID:
            matches.append((start, piece_id))
    return matches


def _collect_ids_by_word(steps: tuple | None, num_words: int) -> list[list[int]]:
    ids = [[] for _ in range(num_words)]
    while steps:
        word_idx, piece_id, steps = steps
        ids[word_idx].append(piece_id)
    return ids
