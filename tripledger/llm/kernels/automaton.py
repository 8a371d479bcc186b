"""A vocabulary trie with failure links for counting greedy longest-match word pieces in linear time.

When a node has no edge for the next byte, greedy matching would emit some pieces and restart on the
remaining suffix. Both outcomes are precomputed: the failure link points to the node for that suffix,
and ``pops`` is the number of pieces emitted. This avoids backtracking and never builds the pieces
(Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization", EMNLP 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tripledger.llm.kernels.text import (
    dictionary_encode_tokens,
    from_blobs,
    group_sums,
    split_words,
)

# Prefix that marks word-initial pieces. Input words are treated as implicitly starting with it.
WORD_START = b" "

_ROOT, _NOWHERE = 0, -1
# Longer words use the scalar path, since vectorization only pays off while many words are still active.
_MAX_VECTORIZED_BYTES = 256


def build_automaton(pieces: Iterable[bytes]) -> dict:
    """Build the automaton as a dict of arrays. Each edge is encoded as 256 * node + byte, and ``edges`` is sorted."""
    children: list[dict[int, int]] = [{WORD_START[0]: 1}, {}]
    terminal_nodes = set()
    for piece in filter(None, pieces):
        node = _ROOT
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        terminal_nodes.add(node)

    links = [_NOWHERE] * len(children)
    pops = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                links[node], pops[node] = _ROOT, 1
                continue
            fallback, n_pops = links[parent], pops[parent]
            while fallback != _NOWHERE and byte not in children[fallback]:
                fallback, n_pops = links[fallback], n_pops + pops[fallback]
            if fallback != _NOWHERE:
                links[node], pops[node] = children[fallback][byte], n_pops

    edges = sorted(
        (256 * node + byte, child)
        for node, transitions in enumerate(children)
        for byte, child in transitions.items()
    )
    edge_keys, targets = np.array([*edges, (256 * len(children), _NOWHERE)]).T.copy()
    return {
        "edges": edge_keys,
        "targets": targets,
        "links": np.array(links),
        "pops": np.array(pops),
    }


def count_pieces(words: pa.Array, automaton: dict) -> np.ndarray:
    """Return the number of pieces in each word, or 0 if greedy matching cannot tokenize it."""
    data, offsets = from_blobs(words.cast(pa.large_binary()), "u1")
    is_long = np.diff(offsets) > _MAX_VECTORIZED_BYTES
    counts = np.zeros(len(words), np.int64)
    counts[~is_long] = _traverse_vectorized(
        data, offsets[:-1][~is_long], offsets[1:][~is_long], automaton
    )
    if is_long.any():
        counts[is_long] = _traverse_scalar(
            (data[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(is_long)),
            automaton,
        )
    return counts


def count_text_pieces(texts: pa.Array, automaton: dict) -> pa.Array:
    """Return ``n_words``, ``n_tokens`` and ``n_unknown`` for each text. An unknown word counts as one token."""
    distinct_words, codes, offsets = dictionary_encode_tokens(*split_words(texts))
    counts = count_pieces(distinct_words, automaton)[codes]
    stats = [
        np.diff(offsets),
        group_sums(np.maximum(counts, 1), offsets),
        group_sums(counts == 0, offsets),
    ]
    return pa.StructArray.from_arrays(stats, ["n_words", "n_tokens", "n_unknown"])


def _traverse_vectorized(
    data: np.ndarray, positions: np.ndarray, ends: np.ndarray, automaton: dict
) -> np.ndarray:
    """Count pieces for all words in lockstep, following a matching edge if there is one and the failure link otherwise."""
    edges, targets, links, pops = (
        automaton[name] for name in ("edges", "targets", "links", "pops")
    )
    counts = np.zeros(len(ends), np.int64)
    active = np.arange(len(ends))
    nodes = np.ones(len(ends), np.int64)
    while len(active):
        edge_keys = 256 * nodes + data.take(positions, mode="clip")
        edge_indices = np.searchsorted(edges, edge_keys)
        has_edge = (positions < ends) & (edges[edge_indices] == edge_keys)
        counts[active] += pops[nodes] * ~has_edge
        nodes = np.where(has_edge, targets[edge_indices], links[nodes])
        positions = positions + has_edge
        counts[active[nodes == _NOWHERE]] = 0
        is_active = (nodes > _ROOT) | ((nodes == _ROOT) & (positions < ends))
        active = active[is_active]
        nodes = nodes[is_active]
        positions = positions[is_active]
        ends = ends[is_active]
    return counts


def _traverse_scalar(words: Iterable[np.ndarray], automaton: dict) -> list[int]:
    targets = dict(
        zip(automaton["edges"].tolist(), automaton["targets"].tolist(), strict=True)
    )
    links = automaton["links"].tolist()
    pops = automaton["pops"].tolist()

    def count_word_pieces(word: bytes) -> int:
        node, count = 1, 0
        for byte in word:
            while 256 * node + byte not in targets:
                node, count = links[node], count + pops[node]
                if node == _NOWHERE:
                    return 0
            node = targets[256 * node + byte]
        while node > _ROOT:
            node, count = links[node], count + pops[node]
        return count if node == _ROOT else 0

    return [count_word_pieces(word.tobytes()) for word in words]
