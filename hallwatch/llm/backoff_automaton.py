"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

_LANE_LENGTH = 128


class Ngrams(NamedTuple):
    """The distinct n-grams of one order. ``history`` and ``shorter`` are indices into the (n-1)-grams.

    They identify the prefix (last token dropped) and the suffix (first token dropped), and are 0 for unigrams.
    ``count`` is how often the last ``token`` was a training target after the history, and ``followed`` is how often
    the n-gram was followed by another token.
    """

    token: np.ndarray
    history: np.ndarray
    shorter: np.ndarray
    count: np.ndarray
    followed: np.ndarray


class BackoffAutomaton:
    """An automaton whose states are histories seen in training and whose arcs are n-grams with log10 probabilities.

    Probabilities use Dirichlet smoothing towards the lower-order distribution, with a pseudocount of ``prior``
    (MacKay and Peto, 1995). A token without an arc follows the failure arc to the shorter history and incurs the
    backoff weight. State 0 is the empty history, which has an arc for every token, weighted by ``unigram_probs``.
    """

    def __init__(
        self, ngrams_by_order: Sequence[Ngrams], unigram_probs: np.ndarray, prior: float
    ):
        self._order = len(ngrams_by_order)
        self._tokens = len(unigram_probs)
        arc_keys = []
        weights = []
        targets = []
        failure_targets = [[0]]
        failure_weights = [[0.0]]
        num_states = 1
        longest_suffix_state = np.zeros(1, np.int32)
        probs = unigram_probs
        for order, ngrams in enumerate(ngrams_by_order, 1):
            if order > 1:
                history_counts = ngrams_by_order[order - 2].followed[ngrams.history]
                probs = (ngrams.count + prior * probs[ngrams.shorter]) / (
                    history_counts + prior
                )
            source_state = longest_suffix_state[ngrams.history]
            longest_suffix_state = longest_suffix_state[ngrams.shorter]
            if order < self._order:
                histories = np.flatnonzero(ngrams.followed)
                failure_targets.append(longest_suffix_state[histories])
                failure_weights.append(
                    np.log10(prior / (ngrams.followed[histories] + prior))
                )
                longest_suffix_state[histories] = num_states + np.arange(len(histories))
                num_states += len(histories)
            has_arc = (ngrams.count > 0) | (order == 1)
            arc_keys.append(
                source_state[has_arc] * np.int64(self._tokens) + ngrams.token[has_arc]
            )
            weights.append(np.log10(probs[has_arc]))
            targets.append(longest_suffix_state[has_arc])
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._weight = np.concatenate(weights)
        self._target = np.concatenate(targets)
        self._failure_weight = np.concatenate(failure_weights)
        self._failure_target = np.concatenate(failure_targets)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The sequence is split into fixed-length lanes for vectorized processing. A state depends on at most
        ``order - 1`` tokens, so a lane that starts that many tokens early is in the correct state at its first token.
        """
        overlap = self._order - 1
        padded = np.pad(tokens, (overlap, -len(tokens) % _LANE_LENGTH), "edge")
        lane_starts = np.arange(0, len(tokens), _LANE_LENGTH)
        states = np.zeros(len(lane_starts), np.int64)
        weights = [
            self._step(states, padded[lane_starts + offset])
            for offset in range(overlap + _LANE_LENGTH)
        ]
        return np.stack(weights[overlap:], axis=1).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token each, and return the weights of the arcs taken."""
        weights = np.zeros(len(states))
        arcs = self._arcs.get_indexer(states * self._tokens + tokens)
        while len(unmatched := np.flatnonzero(arcs < 0)):
            weights[unmatched] += self._failure_weight[states[unmatched]]
            states[unmatched] = self._failure_target[states[unmatched]]
            arcs[unmatched] = self._arcs.get_indexer(
                states[unmatched] * self._tokens + tokens[unmatched]
            )
        states[:] = self._target[arcs]
        return weights + self._weight[arcs]
