"""Batched forward-backward inference for a linear-chain conditional random field.

Arrays have one row per label and one column per position. A batch's sequences are concatenated and split
into short chunks (lanes) processed in lockstep, so one huge sequence costs no more per position than many
small ones. Each chunk depends on the previous chunk's last message, so passes repeat until those converge.
This typically takes two or three passes, as influence decays quickly along the chain, and is bounded by the
number of chunks.
"""

from dataclasses import dataclass

import numpy as np

LANE_LENGTH = 48
TOLERANCE = 1e-6
# Keeps potentials out of the slow denormal range.
MIN_LOG_POTENTIAL = -30.0


@dataclass(frozen=True)
class Beliefs:
    """Forward messages, label potentials and backward messages for each position."""

    forward: np.ndarray
    potentials: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray
    opens: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.potentials * self.backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        has_next = ~self.opens[1:]
        alpha = (self.forward * self.potentials)[:, :-1][:, has_next]
        beta = (self.potentials * self.backward)[:, 1:][:, has_next]
        normalizers = ((self.transitions.T @ alpha) * beta).sum(axis=0)
        return self.transitions * ((alpha / normalizers) @ beta.T)


def forward_backward(
    scores: np.ndarray, transition_scores: np.ndarray, offsets: np.ndarray
) -> Beliefs:
    """Compute beliefs for the sequences delimited by ``offsets``, given label and transition log-potentials."""
    potentials = np.exp(
        np.maximum(scores - scores.max(axis=0), MIN_LOG_POTENTIAL), dtype=np.float32
    )
    transitions = np.exp(transition_scores - transition_scores.max(), dtype=np.float32)
    is_boundary = np.zeros(scores.shape[1] + 1, np.bool_)
    is_boundary[offsets] = True
    forward = _compute_messages(potentials, transitions.T, is_boundary[:-1])
    backward = _compute_messages(potentials[:, ::-1], transitions, is_boundary[:0:-1])[
        :, ::-1
    ]
    return Beliefs(forward, potentials, backward, transitions, is_boundary[:-1])


def _compute_messages(
    potentials: np.ndarray, step: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the message passed to each position from the previous one; all ones at the start of a sequence."""
    n_labels, n_positions = potentials.shape
    chunked_potentials = _reshape_into_chunks(potentials)
    start_mask = _reshape_into_chunks(is_start[None])
    messages = np.empty_like(chunked_potentials)
    incoming = np.ones_like(chunked_potentials[0])
    while True:
        message = incoming
        for t in range(LANE_LENGTH):
            messages[t] = message
            messages[t][:, start_mask[t, 0]] = 1
            belief = messages[t] * chunked_potentials[t]
            message = step @ (belief / belief.sum(axis=0))
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(next_incoming, incoming, rtol=TOLERANCE, atol=0):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
        incoming = next_incoming


def _reshape_into_chunks(values: np.ndarray) -> np.ndarray:
    """Reshape (label, position) to (step, label, chunk), padding the last chunk with ones."""
    padded = np.pad(
        values, [(0, 0), (0, -values.shape[1] % LANE_LENGTH)], constant_values=1
    )
    return np.ascontiguousarray(
        padded.reshape(len(values), -1, LANE_LENGTH).transpose(2, 0, 1)
    )
