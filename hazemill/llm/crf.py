"""A linear-chain conditional random field (CRF) for BIO tagging.

Features are a matrix with one row per template and one column per token, whose values are row
indices into the emission weights. Each sequence starts as if preceded by an `OUTSIDE` tag.
"""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
EPOCHS = 6
BATCH_SEQUENCES = 128
LEARNING_RATE = 0.25
L2_PENALTY = 0.02


@dataclass(frozen=True)
class Crf:
    """Emission weights indexed by (feature, tag) and transition weights by (tag, next tag)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for each tag."""
        return sum(self.emissions.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best tags for the sequences delimited by `offsets`, using batched Viterbi."""
        path_scores = self.scores(features)
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        tokens_by_step = [
            starts[:count] + step for step, count in enumerate(active_counts.tolist())
        ]
        incoming_scores = self.transitions[OUTSIDE][:, None]
        for tokens in tokens_by_step:
            step_scores = np.add(
                path_scores.take(tokens, axis=0).T,
                incoming_scores[:, : len(tokens)],
                order="C",
            )
            path_scores[tokens] = step_scores.T
            incoming_scores = (step_scores[:, None] + self.transitions[:, :, None]).max(
                axis=0
            )

        tags = np.zeros(len(path_scores), np.int8)
        outgoing_scores = np.zeros((len(starts), len(TAGS)), path_scores.dtype)
        for tokens in reversed(tokens_by_step):
            tags[tokens] = best_tags = (
                path_scores.take(tokens, axis=0) + outgoing_scores[: len(tokens)]
            ).argmax(1)
            outgoing_scores[: len(tokens)] = self.transitions.T.take(best_tags, axis=0)
        return tags

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm on features of shape (template, step, sequence).

        Returns each token's tag probabilities and the expected count of each transition.
        """
        scores = self.scores(features).astype(float)
        exp_transitions = np.exp(self.transitions.astype(float))
        potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward = np.zeros((len(potentials) + 1, *potentials.shape[1:]))
        forward[0, :, OUTSIDE] = 1
        for step, potential in enumerate(potentials):
            incoming = forward[step] @ exp_transitions
            potential /= (incoming * potential).sum(axis=1, keepdims=True)
            forward[step + 1] = incoming * potential
        backward = np.ones_like(forward)
        expected_counts = np.zeros_like(exp_transitions)
        for step in reversed(range(len(potentials))):
            outgoing = potentials[step] * backward[step + 1]
            backward[step] = outgoing @ exp_transitions.T
            expected_counts += exp_transitions * (forward[step].T @ outgoing)
        return (forward * backward)[1:], expected_counts


def fit_crf(features: np.ndarray, tags: np.ndarray, n_features: int) -> Crf:
    """Maximise the L2-regularised log-likelihood with AdaGrad. `tags` is (step, sequence)."""
    weights = np.zeros((n_features + len(TAGS), len(TAGS)), np.float32)
    model = Crf(weights[:n_features], weights[n_features:])
    grad_sq_sum = np.ones_like(weights)
    rng = np.random.default_rng(0)
    n_sequences = tags.shape[1]
    for _ in range(EPOCHS):
        n_batches = -(-n_sequences // BATCH_SEQUENCES)
        for batch in np.array_split(rng.permutation(n_sequences), n_batches):
            batch_features, batch_tags = features[:, :, batch], tags[:, batch]
            probabilities, transition_grad = model.marginals(batch_features)
            np.subtract.at(
                transition_grad,
                (np.insert(batch_tags[:-1], 0, OUTSIDE, axis=0), batch_tags),
                1,
            )
            errors = (probabilities - np.eye(len(TAGS))[batch_tags]).reshape(
                -1, len(TAGS)
            )
            feature_ids, inverse = np.unique(
                batch_features.ravel(), return_inverse=True
            )
            emission_grad = [
                np.bincount(inverse, np.tile(column, len(batch_features)))
                for column in errors.T
            ]
            rows = np.append(feature_ids, n_features + np.arange(len(TAGS)))
            gradient = np.vstack([np.transpose(emission_grad), transition_grad])
            gradient += L2_PENALTY * weights[rows]
            grad_sq_sum[rows] += gradient**2
            weights[rows] -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[rows])
    return model
