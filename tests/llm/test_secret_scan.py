"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hazemill.llm.crf import OUTSIDE, TAGS, Crf
from tests.llm.corpus import documents

HEX = "0123456789abcdef01234567"


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=(20, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(20, size=(2, 17))
    offsets = np.array([0, 5, 6, 12, 17])
    decoded = model.decode(features, offsets)
    for start, end in pairwise(offsets):
        paths = np.array(list(product(TAGS, repeat=end - start)))
        emission_scores = model.scores(features)[np.arange(start, end), paths]
        transition_scores = model.transitions[
            np.insert(paths[:, :-1], 0, OUTSIDE, axis=1), paths
        ]
        path_weights = np.exp((emission_scores + transition_scores).sum(axis=1))
        assert decoded[start:end].tolist() == paths[path_weights.argmax()].tolist()
        marginals, _ = model.marginals(features[:, start:end, None])
        assert marginals[:, 0] == pytest.approx(
            np.average(np.eye(3)[paths], 0, path_weights)
        )
