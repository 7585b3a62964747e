"""Tests for substring deduplication against a brute-force sliding-window reference."""

import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, flatten, transform

from hazemill.llm.arrays import to_byte_buffer
from hazemill.llm.bwt import Shards, burrows_wheeler_transform
from hazemill.llm.substring_dedup import SubstringDedupSettings, deduplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    documents,
    sort_distinct_docs,
    make_edge_case_rows,
    make_random_text,
)


def test_merged_bwt_shards_yield_suffix_array_and_lcp_array():
    rng, transforms, starts, ends, corpus = Random(0), [], [], [], ""
    for _ in range(3):
        strings = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(12)]
        data, offsets = to_byte_buffer(pa.array(strings))
        symbols, order = burrows_wheeler_transform(data, offsets)
        transforms.append(symbols)
        starts += list(len(corpus) + offsets[order] + order)
        ends += list(len(corpus) + offsets[order + 1] + order)
        corpus += "$".join(strings) + "$"
    shards = Shards.of(transforms)
    interleave, lcp = shards.merge(depth=40)
    positions = shards.positions(np.array(starts), np.array(ends))[interleave]
    suffixes = [corpus[pos:].split("$")[0] for pos in positions]
    assert sorted(positions) == list(range(len(corpus))) and suffixes == sorted(
        suffixes
    )
    assert lcp[1:].tolist() == [len(commonprefix(pair)) for pair in pairwise(suffixes)]


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupSettings(),
        SubstringDedupSettings(20, 4000, shards_per_bucket=3, fragments_per_anchor=4),
    ],
    ids=["default", "crowded"],
)
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, settings):
    rng = Random(0)
    passage = make_random_text(1, 60)
    window_size = settings.window_bytes
    texts = [
        f"{make_random_text(n, 20)} {passage[n : 400 - n]} {make_random_text(1000 + n, 20)}"
        for n in range(2, 40)
    ]
    texts += ["a" * 500, "ab" * 200 + "c" + "ab" * 200]
    texts += ["é" * 49, "é" * 50, "é" * 51, "ê" + "é" * 60]
    texts += ["".join(rng.choices("xy", [9, 1], k=600)) for _ in range(5)]
    texts += [
        passage[:60],
        passage[60:120],
        "start " + make_random_text(9010, 30_000)[1000:150_000],
    ]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])

    seen_windows, expected_by_doc = set(), {}
    for doc_id, text in sort_distinct_docs(docs):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen_windows:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen_windows.add(window)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        removed_bounds = tuple(
            bound for run in re.finditer(b"\1+", duplicate_mask) for bound in run.span()
        )
        expected_by_doc[doc_id, text] = (doc_id, len(data), retained, removed_bounds)
    bounds_col = flatten(
        transform("removed", lambda span: array(span["start"], span["end"]))
    )
    result_df = deduplicate_substrings(docs, settings).withColumn("removed", bounds_col)
    assert to_multiset(result_df) == Counter(
        expected_by_doc[row.doc_id, row.text or ""] for row in docs.collect()
    )


def test_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
