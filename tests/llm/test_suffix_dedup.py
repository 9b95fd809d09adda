import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm import jobs
from chatlens.llm.suffix_array import sort_suffixes
from chatlens.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import TextGenerator, documents
from tests.support import data_folder, to_sorted_rows


def brute_force_dedup(rows, length):
    """Count every sliding window, then yield each row's ID, byte size, removed spans and remaining bytes."""
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + length] for data in contents for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, contents):
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed[i : i + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(data), tuple(map(tuple, spans.tolist())), np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result_rows = remove_repeats(documents(spark, rows), length, **kwargs).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes), st.integers(1, 40)
)
def test_suffixes_are_bucketed_by_prefix_up_to_depth(data, depth):
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert suffixes.tolist() == sorted(
        range(len(data)), key=lambda i: data[i : i + depth]
    )
    end = 0
    for _, bucket in groupby(suffixes.tolist(), lambda i: data[i : i + depth]):
        members = list(bucket)
        end += len(members)
        assert set(pointers[members]) == {end}


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    generator = TextGenerator(1)
    digits = "".join(generator.random.choices("0123456789", k=2000))
    exact = digits[:400]
    short = digits[400:799]
    split = digits[800:1200]
    duplicate = generator.prose(90)
    long = generator.prose(30_000)
    rows = [
        (1, f"a{exact}b"),
        (2, f"c{exact}d"),
        (3, f"e{short}f"),
        (4, f"g{short}h"),
        (5, split[:200]),
        (6, split[200:]),
        (7, split),
        (8, "z" * 401),
        (9, "y" * 400),
        (10, None),
        (11, ""),
        (12, duplicate),
        (12, duplicate),
        (12, generator.prose(90)),
        (None, f"{generator.prose(5)} {duplicate}"),
        (13, long),
        (14, long[60_000:140_000]),
        (15, f"é{digits[1200:1700]}é"),
        (16, f"ũ{digits[1200:1700]}è"),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("bucket_bytes", [1024 * 1024, 60])
def test_deduplicates_repetitive_text_with_and_without_anchor_skew(spark, bucket_bytes):
    rng = random.Random(2)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(12)
    ] + ["abc" * 30, "a" * 70]
    rows = [
        (n, "".join(rng.choice(fragments)[rng.randint(0, 9) :] for _ in range(n % 7)))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 24, bucket_bytes=bucket_bytes)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_job_returns_digest_of_deduplicated_content(spark):
    data_dir = data_folder("sf0.001")
    rows = to_sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert to_sorted_rows(jobs.exact_repeat_removal(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(rows, 400)
    ]
