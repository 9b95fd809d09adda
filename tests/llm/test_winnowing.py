import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.llm import winnowing
from chatlens.llm.winnowing import Winnowing, fingerprint_documents
from tests.llm.corpora import TextGenerator, documents, get_executed_plan


def brute_force_fingerprints(winnower, text):
    positions = [i for i, char in enumerate(text) if char > " "]
    if not positions:
        return []
    hashes = winnower.gram_hashes(np.array([ord(text[i]) for i in positions])).tolist()
    width = min(winnower.window, len(hashes))
    windows = (
        range(start + width - 1, start - 1, -1)
        for start in range(len(hashes) - width + 1)
    )
    return [
        (hashes[i], positions[i])
        for i in sorted({min(window, key=hashes.__getitem__) for window in windows})
    ]


def selected(winnower, text):
    return list(zip(*(values.tolist() for values in winnower.select(text))))


@settings(deadline=None, database=None)
@given(st.text("ab 😀", max_size=60), st.integers(1, 7), st.integers(1, 9))
def test_selects_rightmost_minimum_per_window(text, gram, window):
    assert selected(Winnowing(gram, window), text) == brute_force_fingerprints(
        Winnowing(gram, window), text
    )


def test_matches_brute_force_across_block_boundaries():
    text = TextGenerator(11).prose(25_000) + "ab" * 20_000
    assert selected(Winnowing(), text) == brute_force_fingerprints(Winnowing(), text)


def test_detects_and_locates_matches_at_guarantee_threshold(spark):
    generator = TextGenerator(12)
    shared_texts = [
        "".join(generator.random.choices("0123456789", k=50)) for _ in range(60)
    ]
    pairs = [
        (
            f"{generator.prose(n)} {text} x",
            f"😀 {text[:9]}\n{text[9:]} {generator.prose(9)}",
        )
        for n, text in enumerate(shared_texts)
    ]
    pairs_df = documents(spark, pairs, "first string, second string")
    matches_col = winnowing.matches(*map(Winnowing().fingerprints, ["first", "second"]))
    for first, second, matches in pairs_df.select(
        "first", "second", matches_col
    ).collect():
        assert matches
        for match in matches:
            assert (
                "".join(first[match.position :].split())[:20]
                == "".join(second[match.other_position :].split())[:20]
            )


def test_fingerprint_similarity_and_digests(spark):
    generator = TextGenerator(13)
    text = generator.prose(600)
    other = generator.prose(600)
    pairs = [
        (text, text.upper().replace(" ", "\n")),
        (None, " "),
        ("", text),
        (text, other),
        (text, text + other),
    ]
    pairs_df = documents(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "pair int, first string, second string",
    )
    pairs_df = pairs_df.select(
        "pair",
        *(Winnowing().fingerprints(name).alias(name) for name in ("first", "second")),
    )
    first, second = F.col("first"), F.col("second")
    digests_match = winnowing.digest(first) == winnowing.digest(second)
    rows = sorted(
        pairs_df.select(
            "pair",
            F.round(winnowing.fingerprint_similarity(first, second), 1),
            digests_match,
        ).collect()
    )
    assert [row[1:] for row in rows] == [
        (1.0, True),
        (1.0, True),
        (0.0, False),
        (0.0, False),
        (0.5, False),
    ]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "Short"), (3, "short"), (3, "short")]
    result_rows = (
        fingerprint_documents(documents(spark, rows)).orderBy("doc_id").collect()
    )
    expected = selected(Winnowing(), "short")
    assert len(expected) == 1
    assert [list(map(tuple, row.fingerprints)) for row in result_rows] == [
        expected,
        [],
        [],
        expected,
        expected,
    ]
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_fingerprinting_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        fingerprint_documents(spark.range(3).selectExpr("id doc_id", "hex(id) text"))
    )
