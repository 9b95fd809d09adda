import json
import math
import random

import pytest

from chatlens.functions.words import words
from chatlens.operators import language_quality, profiles
from chatlens.operators.adaptation import adapt_profiles
from chatlens.operators.language import LanguageDetector
from chatlens.sources.profile_files import load_detector, read_profiles, write_profiles
from chatlens.stores.profiles import ProfileStore
from tests import brute_force, made_up
from tests.support import to_sorted_rows

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcAé", "bb": "bcdж𝐯", "cc": "かカ한ệ\N{COMBINING ACUTE ACCENT}a"}


def random_text(rng, alphabet, length):
    return "".join(rng.choices(alphabet + "  1,\n😀", k=length))


def samples(spark, rows):
    return made_up.make_table_with_ids(spark, "language_samples", rows)


def test_ngram_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [random_text(rng, "".join(ALPHABETS.values()), 40) for _ in range(30)] + [
        None,
        "",
        "a",
        "ab" * 20_000,
    ]
    expected = sorted(
        (i, *item)
        for i, text in enumerate(texts)
        for item in brute_force.grams(text).items()
    )
    assert (
        to_sorted_rows(
            profiles.count_ngrams(made_up.texts(spark, texts), ["id"], words("message"))
        )
        == expected
    )


def test_detection_matches_brute_force(spark, either_join):
    rng = random.Random(2)
    corpus = {
        lang: random_text(rng, alphabet, 400) for lang, alphabet in ALPHABETS.items()
    }
    ngram_counts = {lang: brute_force.grams(text) for lang, text in corpus.items()}
    texts = [
        random_text(
            rng, rng.choice([*ALPHABETS.values(), "bc", "xy"]), rng.randrange(9)
        )
        for _ in range(150)
    ]
    texts += [None, "", "b", "b", "a" * 12_000 + " d" * 30_000]

    expected_labels, expected_candidates = [], []
    for i, text in enumerate(texts):
        scores = brute_force.language_scores(text, ngram_counts) or {}
        ranked_langs = sorted(scores, key=lambda lang: (-scores[lang], lang))
        odds = [
            math.exp((scores[lang] - scores[ranked_langs[0]]) / 1e6)
            for lang in ranked_langs
        ]
        expected_labels.append((i, ranked_langs[0] if ranked_langs else "unknown"))
        candidates = [
            (i, lang, rank, odds[rank - 1] / sum(odds))
            for rank, lang in enumerate(ranked_langs, start=1)
        ]
        expected_candidates += sorted(
            candidate for candidate in candidates if candidate[-1] >= 0.1
        )

    detector = LanguageDetector(profiles.build_profiles(samples(spark, corpus.items())))
    messages_df = made_up.texts(spark, texts)
    assert (
        to_sorted_rows(detector.label(messages_df).drop("message")) == expected_labels
    )
    assert to_sorted_rows(detector.candidates(messages_df).drop("message")) == [
        pytest.approx(row) for row in expected_candidates
    ]


def test_detection_breaks_ties_alphabetically_and_preserves_duplicates(
    spark, either_join
):
    messages_df = made_up.texts(spark, ["cd", "cd", "cd ab", "zz", "123"]).drop("id")
    labelled_df = LanguageDetector(made_up.profiles(spark)).label(messages_df)
    assert to_sorted_rows(labelled_df) == [
        ("123", "unknown"),
        ("cd", "xb"),
        ("cd", "xb"),
        ("cd ab", "xa"),
        ("zz", "unknown"),
    ]


def test_detection_returns_unknown_without_profiles(spark):
    detector = LanguageDetector(made_up.profiles(spark).limit(0))
    messages_df = made_up.texts(spark, ["ab"])
    assert to_sorted_rows(detector.label(messages_df)) == [(0, "ab", "unknown")]
    assert to_sorted_rows(detector.candidates(messages_df)) == []


def test_ngram_frequency_threshold_is_inclusive(spark):
    rows = [
        ("kept", "a" * 9_999 + " z"),
        ("lost", "a" * 10_000 + " z"),
        ("none", "1"),
        (None, "z"),
    ]
    unigrams_df = (
        profiles.build_profiles(samples(spark, rows)).filter("n = 1").drop("n")
    )
    assert to_sorted_rows(unigrams_df) == [
        ("kept", "a", 9_999, 10_000),
        ("kept", "z", 1, 10_000),
        ("lost", "a", 10_000, 10_000),
    ]


def test_profiles_round_trip_through_json_files(spark, tmp_path):
    profiles_df = profiles.build_profiles(
        samples(spark, [("xa", "Ab a"), ("XA", "𝐯"), ("z/h", "か"), ("", "b")])
    )
    write_profiles(profiles_df, str(tmp_path / "out"))
    documents = [
        json.loads(path.read_text()) for path in (tmp_path / "out").rglob("*.json")
    ]
    assert sorted(document["name"] for document in documents) == ["", "XA", "xa", "z/h"]
    assert {tuple(document) for document in documents} == {("freq", "n_words", "name")}
    assert to_sorted_rows(
        read_profiles(spark, str(tmp_path / "out"))
    ) == to_sorted_rows(profiles_df)


def test_read_profiles_loads_flat_directory_and_validates_totals(spark, tmp_path):
    profile = {"freq": {"a": 2, " a": 1}, "n_words": [2, 1, 0], "name": "xa"}
    (tmp_path / "xa").write_text(json.dumps(profile, indent=2))
    assert to_sorted_rows(read_profiles(spark, str(tmp_path))) == [
        ("xa", " a", 2, 1, 1),
        ("xa", "a", 1, 2, 2),
    ]
    (tmp_path / "xb").write_text(
        json.dumps(profile | {"name": "xb", "n_words": [3, 1, 0]})
    )
    with pytest.raises(ValueError, match="'xb' has n_words"):
        read_profiles(spark, str(tmp_path))
    raw_profiles_df = made_up.table(
        spark, "language_profiles", [("xb", (tmp_path / "xb").read_text())]
    )
    raw_profiles_df.write.parquet(str(tmp_path / "bodies.parquet"))
    with pytest.raises(ValueError, match="'xb' has n_words"):
        read_profiles(spark, str(tmp_path / "bodies.parquet"))


def test_load_detector_matches_detector_built_from_dataframe(
    spark, tmp_path, either_join, monkeypatch
):
    for name, freq in {"xa": {"a": 2}, "xb": {"b": 1, "a": 1}, "bare": {}}.items():
        (tmp_path / name).write_text(
            json.dumps(
                {"freq": freq, "n_words": [sum(freq.values()), 0, 0], "name": name}
            )
        )
    file_detector = load_detector(spark, str(tmp_path))
    df_detector = LanguageDetector(read_profiles(spark, str(tmp_path)))
    assert file_detector.languages == df_detector.languages == ["xa", "xb"]
    labelled_df = file_detector.label(made_up.texts(spark, ["a", "b", "c"]))
    assert to_sorted_rows(labelled_df.select("message", "lang")) == [
        ("a", "xa"),
        ("b", "xb"),
        ("c", "unknown"),
    ]

    (tmp_path / "xc").write_text(json.dumps({"n_words": [0, 0, 0], "name": "xc"}))
    with pytest.raises(ValueError, match="'xc' has n_words"):
        load_detector(spark, str(tmp_path))
    monkeypatch.setattr("chatlens.operators.language.MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="check the tags"):
        load_detector(spark, str(tmp_path))


def test_rejects_too_many_languages_regardless_of_profile_size(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr("chatlens.operators.language.MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="check the tags"):
        LanguageDetector(made_up.profiles(spark))


def test_add_samples_upserts_and_deletes_ngrams_idempotently(
    spark, tmp_path, either_join
):
    batch_df = samples(spark, [("xa", "a " * 10_000), ("new", "q"), ("xb", "1 2")])
    for _ in range(2):
        store = ProfileStore(spark, str(tmp_path), made_up.profiles(spark))
        store.add_samples("first", batch_df)
        unigrams = to_sorted_rows(
            store.read().filter("n = 1").select("lang", "gram", "gram_count", "total")
        )
        assert unigrams == [
            ("new", "q", 1, 1),
            ("xa", "a", 10_001, 10_001),
            ("xb", "c", 1, 2),
            ("xb", "d", 1, 2),
        ]


def test_adaptation_learns_new_words_and_preserves_unused_profiles(spark, either_join):
    rows = [
        made_up.make_archive_row(i, text)
        for i, text in enumerate(["ab x", "x y", "y", "?", None])
    ]
    result = adapt_profiles(
        made_up.table(spark, "chat_messages", rows), made_up.profiles(spark), steps=3
    )
    report_rows = to_sorted_rows(result.report.filter("lang = 'xa'").drop("lang"))
    assert report_rows == [(0, 1, 0), (1, 2, 1), (2, 3, 1), (3, 3, 0)]
    assert to_sorted_rows(result.profiles.filter("lang = 'xb'")) == to_sorted_rows(
        made_up.profiles(spark).filter("lang = 'xb'")
    )


def test_cross_validation_never_detects_language_confined_to_one_fold(
    spark, either_join
):
    rows = [
        (-1, "xa", "ab"),
        (2, "xa", "ab"),
        (3, "solo", "b"),
        (8, "solo", "q"),
        (4, None, "q"),
        (5, "xa", None),
    ]
    report = language_quality.cross_validate(
        made_up.table(spark, "language_samples", rows)
    )
    assert to_sorted_rows(report) == [
        ("solo", 2, 0, 1, 0, 0.0),
        ("xa", 2, 2, 0, 3, 1.0),
    ]
