import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm.passage_dedup import remove_repeated_passages
from chatlens.llm.words import WHITE_SPACE, count_shingles, split_words
from tests.llm.corpora import TextGenerator, documents
from tests.support import to_sorted_rows

SPACES_AND_NEIGHBOURS = st.sampled_from(
    [chr(space + offset) for space in WHITE_SPACE for offset in (-1, 0, 1)]
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(SPACES_AND_NEIGHBOURS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, words.bounds, words.bounds[1:]):
        actual = [
            text.encode()[words.begins[n] : words.ends[n]].decode()
            for n in range(start, stop)
        ]
        assert actual == re.findall(r"[^\s\x00-\x20]+", text)


def test_detects_duplicates_with_unicode_whitespace(spark):
    text = TextGenerator(32).prose(80)
    duplicates = [
        text.replace(" ", space) + space
        for space in "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
    ]
    assert (
        len(
            {
                count_shingles(pa.array([variant])).elements.tobytes()
                for variant in (text, *duplicates)
            }
        )
        == 1
    )
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate([text, *duplicates]))
    )
    assert to_sorted_rows(deduped_df.select("doc_id", "text")) == [(0, text)]
