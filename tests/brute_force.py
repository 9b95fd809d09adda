"""Row-by-row reference implementations of sentiment scoring and language detection in plain Python."""

import math
import struct
import unicodedata
from collections import Counter
from itertools import groupby

LABEL_WORDS = ("добре", "погано", "поганий")
# Code point ranges and the representative letter that each is normalized to.
SCRIPT_FOLD_RANGES = (
    (0x3040, 0x309F, 0x3042),
    (0x30A0, 0x30FF, 0x30A2),
    (0xAC00, 0xD7AF, 0xAC00),
    (0x1EA0, 0x1EFF, 0x1EC3),
    (0x06CC, 0x06CC, 0x064A),
)
_SCRIPT_FOLD_MAP = {
    point: target
    for low, high, target in SCRIPT_FOLD_RANGES
    for point in range(low, high + 1)
}


def cleaned(text):
    text = text.lower()
    for word in LABEL_WORDS:
        text = text.replace(word, "")
    return text


def tokens(text):
    text = cleaned(text)
    return [] if text and not text.strip(" ") else text.rstrip(" ").split(" ")


def bucket(token):
    """Return the token's hash bucket using Murmur3 (seed 42), mixing each signed tail byte as a separate block."""

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = token.encode(), 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state ^= rotate_left(block * 0xCC9E2D51 % 2**32, 15) * 0x1B873593 % 2**32
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state - 2**32 * (state >= 2**31)) % 2000


def words(text):
    runs = groupby(
        (text or "").translate(_SCRIPT_FOLD_MAP),
        lambda char: unicodedata.category(char)[0] in "LM",
    )
    return ["".join(run) for is_word, run in runs if is_word]


def margin(trees, counts):
    total = 0.0
    for tree in trees:
        nodes = {node.node_id: node for node in tree.nodes}
        node = nodes[1]
        while node.bucket is not None:
            node = nodes[
                node.left_id if counts[node.bucket] <= node.threshold else node.right_id
            ]
        total += tree.weight * node.prediction
    return round(total, 9)


def grams(text):
    counts = Counter()
    for word in words(text):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return counts


def language_scores(text, profiles):
    """Score the text against each profile in ``{lang: n-gram counts}``, or return None if no n-gram matches."""
    gram_counts = grams(text)
    if not any(
        gram in profile for profile in profiles.values() for gram in gram_counts
    ):
        return None
    scores = {}
    for lang, profile in profiles.items():
        totals = {
            n: sum(count for gram, count in profile.items() if len(gram) == n)
            for n in (1, 2, 3)
        }
        scores[lang] = sum(
            count * round(1e6 * math.log(1 + profile[gram] / totals[len(gram)] / 5e-5))
            for gram, count in gram_counts.items()
            if gram in profile
        )
    return scores
