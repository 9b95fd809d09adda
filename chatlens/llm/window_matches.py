"""Exact Jaccard similarity join over the passages of compact windows, within blocks of windows.

Each window is either a *query* or a *source*, and a query can match any source that precedes it in its block.
Two pruning rules skip most comparisons without losing matches. Prefix filtering requires a source to contain one
of a passage's rarest tokens, and early termination drops a passage once everything it shares with the sources is
matched.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chatlens.llm.arrays import (
    sizes_to_offsets,
    key_change_mask,
    expand_segments,
    slice_by_size,
    find_run_offsets,
    find_merged_interval_starts,
)

# Batch sizes for resolving passages, generating candidates and comparing window pairs.
_PASSAGE_BATCH_SIZE = 16 * 1024
_CANDIDATE_BATCH_SIZE = 16 * 1024
_PAIR_LIMIT = 32
_FEW_SOURCES_THRESHOLD = 8
_EPSILON = 1e-9


class WindowBlocks(NamedTuple):
    """Window ``i`` contains ``tokens[bounds[i]:bounds[i + 1]]``, starting at word ``first[i]`` of text ``text[i]``.

    ``asks`` flags the query windows. Tokens flagged as ``matched`` need no further source.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    block: np.ndarray
    asks: np.ndarray
    text: np.ndarray
    first: np.ndarray
    matched: np.ndarray


class WindowMatches(NamedTuple):
    """The token span ``[head, stop)`` of query window ``asker`` matches source window ``holder``."""

    asker: np.ndarray
    holder: np.ndarray
    head: np.ndarray
    stop: np.ndarray
    similarity: np.ndarray


class WindowJoin:
    """Join passages of ``width`` tokens. A source in the same text must start at least ``min_distance`` words earlier."""

    def __init__(
        self, blocks: WindowBlocks, width: int, min_distance: int, threshold: float
    ):
        self.blocks = blocks
        self.width = width
        self.distance = min_distance
        self.threshold = threshold
        self.sizes = np.diff(blocks.bounds)
        self.window, local_pos = expand_segments(self.sizes)
        self.is_start = local_pos <= self.sizes[self.window] - width

        keys = blocks.tokens ^ blocks.block.view(np.uint64)[self.window]
        self.order = np.argsort(keys, kind="stable")
        self.rank = np.empty_like(self.order)
        self.rank[self.order] = np.arange(len(keys))
        run_offsets = find_run_offsets(keys[self.order])
        run_idx = expand_segments(np.diff(run_offsets))[0][self.rank]
        self.run_start = run_offsets[run_idx]
        self.run_stop = run_offsets[run_idx + 1]
        self.postings = (self.run_start * len(self.sizes) + self.window)[self.order]
        prev_occurrence = np.where(
            self.rank > self.run_start, self.order[self.rank - 1], -1
        )
        # A token is a first occurrence in every passage that starts between this position and its own.
        self.since = np.maximum(prev_occurrence + 1, np.arange(len(keys)) - width + 1)
        self.distinct = self._tally(np.ones(len(keys), bool))

        # Skip source passages with the same token set as the previous passage. This prunes most periodic text.
        is_new_source = self.is_start & ~blocks.asks[self.window]
        later_starts = np.flatnonzero(self.is_start & (local_pos > 0))
        is_new_source[later_starts] &= (
            prev_occurrence[later_starts + width - 1] < later_starts - 1
        ) | (self.distinct[later_starts] != self.distinct[later_starts - 1])
        source_cumsum = sizes_to_offsets(is_new_source)
        self.source_starts, self.source_tokens = np.flatnonzero(
            is_new_source
        ), np.flatnonzero(source_cumsum[1:] > source_cumsum[self.since])

    def matches(self) -> Iterator[WindowMatches]:
        """Yield matches covering every unmatched token from the first to the last shared by a similar passage pair."""
        is_query = self.blocks.asks[self.window]
        threshold = self.threshold
        min_overlap = threshold * self.distinct - _EPSILON
        query_cumsum = sizes_to_offsets(is_query[self.order])
        is_candidate = (
            self.is_start
            & ~is_query
            & (
                self._tally(query_cumsum[self.run_stop] > query_cumsum[self.rank])
                >= min_overlap
            )
        )
        min_distinct = np.minimum.reduceat(
            np.where(is_candidate, self.distinct, np.inf), self.blocks.bounds[:-1]
        )

        is_source = np.isfinite(min_distinct)[self.window[self.order]]
        source_postings = self.window[self.order][is_source]
        source_cumsum = sizes_to_offsets(is_source)
        posting_offsets = source_cumsum[self.run_start]
        posting_counts = source_cumsum[self.rank] - posting_offsets

        is_block_start = key_change_mask(self.blocks.block)
        block_min_distinct = np.minimum.reduceat(
            min_distinct, np.flatnonzero(is_block_start)
        )[np.cumsum(is_block_start) - 1][self.window]
        required_overlap = np.ceil(
            np.maximum(
                min_overlap,
                (self.distinct + block_min_distinct) * threshold / (1 + threshold)
                - _EPSILON,
            )
        )
        max_overlap = self._tally(posting_counts > 0)
        # Length filter: a source with more distinct tokens than this misses the threshold even at maximum overlap.
        max_distinct = (
            max_overlap * (1 + threshold) / threshold - self.distinct + _EPSILON
        )
        starts = np.flatnonzero(
            self.is_start & is_query & (max_overlap >= required_overlap)
        )
        matched = self.blocks.matched.copy()
        starts = starts[
            _has_unmatched_tokens(
                sizes_to_offsets(~matched), *self._spans(posting_counts > 0, starts)
            )
        ]
        window_offsets = find_run_offsets(self.window[starts])

        for batch in slice_by_size(np.diff(window_offsets), _PASSAGE_BATCH_SIZE):
            pending = starts[window_offsets[batch.start] : window_offsets[batch.stop]]
            prefixes = self._prefixes(pending, posting_counts, required_overlap)
            n_probed = 0
            span_start, span_stop = self._spans(posting_counts > 0, pending)
            unmatched_cumsum = sizes_to_offsets(~matched)
            while len(pending):
                probe_positions = np.unique(prefixes[prefixes >= 0])
                step = max(
                    1, min(2 * n_probed, _CANDIDATE_BATCH_SIZE // len(probe_positions))
                )
                probe_idx, posting_idx = expand_segments(
                    np.clip(posting_counts[probe_positions] - n_probed, 0, step)
                )
                query = self.window[probe_positions[probe_idx]]
                source = source_postings[
                    posting_offsets[probe_positions[probe_idx]] + n_probed + posting_idx
                ]
                window_max_distinct = np.zeros(len(self.sizes))
                np.maximum.at(
                    window_max_distinct, self.window[pending], max_distinct[pending]
                )
                pairs = np.unique(
                    (query * len(self.sizes) + source)[
                        min_distinct[source] <= window_max_distinct[query]
                    ]
                )
                query, source = self._promising(
                    *np.divmod(pairs, len(self.sizes)),
                    pending,
                    min_distinct,
                    unmatched_cumsum
                )
                if len(query):
                    new_matches = self._compare_all(query, source)
                    match_idx, local_pos = expand_segments(
                        new_matches.stop - new_matches.head
                    )
                    matched[
                        (self.blocks.bounds[new_matches.asker] + new_matches.head)[
                            match_idx
                        ]
                        + local_pos
                    ] = True
                    unmatched_cumsum = sizes_to_offsets(~matched)
                    yield new_matches
                n_probed += step
                is_active = _has_unmatched_tokens(
                    unmatched_cumsum, span_start, span_stop
                ) & ((prefixes >= 0) & (posting_counts[prefixes] > n_probed)).any(
                    axis=1
                )
                pending = pending[is_active]
                prefixes = prefixes[is_active]
                span_start = span_start[is_active]
                span_stop = span_stop[is_active]

    def _promising(
        self,
        query: np.ndarray,
        source: np.ndarray,
        pending: np.ndarray,
        min_distinct: np.ndarray,
        unmatched_cumsum: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs whose whole source window overlaps a pending passage enough and may cover unmatched tokens."""
        pair_idx, local_pos = expand_segments(self.sizes[query])
        positions = self.blocks.bounds[query][pair_idx] + local_pos
        lookup_keys = self.run_start[positions] * len(self.sizes) + source[pair_idx]
        is_shared = (
            self.postings.take(np.searchsorted(self.postings, lookup_keys), mode="clip")
            == lookup_keys
        )
        starts = np.flatnonzero(np.isin(positions, pending, kind="table"))
        shared_cumsum = sizes_to_offsets(is_shared)
        query_distinct = self.distinct[positions[starts]]
        max_overlap = np.minimum(
            shared_cumsum[starts + self.width] - shared_cumsum[starts], query_distinct
        )
        min_union = query_distinct + np.maximum(
            min_distinct[source][pair_idx[starts]] - max_overlap, 0
        )
        starts = starts[max_overlap / min_union >= self.threshold]
        span_start, span_stop = self._spans(is_shared, starts)
        selected = np.unique(
            pair_idx[
                starts[
                    _has_unmatched_tokens(
                        unmatched_cumsum,
                        positions[span_start],
                        positions[span_stop - 1] + 1,
                    )
                ]
            ]
        )
        return query[selected], source[selected]

    def _spans(
        self, mask: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open span from each passage's first to last flagged token. Each must have at least one."""
        positions = np.flatnonzero(mask)
        return (
            positions[np.searchsorted(positions, starts)],
            positions[np.searchsorted(positions, starts + self.width) - 1] + 1,
        )

    def _tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct flagged tokens in the passage starting at each position."""
        return (
            np.cumsum(np.bincount(self.since[mask], minlength=len(mask)))
            - sizes_to_offsets(mask)[:-1]
        )

    def _prefixes(
        self,
        starts: np.ndarray,
        posting_counts: np.ndarray,
        required_overlap: np.ndarray,
    ) -> np.ndarray:
        """Return the positions of each passage's rarest tokens, padded with -1. A matching source must contain one."""
        positions = starts[:, None] + np.arange(self.width)
        lengths = (self.distinct[starts] - required_overlap[starts] + 1).astype(
            np.int64
        )
        frequencies = np.where(
            self.since[positions] <= starts[:, None],
            posting_counts[positions],
            len(posting_counts),
        )
        prefixes = (
            starts[:, None]
            + np.argsort(frequencies, axis=1, kind="stable")[:, : lengths.max()]
        )
        prefixes[np.arange(lengths.max()) >= lengths[:, None]] = -1
        return prefixes

    def _compare_all(self, query: np.ndarray, source: np.ndarray) -> WindowMatches:
        # Batch windows of similar size together, since each is padded to the longest in its batch.
        begin, end = self._within(self.source_starts, source)
        has_many_sources = end - begin > _FEW_SOURCES_THRESHOLD
        order = np.lexsort([end - begin, self.sizes[query] // 8, has_many_sources])
        batches = np.split(
            order,
            find_run_offsets(
                has_many_sources[order], np.arange(len(order)) // _PAIR_LIMIT
            )[1:-1],
        )
        raw_matches = WindowMatches(
            *map(
                np.concatenate,
                zip(*(self._compare(query[batch], source[batch]) for batch in batches)),
            )
        )
        order = np.lexsort([raw_matches.head, raw_matches.holder, raw_matches.asker])
        query, source, span_start, span_stop, similarity = (
            values[order] for values in raw_matches
        )
        group_starts = find_merged_interval_starts(span_start, span_stop, query, source)
        group_maxima = (
            np.maximum.reduceat(values, group_starts)
            for values in (span_stop, similarity)
        )
        return WindowMatches(
            query[group_starts],
            source[group_starts],
            span_start[group_starts],
            *group_maxima
        )

    def _compare(self, query: np.ndarray, source: np.ndarray) -> WindowMatches:
        """Compare every query passage with every source passage in each window pair."""
        query_tokens, query_first_mask, query_distinct = self._passages(query)
        source_tokens, source_first_mask, source_distinct, source_starts = (
            self._sources(source)
        )
        in_source = source_first_mask @ (
            source_tokens[:, :, None] == query_tokens[:, None, :]
        ).astype(np.float32)
        overlaps = query_first_mask @ in_source.transpose(0, 2, 1)
        similarity = overlaps / (
            query_distinct[:, :, None] + source_distinct[:, None, :] - overlaps
        )

        text_ids = self.blocks.text
        word_offsets = self.blocks.first
        max_shift = np.where(
            text_ids[query] == text_ids[source],
            word_offsets[query] - word_offsets[source] - self.distance,
            len(self.window),
        )
        max_source_start = max_shift[:, None] + np.arange(overlaps.shape[1])
        is_match = (similarity >= self.threshold) & (
            source_starts[:, None, :] <= max_source_start[:, :, None]
        )
        pair_idx, start = np.nonzero(is_match.any(axis=2))
        shared = is_match.astype(np.float32) @ in_source
        shared = (
            shared[
                pair_idx[:, None],
                start[:, None],
                start[:, None] + np.arange(self.width),
            ]
            > 0
        )
        span_start = start + shared.argmax(axis=1)
        span_stop = start + self.width - shared[:, ::-1].argmax(axis=1)
        max_similarity = (similarity[pair_idx, start] * is_match[pair_idx, start]).max(
            axis=1
        )
        return WindowMatches(
            query[pair_idx], source[pair_idx], span_start, span_stop, max_similarity
        )

    def _passages(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the windows' padded tokens, plus each passage's first-occurrence mask and distinct token count."""
        sizes = self.sizes[windows, None]
        window_starts = self.blocks.bounds[windows, None]
        local_pos = np.arange(sizes.max())
        starts = np.arange(sizes.max() - self.width + 1)
        positions = window_starts + np.minimum(local_pos, sizes - 1)
        min_start = np.where(
            local_pos < sizes, self.since[positions] - window_starts, len(local_pos)
        )
        first_mask = (min_start[:, None, :] <= starts[:, None]) & (
            starts[:, None] <= local_pos
        )
        first_mask[starts > sizes - self.width] = False
        return (
            self.blocks.tokens[positions],
            first_mask.astype(np.float32),
            self.distinct[positions[:, starts]],
        )

    def _sources(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Like ``_passages``, but for source passages only. Also return their start offsets within each window."""
        (starts, _), (positions, is_valid) = (
            self._padded(indices, windows)
            for indices in (self.source_starts, self.source_tokens)
        )
        min_start = np.where(is_valid, self.since[positions], len(self.window))
        first_mask = (min_start[:, None, :] <= starts[:, :, None]) & (
            starts[:, :, None] <= positions[:, None, :]
        )
        window_starts = self.blocks.bounds[windows, None]
        return (
            self.blocks.tokens[positions],
            first_mask.astype(np.float32),
            self.distinct[starts],
            starts - window_starts,
        )

    def _within(self, positions: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return each window's start and end index in the sorted ``positions``."""
        return np.searchsorted(positions, self.blocks.bounds[[windows, windows + 1]])

    def _padded(
        self, positions: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of positions per window, padded with its last value, and a mask of non-padding entries."""
        begin, end = self._within(positions, windows)[:, :, None]
        indices = begin + np.arange((end - begin).max())
        return positions[np.minimum(indices, end - 1)], indices < end


def _has_unmatched_tokens(
    unmatched_cumsum: np.ndarray, span_start: np.ndarray, span_stop: np.ndarray
) -> np.ndarray:
    """Flag spans that contain an unmatched token, given the number of unmatched tokens before each position."""
    return unmatched_cumsum[span_stop] > unmatched_cumsum[span_start]
