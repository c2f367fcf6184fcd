"""Unigram tokenization: Viterbi search for the sequence of pieces with the highest total log score."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from millrace.llm.batches import binary_array, offsets_from_sizes, flatten_bytes
from millrace.llm.double_array import DoubleArray

SPACE_MARKER = "▁"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
SPACE = ord(" ")
# Longer chunks, such as horizontal rules, are searched individually and in windows to keep the lattice small.
LONG_CHUNK_BYTES = 1 << 10
WINDOW_BYTES = 1 << 14


class UnigramModel:
    """A vocabulary of pieces with log scores; a piece's id is its index in ``pieces``.

    Pieces represent spaces as ``▁``, and one is prepended to each non-empty text. The 256 byte fallback pieces
    ``<0x00>`` to ``<0xFF>`` are required: they encode anything no other piece covers, including a literal ``▁``, so
    every text round-trips exactly. Texts are not normalised. The ids in ``control_ids`` are never emitted and decode
    to empty bytes.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        control_ids: Sequence[int] = (),
    ) -> None:
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(f"<0x{byte:02X}>" not in ids for byte in range(256)):
            raise ValueError(
                "the vocabulary needs the 256 byte pieces <0x00> to <0xFF>"
            )
        self.scores = np.array(scores, np.float64)
        self.byte_ids = np.array(
            [ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        surfaces = [piece.replace(SPACE_MARKER, " ").encode() for piece in pieces]
        special = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        special |= dict.fromkeys(control_ids, b"")
        regular = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if piece_id not in special
        }

        self._trie = DoubleArray.build(regular)
        self._surfaces = pa.array(
            [
                special.get(piece_id, surface)
                for piece_id, surface in enumerate(surfaces)
            ]
        )
        self._longest = max(map(len, regular), default=1)
        self._fallback_score = (
            self.scores[list(regular.values())].min(initial=0) - FALLBACK_PENALTY
        )
        self._inside_a_piece = np.zeros(1 << 16, bool)
        self._inside_a_piece[
            list(
                {
                    a << 8 | b
                    for surface in regular
                    for a, b in zip(surface, surface[1:])
                }
            )
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null UTF-8 ``texts`` as lists of piece ids.

        Texts are split between any two bytes that are never adjacent within a piece. Every segmentation has these
        boundaries, so the chunks can be deduplicated and searched independently in one batch.
        """
        data, offsets = flatten_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + offsets_from_sizes(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._search(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(chunk_offsets, offsets)),
            encoded.values,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists are treated as empty; null or unknown ids decode to U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = pa.concat_arrays([self._surfaces, pa.array(["�".encode()])])
        unknown_id = len(self._surfaces)
        data, piece_offsets = flatten_bytes(
            surfaces.take(np.where(ids < 0, unknown_id, ids.clip(max=unknown_id)))
        )
        offsets = piece_offsets[
            offsets_from_sizes(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == SPACE
        return binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - offsets_from_sizes(has_prefix),
        )

    def _search(self, chunks: pa.Array) -> pa.ListArray:
        is_long = np.diff(flatten_bytes(chunks)[1]) > LONG_CHUNK_BYTES
        short = self._viterbi(*flatten_bytes(chunks.filter(~is_long)))
        long = [
            self._viterbi_in_windows(np.frombuffer(data, np.uint8))
            for data in chunks.filter(is_long).to_pylist()
        ]
        indices = (
            np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
        )
        return pa.concat_arrays([short, pa.array(long, short.type)]).take(indices)

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Find the highest-scoring segmentation of each chunk.

        Step ``n`` processes byte ``n`` of every chunk. Ties are broken in favour of the longest final piece.
        """
        chunk_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts, ends, ids, scores = self._lattice(data, offsets[chunk_ids + 1])
        chunk_starts = offsets[chunk_ids[starts]]
        steps = ends - chunk_starts
        by_step = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        # No edge ends at position 0, so its score of zero serves as the initial score for every chunk.
        sources = np.where(starts == chunk_starts, 0, starts)[by_step]
        targets = ends[by_step]
        scores = scores[by_step]

        best_scores = np.append(0.0, np.full(len(data), -np.inf))
        step_offsets = offsets_from_sizes(np.bincount(steps)).tolist()
        for edges in map(slice, step_offsets, step_offsets[1:]):
            scores[edges] += best_scores[sources[edges]]
            np.maximum.at(best_scores, targets[edges], scores[edges])
        best_edges = by_step[scores == best_scores[targets]]
        last_edge = np.zeros(len(best_scores), np.int64)
        np.maximum.at(last_edge, ends[best_edges], best_edges)

        is_piece_end = np.zeros(len(best_scores), bool)
        cursors = offsets[1:]
        lower_bounds = offsets[:-1]
        while len(cursors):
            is_piece_end[cursors] = True
            cursors = starts[last_edge[cursors]]
            cursors, lower_bounds = (
                cursors[cursors > lower_bounds],
                lower_bounds[cursors > lower_bounds],
            )
        return pa.ListArray.from_arrays(
            np.cumsum(is_piece_end, dtype=np.int32)[offsets],
            ids[last_edge[is_piece_end]],
        )

    def _viterbi_in_windows(self, data: np.ndarray) -> np.ndarray:
        """Run Viterbi search on a single chunk edge by edge, building the lattice one window at a time."""
        best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(data)
        last_start, last_id = (array("i", [0]) * len(best_scores) for _ in range(2))
        for offset in range(0, len(data), WINDOW_BYTES):
            window = data[offset : offset + WINDOW_BYTES + self._longest]
            starts, ends, ids, scores = self._lattice(
                window, np.full(len(window), len(window))
            )
            order = np.argsort(starts, kind="stable")[
                : np.count_nonzero(starts < WINDOW_BYTES)
            ]
            edges = (
                column[order].tolist()
                for column in (starts + offset, ends + offset, ids, scores)
            )
            for start, end, piece_id, score in zip(*edges):
                if best_scores[start] + score > best_scores[end]:
                    best_scores[end], last_start[end], last_id[end] = (
                        best_scores[start] + score,
                        start,
                        piece_id,
                    )
        path, end = array("i"), len(data)
        while end:
            path.append(last_id[end])
            end = last_start[end]
        return np.array(path[::-1], np.int32)

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end, piece id and score of every lattice edge, shortest first.

        The fallback score is applied once per character rather than once per byte.
        """
        starts = np.arange(len(data))
        edges = [
            (
                starts,
                starts + 1,
                self.byte_ids[data],
                np.where(data & 0xC0 == 0x80, 0, self._fallback_score),
            )
        ]
        edges += [
            (pos, pos + length, ids, self.scores[ids])
            for length, pos, ids in self._trie.matches(data, limits)
        ]
        return [np.concatenate(column) for column in zip(*edges)]
