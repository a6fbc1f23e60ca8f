"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from collections.abc import Iterator

import numpy as np

from paysieve.llm.batches import parent_and_local_indices

SPACE_SYMBOL = "▁"
_SPACE = ord(" ")


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie whose leaves point to replacements.

    Each 32-bit trie unit holds its byte label in bits 0 to 7, an end-of-rule flag in bit 8, and the
    offset to its children from bit 10 up, scaled by 256 if bit 9 is set. A leaf has bit 31 set, and
    its remaining bits hold the offset of its null-terminated replacement.
    """

    def __init__(self, compiled_map: bytes) -> None:
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._distance = (units >> 10) << ((units & 0x200) >> 6)
        self._target = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(
            compiled_map, np.uint8, offset=4 + trie_bytes
        )
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(
        self, data: np.ndarray, source_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the longest matching rule at each position.

        A replacement inherits the source offset of the first matched byte. Returns the new bytes,
        their source offsets, and the source offsets of matches with an empty replacement.
        """
        output_lengths = np.ones(len(data), np.int64)
        replacement_offsets = np.full(len(data), -1)
        for start, end, replacement_offset in self._matches(data):
            output_lengths[start:end], replacement_offsets[start] = (
                0,
                replacement_offset,
            )
        is_match = replacement_offsets >= 0
        replacement_ends = self._terminators[
            np.searchsorted(self._terminators, replacement_offsets[is_match])
        ]
        output_lengths[is_match] = replacement_ends - replacement_offsets[is_match]

        input_indices, local_indices = parent_and_local_indices(output_lengths)
        output = data[input_indices]
        is_replaced = is_match[input_indices]
        output[is_replaced] = self._replacements[
            replacement_offsets[input_indices[is_replaced]] + local_indices[is_replaced]
        ]
        return (
            output,
            source_offsets[input_indices],
            source_offsets[is_match & (output_lengths == 0)],
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield leftmost-longest matches, vectorizing the trie traversal over all start positions."""
        ends, replacement_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._distance[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self._label[nodes] == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_rule[nodes]
            nodes = nodes ^ self._distance[nodes]
            ends[starts[is_match]] = starts[is_match] + depth
            replacement_offsets[starts[is_match]] = self._target[nodes[is_match]]
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]

        consumed = 0
        for start in np.flatnonzero(ends):
            if start >= consumed:
                consumed = ends[start]
                yield start, consumed, replacement_offsets[start]


class Normalizer:
    """Apply a model's normalisation rules. Spaces are not escaped; space symbols become spaces."""

    def __init__(
        self, compiled_map: bytes, add_prefix: bool, squeeze_spaces: bool
    ) -> None:
        self._map = CharacterMap(compiled_map) if compiled_map else None
        self._add_prefix = add_prefix
        self._squeeze_spaces = squeeze_spaces

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return normalised UTF-8 ``text`` and each byte's source offset, plus the end offset."""
        data = np.frombuffer(text, np.uint8)
        source_offsets = np.maximum.accumulate(
            np.arange(len(data)) * (data & 0xC0 != 0x80)
        )
        deleted_offsets = source_offsets[:0]
        if self._map is not None:
            data, source_offsets, deleted_offsets = self._map.rewrite(
                data, source_offsets
            )
        if self._squeeze_spaces:
            keep_mask = ~_find_redundant_spaces(data, source_offsets)
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]

        normalized, source_offsets = _unescape_spaces(
            data, np.append(source_offsets, len(text))
        )
        if self._add_prefix and text:
            normalized = b" " + normalized
            source_offsets = np.append(
                min([source_offsets[0], *deleted_offsets[:1]]), source_offsets
            )
        if self._squeeze_spaces:
            normalized = normalized.rstrip(b" ")
        return normalized, source_offsets[: len(normalized) + 1]


def _find_redundant_spaces(data: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Flag leading and repeated spaces, except those after a non-space in the same replacement."""
    is_space = data == _SPACE
    last_nonspace_offset = np.maximum.accumulate(np.where(is_space, -1, source_offsets))
    follows_space = np.concatenate([[True], is_space])[
        np.searchsorted(source_offsets, source_offsets)
    ]
    return is_space & follows_space & (last_nonspace_offset != source_offsets)


def _unescape_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    text = data.tobytes()
    symbol = SPACE_SYMBOL.encode()
    if symbol not in text:
        return text, source_offsets
    windows = np.lib.stride_tricks.sliding_window_view(data, len(symbol))
    symbol_starts = np.flatnonzero((windows == list(symbol)).all(axis=1))
    return text.replace(symbol, b" "), np.delete(
        source_offsets, np.concatenate([symbol_starts + 1, symbol_starts + 2])
    )
