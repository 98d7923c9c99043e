"""SentencePiece BPE encoding and decoding, with merges vectorized in NumPy across all words in a batch."""

import codecs
import heapq
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from termcast.llm.batches import text_or_empty, with_arrow_columns
from termcast.llm.piece_model import NO_MERGE, SPACE, PieceModel

# Vectorized merging applies one merge per word per round, so a word of n symbols costs O(n^2).
# Longer words use a heap, which produces the same merges.
MAX_VECTORIZED_WORD_LENGTH = 256


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    *,
    add_begin: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace `ids` with the token ids of the full text, matching the sentencepiece library.

    With `round_trip`, also decode the ids into `decoded` in the same pass. Null text is treated as empty and yields
    only the requested BOS and EOS ids. Rows are processed independently with no shuffle; other columns pass through.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encode(model, texts, add_begin, add_end)
        return [ids, decode(model, ids)] if round_trip else [ids]

    return with_arrow_columns(
        docs,
        [text_or_empty(text_col)],
        encode_batch,
        "ids array<int>" + ", decoded string" * round_trip,
    )


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace `decoded` with the decoded text, matching the sentencepiece library.

    Null ids are skipped and a null array decodes to an empty string. An out-of-vocabulary id raises an error.
    """
    non_null_ids = F.coalesce(F.array_compact(ids_col), F.array()).cast("array<int>")
    return with_arrow_columns(
        encoded_df,
        [non_null_ids],
        lambda id_lists: [decode(model, id_lists)],
        "decoded string",
    )


def encode(
    model: PieceModel, texts: pa.Array, add_begin: bool = False, add_end: bool = True
) -> pa.Array:
    """Return the token ids for each text. Each distinct word in the batch is encoded only once."""
    words, word_offsets = _words(model, texts)
    word_token_ids, id_offsets = _encode_words(model, words.dictionary)
    codes = words.indices.to_numpy()
    lengths = np.diff(id_offsets)[codes]
    ids = word_token_ids[concat_ranges(id_offsets[codes], lengths)]
    offsets = lengths_to_offsets(lengths)[word_offsets]
    if add_begin:
        ids = np.insert(ids, offsets[:-1], model.begin_id)
        offsets = offsets + np.arange(len(offsets))
    if add_end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + np.arange(len(offsets))
    return list_array(ids, offsets)


def decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"Ids must lie between 0 and {model.size - 1}")
    data, token_starts = get_binary_buffers(model.surfaces.take(ids))
    starts = token_starts[offsets]
    non_empty = np.diff(starts) > 0
    first_non_empty_ids = ids[
        np.searchsorted(token_starts, starts[:-1][non_empty], side="right") - 1
    ]
    has_prefix = np.zeros(len(id_lists), bool)
    has_prefix[non_empty] = (
        model.opens_with_space[first_non_empty_ids] & model.dummy_prefix
    )

    # A multi-byte character must come from consecutive byte pieces; even a piece that decodes to nothing ends the run.
    empty_token_starts = token_starts[:-1][np.diff(token_starts) == 0]
    splits_character = (
        data[empty_token_starts[empty_token_starts < len(data)]] >> 6 == 0b10
    ).any()
    texts = None if splits_character else _try_cast_string(binary_array(data, starts))
    if texts is None:
        texts = pa.array(
            [
                _decode_with_replacement(model, row)
                for row in np.split(ids, offsets[1:-1])
            ],
            pa.string(),
        )
    return pc.if_else(has_prefix, pc.utf8_slice_codeunits(texts, 1), texts)


def merge_in_rounds(
    model: PieceModel, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply BPE merges in place to the given words in `result`, setting the right symbol of each merged pair to -1.

    Each round merges the lowest-rank pair in every word, taking the leftmost on ties. Consumed symbols and finished
    words are then dropped from the working arrays, and only the two pairs adjacent to each merge are looked up again.
    """
    positions = concat_ranges(starts, lengths)
    symbols = result[positions]
    result[positions] = -1
    ranks, merged = model.merges(symbols, np.roll(symbols, -1))
    ranks[np.cumsum(lengths) - 1] = NO_MERGE
    while len(lengths):
        starts = lengths_to_offsets(lengths)[:-1]
        best_pairs = np.minimum.reduceat(
            (ranks.astype(np.int64) << 32) | np.arange(len(ranks)), starts
        )
        has_merge = best_pairs >> 32 != NO_MERGE
        active = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~active)
        result[positions[finished]] = symbols[finished]

        merge_idx = best_pairs[has_merge] & 0xFFFFFFFF
        starts = starts[has_merge]
        lengths = lengths[has_merge]
        symbols[merge_idx], ranks[merge_idx], active[merge_idx + 1] = (
            merged[merge_idx],
            NO_MERGE,
            False,
        )
        left_pairs = merge_idx[merge_idx > starts] - 1
        right_pairs = merge_idx[merge_idx + 2 < starts + lengths]
        ranks[left_pairs], merged[left_pairs] = model.merges(
            symbols[left_pairs], symbols[left_pairs + 1]
        )
        ranks[right_pairs], merged[right_pairs] = model.merges(
            symbols[right_pairs], symbols[right_pairs + 2]
        )

        active = np.flatnonzero(active)
        positions = positions[active]
        symbols = symbols[active]
        ranks = ranks[active]
        merged = merged[active]
        lengths = lengths - 1


def merge_by_heap(model: PieceModel, word: np.ndarray) -> None:
    """Apply BPE merges in place to one long word using a heap. The result matches `merge_in_rounds`."""
    symbols, end = word.tolist(), len(word)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))
    merge_cache, heap = {}, []

    def push_pair(left: int) -> None:
        if left >= 0 and next_idx[left] < end:
            pair = symbols[left], symbols[next_idx[left]]
            if pair not in merge_cache:
                merge_cache[pair] = [
                    int(value[0]) for value in model.merges(*np.array(pair)[:, None])
                ]
            if merge_cache[pair][0] != NO_MERGE:
                heapq.heappush(heap, (merge_cache[pair][0], left, pair))

    for position in range(end):
        push_pair(position)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_idx[left]
        if right < end and (symbols[left], symbols[right]) == pair:
            symbols[left], symbols[right] = merge_cache[pair][1], -1
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            push_pair(prev_idx[left])
            push_pair(left)
    word[:] = symbols


def _words(model: PieceModel, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the offset of each text's first word.

    Texts are split before each run of spaces, since no piece spans that boundary.
    """
    data, offsets = get_binary_buffers(pc.replace_substring(texts, SPACE, " "))
    if model.dummy_prefix:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(
        pc.utf8_length(words.cast(pa.large_string())).to_numpy()
    )
    code_points = np.frombuffer(
        get_binary_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbols = model.character_symbols[code_points]

    # Split long words (e.g. in scripts without spaces) between characters that are never adjacent in a piece.
    is_long = np.diff(offsets) > MAX_VECTORIZED_WORD_LENGTH
    inner_idx = concat_ranges(offsets[:-1][is_long] + 1, np.diff(offsets)[is_long] - 1)
    boundaries = np.sort(
        np.concatenate(
            [
                offsets,
                inner_idx[~model.can_touch(symbols[inner_idx - 1], symbols[inner_idx])],
            ]
        )
    )
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
    merge_in_rounds(model, symbols, starts[~is_long], lengths[~is_long])
    for start, length in zip(starts[is_long], lengths[is_long]):
        merge_by_heap(model, symbols[start : start + length])
    return _with_byte_fallback(
        model, symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]
    )


def _with_byte_fallback(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode out-of-vocabulary characters as UTF-8 byte pieces."""
    is_oov = symbols >= model.size
    code_points = (symbols[is_oov] - model.size).astype("<u4")
    widths = np.ones(len(symbols), np.int64)
    widths[is_oov] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], code_points, side="right"
    )
    ids = np.repeat(symbols, widths)
    ids[ids >= model.size] = model.byte_ids[
        np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return ids, lengths_to_offsets(widths)[offsets]


def _try_cast_string(binary: pa.Array) -> pa.Array | None:
    try:
        return binary.cast(pa.string())
    except pa.ArrowInvalid:
        return None


def _decode_with_replacement(model: PieceModel, ids: np.ndarray) -> str:
    """Decode one row, replacing each invalid UTF-8 byte with U+FFFD."""
    codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
    runs = (
        model.surfaces.take(list(run)).to_pylist()
        for _, run in groupby(ids.tolist(), model.is_byte.__getitem__)
    )
    return "".join(b"".join(run).decode(errors="replace_each_byte") for run in runs)
