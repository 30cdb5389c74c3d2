"""Static range asymmetric numeral system (rANS) coding of one block of token ids.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014). Token ``i`` of a block
belongs to lane ``i % lanes``. All lanes advance in lockstep and share one stream of 32-bit words. Lane states are
checkpointed every ``stride`` steps, so the chunks between checkpoints can be decoded independently and in parallel.

Block layout (little-endian):

========================  =====================================================================
``4s 4 x u32``            magic, frequency table checksum, token count, lane count, stride
``u64[chunks, lanes]``    lane states at each checkpoint
``u32[chunks]``           word stream offset of each checkpoint
``u32[chunks]``           CRC-32 of each chunk's ids
``u32[]``                 word stream
``u32``                   CRC-32 of all of the above
========================  =====================================================================
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
STRIDE = 512

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4s4I")
# A lane's state stays within [2 ** 31, 2 ** 63).
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies quantized to ``2 ** SCALE_BITS`` slots. All blocks of a corpus share one table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(np.trim_zeros(frequencies, "b").astype("<u4"))

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table with one slot per observed id, allocating the remaining slots in proportion to the counts."""
        frequencies = (counts > 0).astype(np.int64)
        free_slots = (1 << SCALE_BITS) - frequencies.sum()
        if free_slots < 0:
            raise ValueError(
                f"a frequency table holds at most {1 << SCALE_BITS} different ids"
            )
        if counts.any():
            frequencies += np.diff(
                np.rint(np.cumsum(counts) / counts.sum() * free_slots), prepend=0
            ).astype(np.int64)
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """The lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.int64),
        )


def encode_block(
    ids: np.ndarray,
    table: FrequencyTable,
    max_lanes: int = MAX_LANES,
    stride: int = STRIDE,
) -> bytes:
    """Encode one or more token ids. The last chunk is padded with the most frequent id; decoding drops the padding."""
    num_chunks = -(-len(ids) // (max_lanes * stride))
    num_lanes = -(-len(ids) // (num_chunks * stride))
    stride = -(-len(ids) // (num_chunks * num_lanes))
    padded_ids = np.full(
        (num_chunks * stride, num_lanes), table.frequencies.argmax(), "<u4"
    )
    padded_ids.ravel()[: len(ids)] = ids

    state = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
    words, word_count = [], 0
    states = np.empty((num_chunks, num_lanes), "<u8")
    remaining_words = np.empty(num_chunks, "<u4")
    # rANS decoding is last-in, first-out, so encode in reverse order.
    for step in reversed(range(len(padded_ids))):
        frequency = table.frequencies.take(padded_ids[step])
        if not frequency.all():
            raise ValueError("an id is missing from the frequency table")
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - SCALE_BITS))
        words.append(state[renorm_lanes].astype("<u4"))
        word_count += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state = (
            (quotient << SCALE_BITS)
            + remainder
            + table.first_slots.take(padded_ids[step])
        )
        if step % stride == 0:
            states[step // stride], remaining_words[step // stride] = state, word_count

    checksums = np.array(
        [zlib.crc32(chunk) for chunk in padded_ids.reshape(num_chunks, -1)], "<u4"
    )
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), num_lanes, stride)
    body = b"".join(
        [header, states, word_count - remaining_words, checksums, *reversed(words)]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids at ``[start, end)`` as unsigned 32-bit integers, decoding only the chunks that contain them."""
    if len(block) < _HEADER.size + 4 or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("the block does not match its checksum")
    magic, table_checksum, num_ids, num_lanes, stride = _HEADER.unpack_from(block)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("the block was not written with this frequency table")
    end = num_ids if end is None else min(end, num_ids)
    chunk_size = num_lanes * stride
    num_chunks = -(-num_ids // chunk_size)
    chunk_slice = slice(start // chunk_size, -(-end // chunk_size))
    states = np.frombuffer(block, "<u8", num_chunks * num_lanes, _HEADER.size).reshape(
        num_chunks, num_lanes
    )
    payload = np.frombuffer(block, "<u4", offset=_HEADER.size + states.nbytes)
    cursors, checksums, words = np.split(payload, [num_chunks, 2 * num_chunks])

    state = states[chunk_slice].ravel()
    cursors = cursors[chunk_slice].astype(np.int64)
    ids = np.empty((len(cursors), stride, num_lanes), "<u4")
    lane_offsets = np.arange(len(cursors) + 1) * num_lanes
    for step in range(stride):
        slot = state & ((1 << SCALE_BITS) - 1)
        decoded_ids = table.id_of_slot.take(slot.view(np.int64))
        ids[:, step] = decoded_ids.reshape(-1, num_lanes)
        state = (
            table.frequencies.take(decoded_ids) * (state >> SCALE_BITS)
            + slot
            - table.first_slots.take(decoded_ids)
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        bounds = np.searchsorted(renorm_lanes, lane_offsets)
        word_counts = bounds[1:] - bounds[:-1]
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | words[
                (cursors - bounds[:-1]).repeat(word_counts)
                + np.arange(len(renorm_lanes))
            ]
        )
        cursors += word_counts

    if [zlib.crc32(chunk) for chunk in ids] != checksums[chunk_slice].tolist():
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids.ravel()[
        start - chunk_slice.start * chunk_size : end - chunk_slice.start * chunk_size
    ]
