"""Compress blocks of token ids with an adaptive context-mixing range coder.

The ids are split into lanes that advance in lockstep, so each step takes a few vectorized operations. Every lane has
its own arithmetic coder; all lanes share one model, which is reset for each block and adapts to the ids coded so far.

Block layout (little-endian): the header; the zlib-compressed bitmap of the ids present; each lane's digit count
(16 bits); the digits (32 bits); and the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from claimsieve.llm.arrays import lengths_to_offsets
from claimsieve.llm.pieces import TOKEN_ID

MAGIC = b"CMR1"
MAX_VOCABULARY = 1 << 20
IDS_PER_LANE = 512

# Magic bytes, id count, CRC-32 of the ids, and bitmap size in bytes.
_HEADER = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER)

_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_WEIGHT_BITS = 9
# Keeps every interval within a signed 32-bit integer.
_MAX_FREQUENCY_BITS = 21
_ORDER_2_SLOTS = 1 << 17
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_CONFIDENCE_INCREMENT = 5
_STEPS_BETWEEN_REFITS = 64


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """Predicts each lane's next symbol as a weighted sum of three distributions.

    Order 0 is the frequency of each symbol so far. Orders 1 and 2 each put all probability mass on one prediction: the
    most reliable successor of the last one or two symbols. The weights track the hit rate of predictions with the same
    confidence and agreement. All arithmetic is exact, so the encoder and decoder agree on any machine.
    """

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        self._frequency_bits = min(alphabet_size.bit_length() + 5, _MAX_FREQUENCY_BITS)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.zeros(alphabet_size, np.int64)
        # Hit counts per mixer context (confidences and agreement): neither order, order 1 only, order 2 only, both.
        self._outcomes = np.tile([8, 1, 1, 0], (2 << 2 * _CONFIDENCE_BITS, 1))
        # Slots pack a prediction (high bits) and its confidence. Order 2 is hashed; order 1 follows, one per symbol.
        self._slots = np.zeros(_ORDER_2_SLOTS + alphabet_size, np.int32)
        self._contexts = np.zeros((2, lanes), np.int64)
        self._previous = np.zeros(lanes, np.int32)
        self._rewards = np.full((2, lanes), _CONFIDENCE_INCREMENT + 1, np.int32)
        self._steps, self._unfitted = 0, []
        self._refit()
        self._predict()

    def _refit(self) -> None:
        if self._unfitted:
            symbols, outcomes = (np.concatenate(part) for part in zip(*self._unfitted))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unfitted = []
        smoothed = 4 * self._counts + 1
        remaining_mass = (1 << self._frequency_bits) - len(self._counts)
        self._frequency = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._frequency).astype(np.int32)
        self._symbol_at = None

        _, order1_hits, order2_hits, joint_hits = self._outcomes.T
        weights = (
            np.stack([order1_hits, order2_hits + joint_hits])
            * ((1 << _WEIGHT_BITS) - 1)
            // self._outcomes.sum(axis=1)
        )
        self._weights = (weights << self._frequency_bits).astype(np.int32)

    def _predict(self) -> None:
        entries = self._slots.take(self._contexts)
        self._guesses, self._confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        ) << 1 | predictions_agree
        self._stakes = self._weights.take(self._situation, axis=1)
        self._scale = (1 << _WEIGHT_BITS) - (
            self._stakes[0] + self._stakes[1] >> self._frequency_bits
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._frequency), dtype=np.int32), self._frequency
            )
        prediction_offsets = points - self._below.take(self._guesses) * self._scale
        order2_is_lower = _sign_mask(self._guesses[1] - self._guesses[0])
        prediction_offsets[0] -= self._stakes[1] & order2_is_lower
        prediction_offsets[1] -= self._stakes[0] & ~order2_is_lower
        mass_below = np.minimum(prediction_offsets, self._stakes) & ~_sign_mask(
            prediction_offsets
        )
        return self._symbol_at.take(
            ((points - mass_below[0] - mass_below[1]) / self._scale).astype(np.intp)
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval out of ``2 ** total_bits``, and update the model."""
        index = symbols.astype(np.intp)
        error = self._guesses - symbols
        below_mask = _sign_mask(error)
        hit_mask = _sign_mask(error - 1) ^ below_mask
        mass_below = self._stakes & below_mask
        hit_mass = self._stakes & hit_mask
        starts = self._below.take(index) * self._scale + mass_below[0] + mass_below[1]
        sizes = self._frequency.take(index) * self._scale + hit_mass[0] + hit_mass[1]

        # Confidence rises on a hit and falls on a miss; the prediction is replaced when it drops below zero.
        confidence = (
            self._confidence
            - 1
            + (
                np.minimum(_MAX_CONFIDENCE + 1 - self._confidence, self._rewards)
                & hit_mask
            )
        )
        slot_delta = (error << _CONFIDENCE_BITS) + confidence & ~_sign_mask(confidence)
        self._slots[self._contexts.ravel()] = (
            slot_delta + (symbols << _CONFIDENCE_BITS)
        ).ravel()
        np.bitwise_and(
            self._previous * 0x9E37 + symbols, _ORDER_2_SLOTS - 1, out=self._contexts[1]
        )
        np.add(index, _ORDER_2_SLOTS, out=self._contexts[0])

        self._unfitted.append(
            (symbols, (self._situation << 2) - 2 * hit_mask[1] - hit_mask[0])
        )
        self._previous, self._steps = symbols, self._steps + 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_BETWEEN_REFITS == 0:
            self._refit()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return all ones for a negative 32-bit integer and zero otherwise. Masking is faster than a conditional select."""
    return values >> 31


def _get_block_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``count`` ids."""
    lanes = max(1, -(-count // IDS_PER_LANE))
    return lanes, -(-count // lanes)


def _checksum(body: bytes) -> bytes:
    return struct.pack("<I", zlib.crc32(body))


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids below ``MAX_VOCABULARY`` into a self-contained block."""
    ids = np.ascontiguousarray(ids, TOKEN_ID)
    max_id = int(ids.max(initial=0))
    if max_id >= MAX_VOCABULARY:
        raise ValueError(f"ids must be below {MAX_VOCABULARY}")
    is_present = np.zeros(max_id + 1, bool)
    is_present[ids] = is_present[max_id] = True
    lanes, steps = _get_block_shape(len(ids))
    symbols = np.zeros(lanes * steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    digits, lengths = _encode_lanes(
        symbols.reshape(lanes, steps), int(is_present.sum())
    )

    bitmap = zlib.compress(np.packbits(is_present))
    header = struct.pack(_HEADER, MAGIC, len(ids), zlib.crc32(ids), len(bitmap))
    body = b"".join([header, bitmap, lengths.astype("<u2"), digits.astype("<u4")])
    return body + _checksum(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into its ids, or raise :class:`CorruptBlockError`."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(MAGIC) or checksum != _checksum(body):
        raise CorruptBlockError("the bytes of a block do not match their checksum")
    _, count, ids_checksum, bitmap_size = struct.unpack_from(_HEADER, body)
    bitmap_end = _HEADER_BYTES + bitmap_size
    bitmap = np.frombuffer(zlib.decompress(body[_HEADER_BYTES:bitmap_end]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(TOKEN_ID)
    lanes, steps = _get_block_shape(count)
    lengths = np.frombuffer(body, "<u2", lanes, bitmap_end)
    digits = np.frombuffer(body, "<u4", offset=bitmap_end + lengths.nbytes)

    ids = alphabet.take(_decode_lanes(digits, lengths, steps, len(alphabet))).T.ravel()[
        :count
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the ids of a block do not match their checksum")
    return ids


def _encode_lanes(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row of ``symbols``. Return the concatenated digits of all rows and the digit count per row."""
    lanes, steps = symbols.shape
    model = _ContextMixingModel(alphabet_size, lanes)
    low, width, carry = (
        np.zeros(lanes, np.uint64),
        np.full(lanes, 2**64 - 1, np.uint64),
        np.zeros(lanes, bool),
    )
    emitted, counts = [], np.zeros(lanes, np.intp)

    def add_to_low(amount: np.ndarray | int) -> None:
        np.add(low, amount, out=low)
        np.logical_or(carry, low < amount, out=carry)

    def emit_digits(lane_ids: np.ndarray) -> None:
        lane_low = low[lane_ids]
        position = counts[lane_ids]
        emitted.append(
            (
                lane_ids,
                position,
                lane_low >> _DIGIT_BITS
                | carry[lane_ids].astype(np.uint64) << _DIGIT_BITS,
            )
        )
        low[lane_ids], counts[lane_ids], carry[lane_ids] = (
            lane_low << _DIGIT_BITS,
            position + 1,
            False,
        )
        width[lane_ids] <<= _DIGIT_BITS

    for step_symbols in np.ascontiguousarray(symbols.T):
        starts, sizes = model.advance(step_symbols)
        width >>= model.total_bits
        add_to_low(width * starts)
        width *= sizes
        emit_digits(np.flatnonzero(width <= _DIGIT_MASK))
    # Flush one more digit: rounded up and zero-padded, it lies within each lane's final interval.
    add_to_low(_DIGIT_MASK)
    emit_digits(np.arange(lanes))

    offsets = lengths_to_offsets(counts)
    digits = np.empty(offsets[-1], np.uint64)
    for lane_ids, position, digit in emitted:
        digits[offsets[lane_ids] + position] = digit
    while (overflow := digits >> _DIGIT_BITS).any():
        digits &= _DIGIT_MASK
        digits[:-1] += overflow[1:]
    return digits, counts


def _decode_lanes(
    digits: np.ndarray, lengths: np.ndarray, steps: int, alphabet_size: int
) -> np.ndarray:
    """Return the decoded symbols, with a row per step and a column per lane."""
    lanes = len(lengths)
    offsets = lengths_to_offsets(lengths)
    model = _ContextMixingModel(alphabet_size, lanes)
    digits = np.insert(digits, offsets[1:], 0).astype(np.uint64)
    cursors = offsets[:-1] + np.arange(lanes) + 2
    code = digits[cursors - 2] << _DIGIT_BITS | digits[cursors - 1]
    width = np.full(lanes, 2**64 - 1, np.uint64)
    decoded = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        width >>= model.total_bits
        decoded[step] = symbols = model.symbols_at((code // width).astype(np.int32))
        starts, sizes = model.advance(symbols)
        code -= width * starts
        width *= sizes
        refill_lanes = np.flatnonzero(width <= _DIGIT_MASK)
        code[refill_lanes] = (
            code[refill_lanes] << _DIGIT_BITS | digits[cursors[refill_lanes]]
        )
        cursors[refill_lanes] += 1
        width[refill_lanes] <<= _DIGIT_BITS
    return decoded
