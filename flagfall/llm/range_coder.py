"""Compress blocks of token ids with an adaptive context-mixing range coder.

Each block is split into lanes, each with its own range coder. The lanes advance in lockstep as
numpy vectors and update a shared model, which is reset for every block. All arithmetic is exact,
so blocks are portable across machines. Per-lane logic is branchless: conditions are computed by
shifting the sign bit of a difference into a mask.

Block layout (little-endian):

- the magic bytes `FFT1`
- the id count, the vocabulary size and the CRC-32 of the ids
- a zlib-compressed bitmap of the ids present; each id is coded as its rank in this bitmap
- one 16-bit digit count per lane
- the 32-bit digits, lane by lane
- the CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from flagfall.llm.columnar import lengths_to_offsets

_ID_TYPE = np.dtype("<i4")
_MAGIC = b"FFT1"
_HEADER = struct.Struct("<4sIII")
_IDS_PER_LANE = 512
_DIGIT_BITS = 32
# Renormalisation threshold: a smaller range is shifted left by one digit. This keeps the range
# below 2**62 and above any model's total frequency.
_MIN_RANGE = 1 << 30
_MAX_VOCABULARY_SIZE = 1 << 20
_WEIGHT_BITS = 6
_ORDER_2_SLOTS = 1 << 16
_NUM_MIXER_CONTEXTS = 16
_HASH_MULTIPLIER = 40_503
# The order-1 and order-2 weights are packed into one integer, one byte each.
_WEIGHT_SHIFTS = np.array([[0], [8]], np.int32)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Predict each lane's next id from a weighted sum of three context models.

    Order 0 uses the frequencies of the ids seen so far. Orders 1 and 2 each predict the id that
    last followed the same one- or two-id context, and keep a hit history of their last two
    predictions there. The two histories form the mixer context, and weights are learned separately
    for each mixer context.
    """

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._frequency_bits = max(12, (alphabet_size - 1).bit_length() + 3)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.zeros(max(1, alphabet_size), np.int64)
        self._wins = np.zeros(4 * _NUM_MIXER_CONTEXTS, np.int64)
        # Order-2 slots, then order-1 slots. Each entry packs an id above a 2-bit hit history.
        self._table = np.zeros(_ORDER_2_SLOTS + len(self._counts), np.int32)
        self._slots = np.zeros((2, n_lanes), np.int64)
        self._slots[0] = _ORDER_2_SLOTS
        self._steps = 0
        self._rescale()
        self._predict()

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each target."""
        if self._owners is None:
            self._owners = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        # A predicted id's interval starts with its bonus frequency. Subtracting the bonuses leaves
        # the order-0 distribution.
        bonus_offsets = targets - self._scale * _take_unchecked(
            self._starts, self._guess
        )
        swap_mask = (self._guess[1] - self._guess[0]) >> 31
        bonus_offsets[0] -= self._bonus[1] & swap_mask
        bonus_offsets[1] -= self._bonus[0] & ~swap_mask
        bonus_below = np.minimum(bonus_offsets, self._bonus) & ~(bonus_offsets >> 31)
        order0_targets = (targets - bonus_below[0] - bonus_below[1]) / self._scale
        return _take_unchecked(self._owners, order0_targets.astype(np.intp))

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's cumulative frequency and frequency, then update the model."""
        indices = ids.astype(np.intp)
        is_hit = (self._guess == ids).astype(np.int32)
        bonus_below = self._bonus & (self._guess - ids) >> 31
        hit_bonus = self._bonus * is_hit
        cum_freq = (
            self._scale * _take_unchecked(self._starts, indices)
            + bonus_below[0]
            + bonus_below[1]
        )
        freq = (
            self._scale * _take_unchecked(self._frequencies, indices)
            + hit_bonus[0]
            + hit_bonus[1]
        )

        self._table[self._slots.ravel()] = (
            ids << 2 | self._record << 1 & 2 | is_hit
        ).ravel()
        np.bitwise_and(
            self._slots[0] * _HASH_MULTIPLIER + indices,
            _ORDER_2_SLOTS - 1,
            out=self._slots[1],
        )
        np.add(indices, _ORDER_2_SLOTS, out=self._slots[0])
        self._steps += 1
        if self._steps <= _IDS_PER_LANE // 2:
            self._count(indices, is_hit)
        self._predict()
        return cum_freq, freq

    def _count(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Update the counts, recomputing frequencies and weights whenever the step count doubles."""
        np.add.at(self._counts, ids, 1)
        outcomes = self._situation * 4 + is_hit[0] + is_hit[1] * 2
        self._wins += np.bincount(outcomes, minlength=len(self._wins))
        if self._steps.bit_count() == 1:
            self._rescale()

    def _predict(self) -> None:
        entries = _take_unchecked(self._table, self._slots)
        self._guess, self._record = entries >> 2, entries & 3
        self._situation = self._record[0] << 2 | self._record[1]
        weights = (
            _take_unchecked(self._weights, self._situation) >> _WEIGHT_SHIFTS & 0xFF
        )
        self._scale = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._bonus = weights << self._frequency_bits

    def _rescale(self) -> None:
        total = 1 << self._frequency_bits
        freqs = 1 + self._counts * (total - len(self._counts)) // max(
            1, self._counts.sum()
        )
        freqs[freqs.argmax()] += total - freqs.sum()
        self._frequencies = freqs.astype(np.int32)
        self._starts = lengths_to_offsets(freqs).astype(np.int32)
        self._owners = None
        misses, order1_hits, order2_hits, both_hits = self._wins.reshape(-1, 4).T
        scaled_hits = np.stack([order1_hits, order2_hits + both_hits]) << _WEIGHT_BITS
        weights = scaled_hits // (misses + order1_hits + order2_hits + both_hits + 1)
        self._weights = (weights << _WEIGHT_SHIFTS).sum(axis=0, dtype=np.int32)


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode token ids as a self-contained block."""
    if vocabulary_size > _MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary may have at most {_MAX_VOCABULARY_SIZE} ids")
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= vocabulary_size:
        raise ValueError(f"ids must lie between 0 and {vocabulary_size - 1}")
    ids = np.ascontiguousarray(ids, _ID_TYPE)
    n_lanes, n_steps = _lane_shape(len(ids))
    is_present = np.bincount(ids, minlength=vocabulary_size) > 0
    ranks = _take_unchecked(lengths_to_offsets(is_present).astype(np.int32), ids)
    ranks_by_step = (
        np.pad(ranks, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = _ContextMixer(int(is_present.sum()), n_lanes)

    # Each entry accumulates the additions to a lane's lower bound for one output digit. Carries
    # are propagated after the loop.
    digit_sums = np.zeros((n_steps + 1) * n_lanes, np.int64)
    write_pos = np.arange(n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _DIGIT_BITS)
    for step_ranks in ranks_by_step:
        cum_freq, freq = model.accept(step_ranks)
        unit = width >> model.total_bits
        low += unit * cum_freq
        width = unit * freq
        digit_sums[write_pos] = low
        renorm_mask = (width - _MIN_RANGE) >> 63
        width <<= renorm_mask & _DIGIT_BITS
        write_pos += renorm_mask & n_lanes
        low &= ~renorm_mask

    lengths = write_pos // n_lanes + 1
    digit_sums = digit_sums.reshape(-1, n_lanes)[: lengths.max()]
    for pos in range(len(digit_sums) - 1, 0, -1):
        digit_sums[pos - 1] += digit_sums[pos] >> _DIGIT_BITS
    digits = digit_sums.astype("<u4").T[np.arange(len(digit_sums)) < lengths[:, None]]
    header = _HEADER.pack(_MAGIC, len(ids), vocabulary_size, zlib.crc32(ids))
    body = header + zlib.compress(np.packbits(is_present))
    body += lengths.astype("<u2").tobytes() + digits.tobytes()
    return body + _checksum(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to token ids, raising `CorruptBlockError` if either checksum fails."""
    if not block.startswith(_MAGIC) or _checksum(block[:-4]) != block[-4:]:
        raise CorruptBlockError("the bytes of a block do not match its checksum")
    _, n_ids, vocabulary_size, ids_checksum = _HEADER.unpack_from(block)
    n_lanes, n_steps = _lane_shape(n_ids)
    decompressor = zlib.decompressobj()
    bitmap = np.frombuffer(decompressor.decompress(block[_HEADER.size :]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(_ID_TYPE)
    payload = decompressor.unused_data
    read_pos = lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes))[:-1]
    digits = np.frombuffer(payload, "<u4", offset=2 * n_lanes).astype(np.int64)
    model = _ContextMixer(len(alphabet), n_lanes)

    ranks_by_step = np.empty((n_steps, n_lanes), _ID_TYPE)
    code = digits.take(read_pos)
    width = np.full(n_lanes, 1 << _DIGIT_BITS)
    for step_ranks in ranks_by_step:
        unit = width >> model.total_bits
        step_ranks[:] = model.locate((code // unit).astype(np.int32))
        cum_freq, freq = model.accept(step_ranks)
        code -= unit * cum_freq
        width = unit * freq
        renorm_mask = (width - _MIN_RANGE) >> 63
        shift = renorm_mask & _DIGIT_BITS
        read_pos -= renorm_mask
        width <<= shift
        code = code << shift | _take_unchecked(digits, read_pos) & renorm_mask

    ids = _take_unchecked(alphabet, ranks_by_step.T.ravel()[:n_ids])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into `table` without the cost of bounds checks; callers only pass valid indices."""
    return table.take(indices, mode="wrap")


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")
