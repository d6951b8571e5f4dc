"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes unsigned 32-bit integers in one to four bytes each.

The data stream holds each integer's bytes in little-endian order. The control stream holds each byte length minus one
as a 2-bit code, packed four to a byte starting at the lowest bits. Separating the streams lets one table lookup expand
all control bytes into a mask, so decoding is branchless.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of which of its four integers' 16 bytes are stored in the data stream.
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
# Multiplying a uint32 by this packs the lowest two bits of each of its four bytes into its highest byte.
_PACK_MULTIPLIER = np.uint32(2**24 + 2**18 + 2**12 + 2**6)


def _stored_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _STORED_BYTES.take(control, axis=0).ravel()[: 4 * count]


def encode(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``numbers`` and return the control stream and the data stream."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    padded_codes = np.zeros(len(numbers) + -len(numbers) % 4, np.uint8)
    length_codes = padded_codes[: len(numbers)]
    for limit in (2**8, 2**16, 2**24):
        length_codes += (numbers >= limit).view(np.uint8)
    control = (padded_codes.view("<u4") * _PACK_MULTIPLIER >> 24).astype(np.uint8)
    return (
        control.tobytes(),
        numbers.view(np.uint8).compress(_stored_mask(control, len(numbers))).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of ``encode``. Raise ``ValueError`` if a stream has the wrong length."""
    byte_positions = np.flatnonzero(
        _stored_mask(np.frombuffer(control, np.uint8), count)
    )
    if len(control) != (count + 3) // 4 or len(data) != len(byte_positions):
        raise ValueError(f"the streams do not hold {count} numbers")
    decoded_bytes = np.zeros(4 * count, np.uint8)
    decoded_bytes[byte_positions] = np.frombuffer(data, np.uint8)
    return decoded_bytes.view("<u4")
