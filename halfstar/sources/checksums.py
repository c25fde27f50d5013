"""Distributed CRC-32 computation.

A CRC is a polynomial remainder over GF(2). The partial CRC of a byte range is its own CRC times
x^n, where n is the number of bits after the range. XORing all partial CRCs gives the CRC of the
full data, so ranges can be processed independently and in any order.
"""

import zlib

# The zip CRC-32 generator polynomial and x^8, in reflected form (highest bit = lowest power).
CRC32_POLYNOMIAL = 0xEDB88320
BYTE_SHIFT_FACTOR = 1 << 23


def compute_partial_crc(data: bytes, n_bytes_after: int) -> int:
    """Return the CRC contribution of ``data`` when ``n_bytes_after`` bytes follow it."""
    crc = zlib.crc32(data)
    shift_factor = BYTE_SHIFT_FACTOR
    for bit in range(n_bytes_after.bit_length()):
        if n_bytes_after >> bit & 1:
            crc = _gf2_multiply(crc, shift_factor)
        shift_factor = _gf2_multiply(shift_factor, shift_factor)
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (CRC32_POLYNOMIAL if b & 1 else 0)
    return product
