"""An independent restatement of HashingTF's bucket function, for checking it.

HashingTF puts a token into bucket
nonNegativeMod(murmur3_x86_32(utf8(token), seed=42), 2^18).
"""

from __future__ import annotations

_MASK = 0xFFFFFFFF
_C1 = 0xCC9E2D51
_C2 = 0x1B873593


def _mix(k: int) -> int:
    k = (k * _C1) & _MASK
    k = ((k << 15) | (k >> 17)) & _MASK
    return (k * _C2) & _MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit of ``data`` as a signed 32-bit int."""
    h = seed
    n = len(data)
    aligned = n - n % 4
    for i in range(0, aligned, 4):
        h ^= _mix(int.from_bytes(data[i : i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & _MASK
        h = (h * 5 + 0xE6546B64) & _MASK
    k = 0
    for shift, b in enumerate(data[aligned:]):
        k ^= b << (8 * shift)
    h ^= _mix(k)
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket_of(token: str, num_features: int = 1 << 18) -> int:
    return murmur3_32(token.encode("utf-8")) % num_features
