"""One shard of a cuckoo filter (Fan et al., 2014) over 64-bit keys. Runs on executors."""

import numpy as np

_BUCKETS, _SLOTS = 1 << 14, 4
_MAX_KICKS = 500

SHARD_BYTES = 2 * _BUCKETS * _SLOTS
# Four slots per bucket allow a 95% load factor; 80% leaves headroom for skewed shards.
SHARD_CAPACITY = int(0.8 * _BUCKETS * _SLOTS)


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    Only previously added keys may be removed. If no slot is available, the fingerprint goes to
    an overflow stash, so insertion never fails.
    """

    def __init__(self, content: bytes = bytes(SHARD_BYTES)):
        self._slots = (
            np.frombuffer(content, "<u2", _BUCKETS * _SLOTS).reshape(-1, _SLOTS).copy()
        )
        self._stash = np.frombuffer(content[SHARD_BYTES:], "<i8").tolist()

    def to_bytes(self) -> bytes:
        return self._slots.tobytes() + np.array(self._stash, "<i8").tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, fp = _bucket_and_fingerprint(keys)
        candidates = np.hstack(
            [self._slots[bucket], self._slots[_alternate_bucket(bucket, fp)]]
        )
        return (candidates == fp[:, None]).any(axis=1) | np.isin(
            _stash_key(bucket, fp), self._stash
        )

    def add(self, key: int) -> None:
        bucket, fp = _bucket_and_fingerprint(key)
        if self._replace(bucket, 0, fp):
            return
        for kick in range(_MAX_KICKS):
            bucket = _alternate_bucket(bucket, fp)
            if self._replace(bucket, 0, fp):
                return
            slot = (fp + kick) % _SLOTS
            fp, self._slots[bucket, slot] = int(self._slots[bucket, slot]), fp
        self._stash.append(int(_stash_key(bucket, fp)))

    def remove(self, key: int) -> None:
        bucket, fp = _bucket_and_fingerprint(key)
        if not (
            self._replace(bucket, fp, 0)
            or self._replace(_alternate_bucket(bucket, fp), fp, 0)
        ):
            self._stash.remove(_stash_key(bucket, fp))

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._slots[bucket].tolist()
        if old in fingerprints:
            self._slots[bucket, fingerprints.index(old)] = new
        return old in fingerprints


def _bucket_and_fingerprint[Keys: (int, np.ndarray)](keys: Keys) -> tuple[Keys, Keys]:
    """Return the primary bucket and a nonzero fingerprint (0 marks an empty slot)."""
    return keys % _BUCKETS, (keys >> 32) % 0xFFFF + 1


def _alternate_bucket[Keys: (int, np.ndarray)](bucket: Keys, fp: Keys) -> Keys:
    return bucket ^ (fp * 0x5BD1E995 >> 8) % _BUCKETS


def _stash_key[Keys: (int, np.ndarray)](bucket: Keys, fp: Keys) -> Keys:
    return np.minimum(bucket, _alternate_bucket(bucket, fp)) << 16 | fp
