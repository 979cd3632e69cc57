"""Cache tokenizer output for short fragments, since most words in a corpus are repeats."""

from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.words import to_single_chunk

# Together these limit a worker's cache to a few tens of megabytes.
MAX_FRAGMENTS = 500_000
MAX_FRAGMENT_BYTES = 48

# Decay factor applied to use counts after each eviction, so that stale entries can eventually be evicted.
_AGEING = 0.9

Result = TypeVar("Result")


class FragmentCache(Generic[Result]):
    """Memoizes a batch function from fragments to results. The cache is cleared when full."""

    def __init__(self, compute: Callable[[list[str]], list[Result]]):
        self._compute = compute
        self._known: dict[bytes, Result] = {}

    def __call__(self, fragments: list[bytes]) -> list[Result]:
        results = list(map(self._known.get, fragments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if len(self._known) + len(miss_indices) > MAX_FRAGMENTS:
            self._known.clear()
        for i, result in zip(
            miss_indices, self._compute([fragments[i].decode() for i in miss_indices])
        ):
            results[i] = result
            if len(fragments[i]) <= MAX_FRAGMENT_BYTES:
                self._known[fragments[i]] = result
        return results


class ArrowFragmentCache:
    """Memoizes a function from fragments to bytes over Arrow arrays, without creating a Python object per word.

    Lookups are by hash and verified by byte comparison. When full, the cache evicts its least frequently used half.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._fragments = self._results = pa.array([], pa.large_binary())
        # Parallel arrays sorted by hash; `_rows` holds indices into the two arrays above.
        self._hashes, self._rows, self._uses = (
            np.zeros(0, dtype) for dtype in (np.uint64, np.int32, np.float32)
        )

    def __len__(self) -> int:
        return len(self._fragments)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        chunk = to_single_chunk(fragments)
        hashes = chunk.hash_bytes(chunk.offsets[:-1], chunk.offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_hit = positions < len(self)
        candidates = self._fragments.take(self._rows[positions[is_hit]])
        is_hit[is_hit] = pc.equal(fragments.take(order[is_hit]), candidates).to_numpy(
            zero_copy_only=False
        )
        self._uses[positions[is_hit]] += 1

        miss_indices = order[~is_hit]
        computed = self._compute(fragments.take(miss_indices))
        results = pa.concat_arrays(
            [self._results.take(self._rows[positions[is_hit]]), computed]
        )
        inverse_order = np.empty_like(order)
        inverse_order[np.concatenate([order[is_hit], miss_indices])] = np.arange(
            len(order)
        )

        is_cacheable = np.diff(chunk.offsets)[miss_indices] <= MAX_FRAGMENT_BYTES
        if is_cacheable.any():
            self._add(
                hashes[miss_indices[is_cacheable]],
                fragments.take(miss_indices[is_cacheable]),
                computed.filter(is_cacheable),
            )
        if len(self) > MAX_FRAGMENTS:
            self._keep_most_used(MAX_FRAGMENTS // 2)
        return results.take(inverse_order)

    def _add(
        self, sorted_hashes: np.ndarray, fragments: pa.Array, results: pa.Array
    ) -> None:
        positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, positions, sorted_hashes)
        self._rows = np.insert(
            self._rows, positions, len(self) + np.arange(len(positions))
        )
        self._uses = np.insert(self._uses, positions, 1)
        self._fragments = pa.concat_arrays([self._fragments, fragments])
        self._results = pa.concat_arrays([self._results, results])

    def _keep_most_used(self, count: int) -> None:
        top_indices = np.sort(np.argsort(-self._uses, kind="stable")[:count])
        self._fragments, self._results = self._fragments.take(
            self._rows[top_indices]
        ), self._results.take(self._rows[top_indices])
        self._hashes, self._uses = (
            self._hashes[top_indices],
            self._uses[top_indices] * _AGEING,
        )
        self._rows = np.arange(count, dtype=np.int32)
