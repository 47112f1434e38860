"""What a Python worker keeps from task to task: the tables of one operator at a time.

Workers outlive tasks and serve all operators of a session. Tables that are costly to build, such
as a vocabulary's, are kept for the next task of the same operator and given up when another one
needs the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_kept: dict[Hashable, object] = {}


def release() -> None:
    """Give up what earlier tasks left; for operators that keep nothing themselves."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The table of this key, made unless the last one kept has the same key."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]
