"""What a Python process keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_kept: dict = {}


def kept(make: Callable[..., T], *arguments: Hashable) -> T:
    """``make(*arguments)``, made once and kept until something else is asked for.

    A process so holds one vocabulary or store of words at a time, not those of every
    operator that it ever worked for.
    """
    key = make, arguments
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make(*arguments)
    return _kept[key]
