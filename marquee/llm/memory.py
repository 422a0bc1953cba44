"""What a Python worker remembers between tasks.

Spark uses its Python workers again for the next stage, and with it their memory. Operators
that remember words do so here, one at a time: whichever comes next lets go what the last one held.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def remembered(key: Hashable, make: Callable[[], Any] = dict) -> Any:
    """What is held under ``key``; made anew, and everything else dropped, if another operator has run meanwhile."""
    if key not in _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
        _held[key] = make()
    return _held[key]
