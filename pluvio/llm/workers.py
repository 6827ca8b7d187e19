"""Things that a Python worker makes once and keeps for its later tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

KEPT = 4
_made: dict[Hashable, Any] = {}


def per_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this process first asked for ``key``; only the
    latest few keys are kept."""
    if key not in _made:
        while len(_made) >= KEPT:
            del _made[next(iter(_made))]
        _made[key] = make()
    return _made[key]
