"""A bounded memo for values that a worker computes again and again."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """What ``compute`` gives for each key; remembers at least the last ``size`` keys and at most twice as many.

    When ``size`` new keys have come, they become the older half, and the half before them is
    dropped.  A key that is met again moves to the newer half.  Keys longer than ``longest``
    are computed each time, so that the memory stays bounded.
    """

    def __init__(self, compute: Callable, size: int, longest: int = 64):
        super().__init__()
        self.compute, self.size, self.longest, self.older = compute, size, longest, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
