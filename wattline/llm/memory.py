"""What a Python worker keeps from one task to the next.

Workers live on after a stage.  Tokenizers and the words they remember are kept for the
next task of the same operator and let go when the worker turns to another one.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_KEPT: dict[tuple[str, Hashable], object] = {}


def kept(operator: str, key: Hashable, make: Callable[[], T]) -> T:
    """The worker's value for an operator and a key, made on first use."""
    make_room(operator)
    if (operator, key) not in _KEPT:
        _KEPT[operator, key] = make()
    return _KEPT[operator, key]


def make_room(operator: str) -> None:
    """Let go of what all other operators keep."""
    for name in [n for n in _KEPT if n[0] != operator]:
        del _KEPT[name]
