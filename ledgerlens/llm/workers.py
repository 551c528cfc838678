"""State that a Python worker keeps between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

_HOLDER = "ledgerlens_llm_worker_state"


def worker_state(key: str, build: Callable[[], Any]) -> Any:
    """The value of ``key`` in this worker process, built on first use.

    Functions shipped by value get fresh module globals in every task; what
    is dear to build (vocabularies, caches) is therefore kept on a module of
    the process.  ``key`` must name everything the value depends on.
    """
    state = sys.modules.setdefault(_HOLDER, ModuleType(_HOLDER)).__dict__
    if key not in state:
        state[key] = build()
    return state[key]
