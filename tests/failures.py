"""Fault injection helpers that fail a job at a chosen step."""

import pytest


class Stop(Exception):
    """Raised to simulate a crash."""


def fail_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    method_name: str,
    after: bool = False,
) -> None:
    """Patch a method to raise :class:`Stop` on its next call, before or after running the original."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args, **kwargs)
        raise Stop(method_name)

    monkeypatch.setattr(target, method_name, inject_failure)
