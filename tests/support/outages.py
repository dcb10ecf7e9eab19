"""Fault injection helpers that simulate a job crashing during a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from cashloom.sources.filesystem import Folder


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def outage_at_next_commit(published: bool) -> Iterator[None]:
    """Simulate a crash once a commit's data is written, just before or just after publishing."""
    original_publish = Folder.publish_text

    def crash_on_publish(folder: Folder, name: str, text: str) -> None:
        if published:
            original_publish(folder, name, text)
        raise SimulatedCrash("made-up outage")

    with patch.object(Folder, "publish_text", crash_on_publish):
        yield
