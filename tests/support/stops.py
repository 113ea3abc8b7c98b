"""Fault injection for simulating a job crash during a commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from gleanhouse.sources.filesystem import Folder


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(number, published=False):
    """Raise ``Stopped`` in the n-th commit, after its data is written.

    The failure occurs just before the commit is published, or just after if ``published`` is true.
    """
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_raise(folder, name, text):
        if next(commit_counter) != number:
            return original_publish(folder, name, text)
        if published:
            original_publish(folder, name, text)
        raise Stopped("stopped on purpose")

    with patch.object(Folder, "publish_text", publish_or_raise):
        yield
