"""Fault injection for simulating a job failure between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tenantry.sources.storage import HadoopFolder


@contextmanager
def stopped_at(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` successful commits to ``table``, then fail the next one and assert that the job raises."""
    original_create_text = HadoopFolder.create_text
    committed_versions = []

    def create_text_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/_versions"):
            if len(committed_versions) == after:
                raise OSError("stopped by the test")
            committed_versions.append(name)
        original_create_text(folder, name, text)

    with mock.patch.object(
        HadoopFolder, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="stopped by the test"):
        yield
