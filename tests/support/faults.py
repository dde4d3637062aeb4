"""Fault injection helpers that make a job fail at a specific point."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest

from webcorpus.sources.filesystem import Location

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def version_file_suffix(table: str, version: int) -> str:
    """Return the path suffix of the file that commits a table version."""
    return f"/{table}/_versions/{version:08d}.json"


def fail_on_file_create(*file_suffixes: str) -> AbstractContextManager:
    """Make jobs fail just before creating a matching version or checkpoint file. Data files are left in place."""
    original_create = Location.create

    def create_or_fail(location: Location, text: str) -> None:
        if location.path.endswith(file_suffixes):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_create(location, text)

    return patch.object(Location, "create", create_or_fail)


@contextmanager
def stopped_before_creating(file_suffix: str) -> Iterator[None]:
    """Inject a failure just before a matching file is created, and assert that the block raises it."""
    with fail_on_file_create(file_suffix), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def expect_failure_before_commit(table: str, version: int) -> AbstractContextManager:
    """Inject and expect a failure after a table version's data is written but before it is committed."""
    return stopped_before_creating(version_file_suffix(table, version))
