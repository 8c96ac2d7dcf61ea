"""Fault injection helpers that simulate job crashes at critical points."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from fleetframe.sources.files import Location


@contextmanager
def stop_before_publishing(path_part: str) -> Iterator[None]:
    """Inject a failure between writing and publishing a path containing ``path_part``, and expect the block to raise."""
    original_publish = Location.publish_as

    def publish_or_fail(staged: Location, target: Location) -> None:
        if path_part in target.path:
            raise InterruptedError("stopped by the test")
        original_publish(staged, target)

    with mock.patch.object(Location, "publish_as", publish_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def delete_last_checkpoint_commits(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing output and committing the batch."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
