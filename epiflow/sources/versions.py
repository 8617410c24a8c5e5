"""Numbered states of data that is kept in files, switched in one step.

Writers put new files beside the old ones and then publish a small JSON document that names the files
of the new state. It appears under its number by a rename, so readers see either the whole old state or
the whole new one, and a writer that dies before the rename has changed nothing. One writer at a time is
assumed; a second one that publishes the same number fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from epiflow.workspace import file_system, note_written, remove_own

#: States that readers may still be reading when a newer one is published.
KEPT_STATES = 10


class PublishedBefore(RuntimeError):
    """Another writer has published a state of the same number."""


class Versions:
    """The states under ``root``, each one JSON object."""

    _replaced: dict[str, list[tuple[int, str]]] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self.root = spark, root.rstrip("/")

    def latest(self) -> dict:
        """The state with the highest ``number``; ``{"number": 0}`` if there is none yet."""
        fs, folder = file_system(self._spark, self.root)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        return self._read(max(numbers)) if numbers else {"number": 0}

    def _path(self, number: int) -> str:
        return f"{self.root}/{number:012d}.json"

    def _read(self, number: int) -> dict:
        fs, path = file_system(self._spark, self._path(number))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, state: dict, replaced: list[str] = ()) -> dict:
        """Make ``state``, which was changed from the latest one and still has its number, the next.

        ``replaced`` are folders that the new state no longer uses. Those that this process wrote are
        deleted when ``KEPT_STATES`` newer states have been published.
        """
        state = {**state, "number": state["number"] + 1}
        fs, path = file_system(self._spark, self._path(state["number"]))
        _, draft = file_system(self._spark, f"{self.root}/_draft-{state['number']}")
        stream = fs.create(draft, True)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise PublishedBefore(f"state {state['number']} of {self.root} was published by another writer")
        waiting = self._replaced.setdefault(self.root, [])
        waiting += [(state["number"], folder) for folder in replaced]
        while waiting and waiting[0][0] + KEPT_STATES <= state["number"]:
            remove_own(self._spark, waiting.pop(0)[1])
        return state


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder published last under ``root``, if there is one."""
    name = Versions(spark, f"{root}/versions").latest().get("folder")
    return name and f"{root}/{name}"


def publish_folder(spark: SparkSession, root: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder under ``root``, and make it the current one.

    A write that breaks off leaves a folder that nothing reads. Of several writers, the last to finish counts.
    """
    name = uuid.uuid4().hex
    write(f"{root}/{name}")
    note_written(f"{root}/{name}")
    versions = Versions(spark, f"{root}/versions")
    while True:
        state = versions.latest()
        try:
            versions.publish({"number": state["number"], "folder": name}, [f"{root}/{state['folder']}"] if "folder" in state else [])
            return f"{root}/{name}"
        except PublishedBefore:
            continue
