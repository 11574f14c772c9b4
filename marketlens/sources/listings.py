"""Versioned manifests that list the data folders of each warehouse table. Writing the next version commits a change."""

import copy
import json
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from marketlens.sources import files

_PUBLISH_LOCK = threading.Lock()


class ManifestStore:
    """Stores manifests in one folder, sharded 100 per subfolder so that finding the latest needs no full listing."""

    def __init__(self, spark: SparkSession, folder: str, first: dict):
        self._spark = spark
        self._folder = folder
        self._newest = {"number": 0, **first}

    def newest(self) -> dict:
        """Return the latest manifest. Manifests are immutable, so the cache is valid until the next version exists."""
        version = self._newest["number"]
        if version == 0 or files.exists(self._spark, self._path(version + 1)):
            for shard_dir in self._shelves_newest_first():
                if name := files.last_match(self._spark, f"{shard_dir}/*.json"):
                    self._newest = json.loads(
                        files.read_text(self._spark, f"{shard_dir}/{name}")
                    )
                    break
        return self._newest

    def update(self, apply_changes: Callable[[dict], None]) -> None:
        """Commit a new manifest version, unless ``apply_changes`` leaves the manifest unchanged.

        Uses optimistic concurrency: the update is retried if another application commits that version first.
        """
        with _PUBLISH_LOCK:
            while True:
                current_manifest = self.newest()
                base_manifest = current_manifest | {
                    "number": current_manifest["number"] + 1
                }
                apply_changes(new_manifest := copy.deepcopy(base_manifest))
                if new_manifest == base_manifest:
                    return
                if files.create_text(
                    self._spark,
                    self._path(new_manifest["number"]),
                    text := json.dumps(new_manifest),
                ):
                    self._newest = json.loads(text)
                    return

    def superseded(self) -> list[str]:
        """Return the paths of all manifests except the latest."""
        shard_dirs = self._shelves_newest_first()
        paths = (
            f"{shard_dir}/{name}"
            for shard_dir in shard_dirs
            for name in files.matches(self._spark, f"{shard_dir}/*.json")
        )
        return sorted(paths)[:-1]

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version // 10_000:08d}/{version // 100 % 100:02d}/{version:012d}.json"

    def _shelves_newest_first(self) -> Iterator[str]:
        for outer_dir in reversed(files.list_subfolders(self._spark, self._folder)):
            for inner_dir in reversed(
                files.list_subfolders(self._spark, f"{self._folder}/{outer_dir}")
            ):
                yield f"{self._folder}/{outer_dir}/{inner_dir}"
