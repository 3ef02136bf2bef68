"""The manifest that commits each run of an output folder by listing everything that is active after it.

Manifest paths are built from the run number, two digits per level, as in ``_manifests/00/00/05/12.json``. Finding the
latest takes four short directory listings regardless of the number of runs, and no pointer file has to be overwritten.
"""

import json
import re
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from flawtrail import storage

RUN_NAME_PATTERN = re.compile("run-([0-9]{8})")
_LEVEL_NAME_PATTERN = re.compile(r"[0-9]{2}(\.json)?")
# Versions that predate manifests marked each finished run with this file.
_LEGACY_COMPLETION_MARKER = "_COMPLETE"


class KeyedFile(NamedTuple):
    """A data file of a keyed table, with its minimum and maximum sort key and its row count."""

    name: str
    low: int
    high: int
    rows: int


class Layer(NamedTuple):
    """The part of an output that one run wrote to subfolder ``name``. In a keyed table, only ``files`` are active."""

    run: int
    name: str
    files: tuple[KeyedFile, ...] | None = None

    def folder(self, root: str) -> str:
        """Return the layer's folder path."""
        return f"{get_run_folder(root, self.run)}/{self.name}"

    def paths(self, root: str) -> list[str]:
        """Return the paths to read: the listed files, or the whole folder if ``files`` is None."""
        return (
            [self.folder(root)]
            if self.files is None
            else [f"{self.folder(root)}/{file.name}" for file in self.files]
        )


@dataclass(frozen=True)
class Manifest:
    """The layers of each output after a run, newest first. Run 0 is the initial empty state."""

    run: int = 0
    outputs: dict[str, list[Layer]] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, root: str) -> "Manifest":
        """Load the manifest of the last finished run. Raise ``ValueError`` if the folder predates manifests."""
        if not (run := get_last_finished_run(spark, root)):
            _check_no_legacy_layout(spark, root)
            return cls()
        outputs = json.loads(storage.read_text(spark, _get_manifest_path(root, run)))
        return cls(
            run,
            {
                name: [_parse_layer(**layer) for layer in layers]
                for name, layers in outputs.items()
            },
        )

    def publish(self, spark: SparkSession, root: str) -> None:
        """Commit the run by writing its manifest atomically."""
        outputs = {
            name: [layer._asdict() for layer in layers]
            for name, layers in self.outputs.items()
        }
        temp_path = f"{get_run_folder(root, self.run)}/_manifest"
        storage.write_text_atomically(
            spark, json.dumps(outputs), temp_path, _get_manifest_path(root, self.run)
        )

    def layers(self, name: str) -> list[Layer]:
        """Return the layers of an output, or an empty list if it has never been written."""
        return self.outputs.get(name, [])

    def written_in(self, name: str) -> int:
        """Return the number of the last run that wrote to an output, or 0."""
        return max((layer.run for layer in self.layers(name)), default=0)


def get_run_folder(root: str, run: int) -> str:
    """Return the path of a run's subfolder."""
    return f"{root}/run-{run:08d}"


def get_last_finished_run(spark: SparkSession, root: str) -> int:
    """Return the run number of the latest manifest in a folder, or 0."""
    return int(_find_latest_run_digits(spark, f"{root}/_manifests") or 0)


def _check_no_legacy_layout(spark: SparkSession, root: str) -> None:
    """Reject a legacy folder. It would read as empty, and after another run its history would be listed as obsolete."""
    for name in filter(
        RUN_NAME_PATTERN.fullmatch, storage.list_child_names(spark, str(root))
    ):
        if storage.exists(spark, f"{root}/{name}/{_LEGACY_COMPLETION_MARKER}"):
            raise ValueError(
                f"{root} was written by a version without manifests. Use a new folder; 'restore' takes a history over."
            )


def _get_manifest_path(root: str, run: int) -> str:
    return f"{root}/_manifests/{'/'.join(re.findall('..', f'{run:08d}'))}.json"


def _find_latest_run_digits(spark: SparkSession, folder: str) -> str | None:
    """Find the latest manifest's run digits, backtracking past subfolders left empty by an interrupted job."""
    for name in sorted(
        filter(_LEVEL_NAME_PATTERN.fullmatch, storage.list_child_names(spark, folder)),
        reverse=True,
    ):
        remaining_digits = (
            ""
            if name.endswith(".json")
            else _find_latest_run_digits(spark, f"{folder}/{name}")
        )
        if remaining_digits is not None:
            return name[:2] + remaining_digits
    return None


def _parse_layer(run: int, name: str, files: list[list] | None) -> Layer:
    return Layer(
        run, name, None if files is None else tuple(KeyedFile(*file) for file in files)
    )
