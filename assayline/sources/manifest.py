"""JSON manifests that define each source's landing path, layout and data quality rules.

``defaults`` apply to every entry in ``sources``; each entry has the fields of ``Source``.
The two manifests in ``manifests/`` describe the standard feeds and serve as templates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cache
from importlib import resources

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from assayline.quality.rules import Action, Rule
from assayline.sources.files import HadoopFileSystem


class ManifestError(Exception):
    """Raised when a manifest is missing, malformed or incomplete."""


@dataclass(frozen=True)
class Layout:
    """The column order for the files of a source that match the SQL ``condition``."""

    condition: str
    cells: list[str]


@dataclass(frozen=True)
class Source:
    """Configuration for one feed.

    ``path`` is a file or directory, either absolute or relative to the landing directory.
    ``schema`` is DDL that maps fields by position, and ``options`` are passed to Spark's reader.

    With ``multi_line``, fields may contain line breaks and each file is read by one task; without
    it, large files are read in splits and such a field fails the job. With ``carriage_returns``,
    lines may end in CRLF or LF, and a trailing CR in the last field is treated as part of the line
    ending. For the index registry, ``benchmark`` names the index to compare the others against.
    """

    name: str
    path: str
    schema: str
    format: str = "csv"
    header: bool = True
    delimiter: str = ","
    multi_line: bool = True
    carriage_returns: bool = True
    benchmark: str | None = None
    options: dict[str, str | bool] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    layouts: tuple[Layout, ...] = ()

    def location(self, landing_dir: str) -> str:
        is_absolute = self.path.startswith("/") or ":/" in self.path
        return self.path if is_absolute else f"{landing_dir.rstrip('/')}/{self.path}"


Manifest = dict[str, Source]


def read_default_manifest_text(job: str) -> str:
    """Return the JSON text of the bundled manifest for the ``market`` or ``retail`` job."""
    return (resources.files(__package__) / "manifests" / f"{job}.json").read_text(
        "utf-8"
    )


@cache
def standard_manifest(job: str) -> Manifest:
    """Return the bundled manifest for the ``market`` or ``retail`` job."""
    return _parse_manifest(read_default_manifest_text(job))


def load_manifest(spark: SparkSession, job: str, path: str | None) -> Manifest:
    """Load a job's manifest from any Hadoop file system, or the bundled one if no path is given."""
    if path is None:
        return standard_manifest(job)
    try:
        manifest = _parse_manifest(HadoopFileSystem(spark, path).read_text(path))
    except (Py4JJavaError, AttributeError, KeyError, TypeError, ValueError) as error:
        raise ManifestError(f"Cannot read the manifest {path}.") from error
    missing = sorted(standard_manifest(job).keys() - manifest.keys())
    if missing:
        raise ManifestError(
            f"The manifest {path} lacks the sources {', '.join(missing)}."
        )
    return manifest


def _parse_manifest(text: str) -> Manifest:
    document = json.loads(text)
    defaults = document.get("defaults", {})
    return {
        name: _source(name, defaults, entry)
        for name, entry in document["sources"].items()
    }


def _source(name: str, defaults: dict, entry: dict) -> Source:
    config = (
        defaults
        | entry
        | {"options": defaults.get("options", {}) | entry.get("options", {})}
    )
    rules = tuple(
        Rule(rule["name"], rule["condition"], Action(rule["action"]))
        for rule in config.get("rules", ())
    )
    layouts = tuple(Layout(**layout) for layout in config.get("layouts", ()))
    return Source(name=name, **(config | {"rules": rules, "layouts": layouts}))
