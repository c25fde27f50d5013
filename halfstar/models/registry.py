"""Versioned storage for the serving model, with one published version at a time."""

from collections.abc import Callable
from dataclasses import dataclass

from halfstar.models.bias import BiasModel
from halfstar.sources.folder import OutputFolder
from halfstar.sources.workspace import scratch_scope


@dataclass(frozen=True)
class ModelRegistry:
    """A folder of model ``versions`` and numbered ``releases``, each pointing to a version.

    Both are immutable. A release is committed by a single rename after its version is fully
    written, so the latest release points to a complete model even if a job is interrupted.
    """

    folder: OutputFolder

    def version(self, name: str, fit: Callable[[], BiasModel]) -> BiasModel:
        """Load a version, fitting and saving it first if it does not exist."""
        versions = self.folder / "versions"
        if not (versions / name).exists():
            with scratch_scope(self.folder.spark):
                fit().save(versions, name)
        return BiasModel.load(versions, name)

    def published(self) -> str | None:
        """Return the name of the version used for scoring, or None if none is published."""
        releases = self.folder / "releases"
        release_names = releases.names()
        return (
            releases.read_json(f"{release_names[-1]}/version.json")
            if release_names
            else None
        )

    def publish(self, name: str) -> None:
        """Create a release for a saved version, unless it is already the published version."""
        if name != self.published():
            releases = self.folder / "releases"
            with releases.publishing(f"{len(releases.names()) + 1:09d}") as release:
                release.write_json("version.json", name)

    def load(self) -> BiasModel:
        """Load the published version, falling back to ``model`` in a single fit's output folder."""
        name = self.published()
        return BiasModel.load(self.folder, f"versions/{name}" if name else "model")
