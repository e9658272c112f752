"""Deployment configuration: lakehouse settings and data sources."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from string import Template
from typing import Any

from tillhouse.schemas import COLLECTION_SCHEMAS
from tillhouse.settings import Settings
from tillhouse.sources.documents import DocumentStore, FolderStore, MongoStore
from tillhouse.sources.topics import Broker, FolderBroker, KafkaBroker

# All other top-level keys are passed to ``Settings``.
_CONFIG_SECTIONS = ("landing", "till_exports", "documents", "topics", "spark")


@dataclass(frozen=True)
class Deployment:
    """The contents of a TOML file such as ``conf/cluster.toml``.

    Paths and connector options may hold ``${environment}``, ``${catalog}`` and the names of environment variables.
    A source's are filled in only when it is used, so a job needs just the secrets of its own source.
    """

    settings: Settings
    sections: Mapping[str, Mapping[str, Any]]

    @classmethod
    def load(
        cls,
        path: str | Path,
        environment: str | None = None,
        catalog: str | None = None,
    ) -> Deployment:
        """Read a configuration file. ``environment`` and ``catalog`` override the values in the file."""
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        sections = {
            section: raw_config.pop(section)
            for section in _CONFIG_SECTIONS
            if section in raw_config
        }
        overrides = {"environment": environment, "catalog": catalog}
        settings = Settings(
            **raw_config | {name: value for name, value in overrides.items() if value}
        )
        return cls(
            replace(settings, root=_substitute_variables(settings.root, settings)),
            sections,
        )

    def spark_conf(self) -> dict[str, str]:
        """Return the Spark session settings that extend or override the library defaults."""
        return self._all_filled(self.sections.get("spark", {}))

    def landing(self) -> dict[str, str]:
        """Return the landing directory for each CSV entity."""
        return self._all_filled(self._section("landing"))

    def till_exports(self) -> str | None:
        """Return the directory of point-of-sale JSON exports, if configured."""
        return self._all_filled(self.sections.get("till_exports", {})).get("folder")

    def collections(self) -> list[str]:
        """Return the names of the collections to snapshot."""
        return list(self._section("documents").get("collections", COLLECTION_SCHEMAS))

    def documents(self) -> DocumentStore:
        """Return a file-based document store if ``folder`` is configured, otherwise a MongoDB store."""
        section = self._section("documents")
        if "folder" in section:
            return FolderStore(_substitute_variables(section["folder"], self.settings))
        return MongoStore(self._all_filled(section["mongodb"]))

    def broker(self) -> Broker:
        """Return a file-based broker if ``folder`` is configured, otherwise a Kafka broker."""
        section = self._section("topics")
        if "folder" in section:
            return FolderBroker(
                _substitute_variables(section["folder"], self.settings),
                self.settings.batch_bytes,
            )
        return KafkaBroker(
            self._all_filled(section["kafka"]),
            self._all_filled(section.get("names", {})),
        )

    def _section(self, name: str) -> Mapping[str, Any]:
        if name not in self.sections:
            raise ValueError(f"the configuration has no [{name}] section")
        return self.sections[name]

    def _all_filled(self, options: Mapping[str, Any]) -> dict[str, str]:
        return {
            name: _substitute_variables(str(value), self.settings)
            for name, value in options.items()
        }


def _substitute_variables(text: str, settings: Settings) -> str:
    try:
        return Template(text).substitute(
            os.environ, environment=settings.environment, catalog=settings.catalog
        )
    except KeyError as exc:
        raise ValueError(
            f"the configuration uses the environment variable {exc}, which is not set"
        ) from None
