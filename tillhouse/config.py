"""TOML deployment configuration: lake and input locations, and their connection options."""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

from tillhouse.declarations import (
    SOURCE_SETTINGS,
    ConfigError,
    parse_entity,
    validate_config_keys,
)
from tillhouse.entities import Entity
from tillhouse.lake import ControlStore, Lake
from tillhouse.sources.inputs import Location

_LOCATION_SETTINGS = {"path", "format", "options"}


@dataclass(frozen=True)
class Deployment:
    """A lake and its input locations.

    ``sources`` maps each entity to its bronze location, including those ingested from ``landing``.
    """

    lake: Lake
    sources: Mapping[Entity, Location]
    landing: Mapping[Entity, Location]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> Self:
        return cls.from_settings(spark, tomllib.loads(Path(path).read_text()))

    @classmethod
    def from_settings(cls, spark: SparkSession, config: Mapping[str, Mapping]) -> Self:
        """Build a deployment, expanding ``${NAME}`` environment variables in option values."""
        validate_config_keys(config, {"lake", "sources", "landing", "control", "audit"})
        if "root" not in config.get("lake", {}):
            raise ConfigError("[lake] needs a root")
        validate_config_keys(config["lake"], {"root", "layers"})
        if (
            duplicate_names := config.get("sources", {}).keys()
            & config.get("landing", {}).keys()
        ):
            raise ConfigError(
                f"{duplicate_names.pop()} is under both [sources] and [landing]"
            )
        lake = Lake(spark, **config["lake"], control_store=_parse_control_store(config))
        landing = _parse_entity_locations(config.get("landing", {}))
        bronze_locations = {
            entity: Location(lake.folder("bronze", entity.name).path)
            for entity in landing
        }
        return cls(
            lake,
            _parse_entity_locations(config.get("sources", {})) | bronze_locations,
            landing,
        )

    def source(self, name: str) -> tuple[Entity, Location]:
        for entity, bronze_location in self.sources.items():
            if entity.name == name:
                return entity, bronze_location
        raise ConfigError(f"there is no [sources.{name}]")


def _parse_entity_locations(sections: Mapping[str, Mapping]) -> dict[Entity, Location]:
    return {
        parse_entity(name, section): _location(section, SOURCE_SETTINGS)
        for name, section in sections.items()
    }


def _parse_control_store(config: Mapping[str, Mapping]) -> ControlStore:
    control_config = config.get("control", {})
    audit_config = config.get("audit")
    return ControlStore(
        watermarks=(
            _location(control_config, {"write_back"}) if control_config else None
        ),
        write_back=control_config.get("write_back", False),
        audit_log=_location(audit_config, set()) if audit_config else None,
    )


def _location(section: Mapping, extra_keys: set[str]) -> Location:
    validate_config_keys(section, _LOCATION_SETTINGS | extra_keys)
    options = {
        name: _expand_env_vars(str(value))
        for name, value in section.get("options", {}).items()
    }
    return Location(
        section.get("path"), section.get("format", Location.format), options
    )


def _expand_env_vars(text: str) -> str:
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], text)
    except KeyError as missing_var:
        raise ConfigError(
            f"the environment variable {missing_var} is not set"
        ) from None
