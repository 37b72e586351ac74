"""Parsing of sources and extra columns that are defined in configuration instead of code."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, INGESTION_TIME_COL, Entity, Field, Rule

SOURCE_SETTINGS = {"columns", "keys", "stamp", "partition_months"}


class ConfigError(ValueError):
    """Raised when the deployment configuration is invalid."""


def parse_entity(name: str, source_config: Mapping) -> Entity:
    """Build an entity for a new source, or extend a built-in one with extra columns.

    Each entry in ``columns`` is either a type name or a mapping of ``type``, ``raw_type``,
    ``clean`` and ``check``. The last two are SQL expressions over the row's columns that clean
    the value and then validate it. Without them, values are only cast to ``type`` and only key
    columns must be non-null. Columns added to a built-in source may be absent from the input.
    """
    base_entity = ENTITIES.get(name) or Entity(name, keys=(), fields=())
    keys = tuple(source_config.get("keys", base_entity.keys))
    extra_fields = [
        _parse_field(column, spec, is_key=column in keys, optional=name in ENTITIES)
        for column, spec in source_config.get("columns", {}).items()
    ]
    field_names = [field.name for field in (*base_entity.fields, *extra_fields)]
    if not keys or not set(keys) <= set(field_names):
        raise ConfigError(
            f"the source {name!r} is not built in, so it needs columns and keys"
        )
    if len({*field_names, INGESTION_TIME_COL}) <= len(field_names):
        raise ConfigError(f"the source {name!r} has a column twice")
    overrides = {
        key: source_config[key]
        for key in ("stamp", "partition_months")
        if key in source_config
    }
    return replace(
        base_entity, keys=keys, fields=(*base_entity.fields, *extra_fields), **overrides
    )


def validate_config_keys(section: Mapping, allowed_keys: set[str]) -> None:
    if unknown_keys := sorted(set(section) - allowed_keys):
        raise ConfigError(
            f"unknown entry {unknown_keys[0]!r}; expected one of {sorted(allowed_keys)}"
        )


def _parse_field(name: str, spec: str | Mapping, is_key: bool, optional: bool) -> Field:
    spec = {"type": spec} if isinstance(spec, str) else spec
    validate_config_keys(spec, {"type", "raw_type", "clean", "check"})
    data_type = spec.get("type", "string")
    conditions = [f"`{name}` IS NOT NULL"] * is_key + [f"({spec.get('check', 'true')})"]
    return Field(
        name,
        clean=_make_sql_rule(
            f"try_cast({spec.get('clean', f'`{name}`')} AS {data_type})"
        ),
        type=data_type,
        check=_make_sql_rule(" AND ".join(conditions)),
        raw_type=spec.get("raw_type", data_type),
        optional=optional,
    )


def _make_sql_rule(expression: str) -> Rule:
    def rule(_: Column) -> Column:
        return F.expr(expression)

    return rule
