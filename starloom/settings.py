"""Load source, target, report and Spark settings from a TOML file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from starloom.runtime import build_session
from starloom.sources.declared import Source
from starloom.sources.jdbc import JdbcStore
from starloom.sources.stores import CatalogStore, TableStore, open_target

_LOCATION_KEYS = ("path", "database", "url")


@dataclass(frozen=True)
class Warehouse:
    """Job context holding the Spark session, source, target and report parameters."""

    spark: SparkSession
    source: Source
    target: TableStore
    report_parameters: Mapping[str, Mapping[str, Any]]

    @property
    def places(self) -> tuple[SparkSession, Source, TableStore]:
        """The leading `(spark, source, target)` arguments of every job that writes output."""
        return self.spark, self.source, self.target


def open_warehouse(settings_file: Path) -> Warehouse:
    """Start a session with the file's [spark] section, and open its [source] and [target]."""
    settings = tomllib.loads(settings_file.read_text(encoding="utf-8"))
    for section in ("source", "target"):
        if sum(key in settings.get(section, {}) for key in _LOCATION_KEYS) != 1:
            raise ValueError(
                f"[{section}] needs exactly one of: {', '.join(_LOCATION_KEYS)}"
            )
    spark = build_session(settings.get("spark"))
    source, target = (
        _open_location(spark, settings[section]) for section in ("source", "target")
    )
    return Warehouse(
        spark, source, open_target(spark, target), settings.get("reports", {})
    )


def _open_location(spark: SparkSession, section: Mapping[str, Any]) -> str | TableStore:
    if "path" in section:
        return section["path"]
    if "database" in section:
        return CatalogStore(spark, section["database"])
    jdbc_kwargs = {**section, "options": dict(section.get("options", {}))}
    # Read the password from an environment variable to keep it out of the settings file.
    if env_var := jdbc_kwargs.pop("password_env", None):
        jdbc_kwargs["options"]["password"] = os.environ[env_var]
    return JdbcStore(spark, **jdbc_kwargs)
