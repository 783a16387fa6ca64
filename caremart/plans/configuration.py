"""Settings persisted in the warehouse so that all load jobs use the same configuration."""

from __future__ import annotations

from caremart.settings import Settings
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse

# A metadata-only table. Settings are stored in its `mark`, so changes appear in the audit log.
_SETTINGS_TABLE = Table("settings", {})


def read_stored_settings(warehouse: Warehouse) -> Settings | None:
    """Return the settings of the last job that loaded the warehouse, if any."""
    settings_json = warehouse.state(_SETTINGS_TABLE).mark
    return Settings.from_json(settings_json) if settings_json else None


def resolve_settings(
    warehouse: Warehouse, requested: Settings | None, default: Settings
) -> Settings:
    """Persist and return a job's settings, in order of precedence: requested, stored, default.

    Raises:
        ValueError: If the settings would mix classic and corrected rows in the fact tables.
    """
    stored = read_stored_settings(warehouse)
    settings = requested or stored or default
    if stored and stored.corrected != settings.corrected:
        raise ValueError(
            f"{warehouse.root} is loaded under the {stored.rules} rules; "
            f"the {settings.rules} ones need a new warehouse"
        )
    if settings != stored:
        with warehouse.load(_SETTINGS_TABLE, "CONFIGURE") as load:
            load.mark = settings.to_json()
    return settings
