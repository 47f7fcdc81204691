"""The settings of one deployment, read from a TOML file such as ``bilanlake.example.toml``."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from bilanlake.functions.file_names import RAW_FOLDER
from bilanlake.sources.formats import Source
from bilanlake.sources.warehouse import NamingConfig


@dataclass(frozen=True)
class Settings:
    """Configuration for snapshot sources, storage locations and derived outputs."""

    landing: str
    warehouse: str
    sources: Sequence[Source] = ()
    raw_folder: str = RAW_FOLDER
    naming: NamingConfig = NamingConfig()
    land_as_parquet: bool = False
    keep_all_versions: bool = False
    share_tables: bool = False
    export_columns: Sequence[str] | None = None


def read_settings(path: str | Path) -> Settings:
    """Load settings from a TOML file, raising on missing or unknown keys to catch typos."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        sources = [Source(**source) for source in config.pop("sources", [])]
        naming = NamingConfig(**config.pop("naming", {}))
        settings = Settings(sources=sources, naming=naming, **config)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
    if len({source.name for source in sources}) < len(sources):
        raise ValueError(f"{path}: two sources have the same name")
    return settings
