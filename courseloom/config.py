"""Load and validate the run configuration."""

import json
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from courseloom.plans.layouts import BUILT_IN_LAYOUTS, Layouts, parse_layout, register

_PATH_KEYS = ("database", "export_path", "site_layouts")


@dataclass(frozen=True)
class Config:
    """Sources, layouts and output paths for a run.

    database       root directory of the store
    universities   names of the sources to run; None or "all" selects all enabled sources
    layouts        built-in layouts plus the named layouts in the config file (see `parse_layout`)
    site_layouts   Parquet directory of per-source layout definitions, as written by `learn-layouts`
    """

    database: str = "data/catalogue"
    export_path: str = "data/exports"
    universities: list[str] | None = None
    layouts: Layouts = field(default_factory=BUILT_IN_LAYOUTS.copy)
    site_layouts: str | None = None

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a JSON config file, or return the defaults if it does not exist.

        If the file lists no sources, none are run. Unknown keys are ignored.
        """
        if not Path(path).exists():
            return cls()
        try:
            return cls._of(json.loads(Path(path).read_text(encoding="utf-8")))
        except ValueError as error:
            raise ValueError(f"{path} is malformed: {error}") from error

    @classmethod
    def _of(cls, raw_config: object) -> Self:
        if not (
            isinstance(raw_config, dict)
            and isinstance(raw_config.get("layouts", {}), dict)
        ):
            raise ValueError("the file and its layouts must be JSON objects")
        paths = {name: raw_config[name] for name in _PATH_KEYS if name in raw_config}
        if not all(isinstance(path, str) for path in paths.values()):
            raise ValueError(f"{', '.join(paths)} must be strings")

        layouts = BUILT_IN_LAYOUTS.copy()
        for name, layout_spec in raw_config.get("layouts", {}).items():
            layouts = register(name, parse_layout(layout_spec), layouts)
        source_names = raw_config.get("universities")
        source_names = (
            [name for name in source_names if isinstance(name, str)]
            if isinstance(source_names, list)
            else []
        )
        return cls(universities=source_names, layouts=layouts, **paths)
