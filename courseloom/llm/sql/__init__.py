"""What some queries return, stated a second time in DuckDB SQL. The tests compare the two."""

from importlib.resources import files


def sql_for(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
