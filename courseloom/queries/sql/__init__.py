"""What the queries return, stated a second time in DuckDB SQL. The tests compare the two.

NAME.sql belongs to the query of that name and reads the input tables by their names. `$NAME` in a
file stands for another file as a subquery. The queries that parse markup or learn have no SQL.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """One self-contained statement."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda used: f"({get_sql(used[1])})", text)
