"""Extract the JSON data embedded in a page's scripts without rendering the page in a browser."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Also match HTML comments so that commented-out scripts are skipped.
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*+>(.*?)(?:</script|\z)"


def extract_scripts(html: Column | str) -> Column:
    """Return the concatenated contents of a page's script elements."""
    return F.array_join(
        F.regexp_extract_all(html, F.lit(_COMMENT_OR_SCRIPT), 1), "\n</script>\n"
    )


@dataclass(frozen=True)
class Feed:
    """The JSON array at `path` in the first array or object that a script assigns to `variable`."""

    variable: str = "state"
    path: str = "$"
    name_field: str = "title"
    link_field: str = "path"

    def is_in(self, scripts: Column) -> Column:
        return scripts.rlike(self._assignment)

    def entries(self, scripts: Column) -> Column:
        """Return the entries as an array of JSON strings, or null if the feed is missing or malformed."""
        # Spark's parser stops at the end of the JSON value, so trailing JavaScript is ignored.
        assigned_value = F.regexp_extract(scripts, f"(?s){self._assignment}(.*)", 1)
        json_array = F.get_json_object(assigned_value, self.path)
        return F.when(
            json_array.startswith("["), F.from_json(json_array, "array<string>")
        )

    @property
    def _assignment(self) -> str:
        return rf"(?<![\w$])\Q{self.variable}\E\s*+=\s*+(?=[\[{{])"


def get_string_field(entry: Column, field_name: str) -> Column:
    """Return a field of a JSON object if it is a string, otherwise null."""
    value = F.try_variant_get(F.try_parse_json(entry), f"$['{field_name}']", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
