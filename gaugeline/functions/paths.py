"""POSIX path manipulation on string columns, without file system access."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    concat,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

from gaugeline.functions.columns import ColumnOrName, as_column

# Characters that common file systems forbid in a filename.
_FORBIDDEN_CHARS_PATTERN = r'[\\/:*?"<>|]'
MAX_FILENAME_BYTES = 255


def _descend(folders: Column, part: Column) -> Column:
    can_go_up = (part == "..") & (try_element_at(folders, lit(-1)) != "..")
    return when(can_go_up, F.slice(folders, 1, size(folders) - 1)).otherwise(
        array_append(folders, part)
    )


def normalize_path(path: ColumnOrName) -> Column:
    """Collapse ``.`` and ``..`` segments and remove repeated or trailing slashes."""
    path = as_column(path)
    parts = array_remove(array_remove(split(path, "/"), ""), ".")
    collapsed = array_join(
        aggregate(parts, expr("CAST(array() AS array<string>)"), _descend), "/"
    )
    absolute = regexp_replace(collapsed, r"^(\.\.(/|\z))*", "/")
    return when(path.startswith("/"), absolute).otherwise(
        regexp_replace(collapsed, r"^\z", ".")
    )


def resolve_path(base_dir: ColumnOrName, path: ColumnOrName) -> Column:
    """Resolve ``path`` against ``base_dir``. An absolute path ignores ``base_dir``; an empty path returns null."""
    base_dir = as_column(base_dir)
    path = as_column(path)
    joined = when(path.startswith("/") | (base_dir == ""), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return when(path != "", normalize_path(joined))


def parent_dir(path: ColumnOrName) -> Column:
    """Return the path up to and including the last slash."""
    return regexp_replace(path, r"[^/]+\z", "")


def sanitize_filename(text: ColumnOrName) -> Column:
    """Replace characters that are forbidden in filenames with underscores."""
    return regexp_replace(text, _FORBIDDEN_CHARS_PATTERN, "_")


def shorten_filename(name: Column) -> Column:
    """Replace the middle of a filename with a hash if the name exceeds ``MAX_FILENAME_BYTES``."""
    shortened = concat(substring(name, 1, 40), md5(name), substring(name, -10, 10))
    return when(octet_length(name) <= MAX_FILENAME_BYTES, name).otherwise(shortened)


def storable_name(text: ColumnOrName) -> Column:
    """Return a sanitized, length-limited filename with no control characters that Spark won't treat as hidden."""
    return shorten_filename(
        regexp_replace(
            regexp_replace(sanitize_filename(text), r"\p{Cntrl}", "_"), "^(?=[._])", "-"
        )
    )


def to_safe_relative_path(path: ColumnOrName) -> Column:
    """Convert an untrusted path to a sanitized relative path that cannot escape its base directory."""
    parts = array_remove(split(normalize_path(concat(lit("/"), path)), "/"), "")
    return array_join(transform(parts, storable_name), "/")
