"""Build and parse repository names of the form ``org/repo``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    crc32,
    encode,
    get,
    lit,
    split,
    substring_index,
)


def full_name(org: Column | str, repo: Column | str) -> Column:
    """Return ``org/repo``, or null if either part is null."""
    return concat(org, lit("/"), repo)


def is_full_repo_name(name: Column | str) -> Column:
    """Return true if the name contains the ``/`` that separates organisation and repository."""
    return contains(name, lit("/"))


def org_name(name: Column | str) -> Column:
    """Return the segment before the first ``/``, or the whole name if there is no ``/``."""
    return substring_index(name, "/", 1)


def repo_name(name: Column | str) -> Column:
    """Return the second ``/``-delimited segment, or null if there is no ``/``."""
    return get(split(name, "/", 3), 1)


def fallback_repo_id(name: Column | str) -> Column:
    """Return the low 31 bits of the name's CRC-32, for use when the real repository ID is unknown."""
    return crc32(encode(name, "UTF-8")).bitwiseAND(0x7FFFFFFF)


def format_repo_reference(name: Column | str, number: Column | str) -> Column:
    """Format a repository-scoped number as a reference such as ``org/repo#12``."""
    return concat(name, lit("#"), number)
