"""Match file paths against per-repository lists of glob patterns stored in a column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    transform,
    when,
)

_GLOBSTAR_REGEX = "(?:.*/)?"
_GLOB_TOKEN_REGEX = r"\*\*/|[*?]|[^*?]+"


def globs_to_regex(patterns: Column | str) -> Column:
    """Convert a non-empty array of globs to a single regular expression for ``matches_regex``.

    ``**/`` matches zero or more directories, ``*`` matches any characters within a path segment and
    ``?`` matches one such character. Everything else is literal. A pattern containing ``/`` must
    match the full path; other patterns match the file name.
    """
    alternatives = array_join(transform(patterns, _glob_to_regex), "|")
    return concat(lit(r"(?s)\A(?:"), alternatives, lit(r")\z"))


def matches_regex(path: Column | str, regex: Column | str) -> Column:
    """Return true if ``path`` matches ``regex``, which may vary by row.

    Uses ``regexp_instr``, which recompiles only when the pattern changes. ``rlike`` would compile
    it for every row.
    """
    return regexp_instr(path, regex) > 0


def _glob_to_regex(pattern: Column) -> Column:
    tokens = regexp_extract_all(pattern, lit(_GLOB_TOKEN_REGEX), 0)
    dir_prefix = when(pattern.contains("/"), "").otherwise(_GLOBSTAR_REGEX)
    return concat(dir_prefix, array_join(transform(tokens, _token_to_regex), ""))


def _token_to_regex(token: Column) -> Column:
    return (
        when(token == "**/", _GLOBSTAR_REGEX)
        .when(token == "*", "[^/]*")
        .when(token == "?", "[^/]")
        .otherwise(regexp_replace(token, r"\p{Punct}", r"\\$0"))
    )
