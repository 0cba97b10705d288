"""Detect PII in text and generate format-preserving surrogates."""

import hmac
import ipaddress
import string
import struct
import unicodedata
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import chain, compress, count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from mergemart.llm.batches import as_strings
from mergemart.llm.person_names import (
    BIRTH_CUES,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    STREET_ENDINGS,
    STREET_PARTICLES,
    STREET_TYPE_SUFFIXES,
    STREET_TYPE_PREFIXES,
    SYLLABLE_LETTERS,
    TITLES,
)

# After this many collisions a surrogate may grow by a character, so an exhausted value space cannot stall the search.
ATTEMPTS_PER_LENGTH = 12

_NAME_POOLS = [names.lower().split() for names in GIVEN_NAMES.values()]
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_TITLE = "|".join(TITLES.split())
_FAMILY = r"(?:O['’]|Mc|Mac)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_SECRET_LABEL = (
    """(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? ?[=:]"""
)
_SECRET_PREFIX = "AKIA|gh[pousr]_|sk-|xox[abp]-"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_AFTER, _BEFORE, _ENDING, _PARTICLE = (
    "|".join(words.split())
    for words in (
        STREET_TYPE_SUFFIXES,
        STREET_TYPE_PREFIXES,
        STREET_ENDINGS,
        STREET_PARTICLES,
    )
)
_STREET_NAME = r"\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){0,2}"
_NAMED_STREET = (
    rf"(?:{_BEFORE}|{_BEFORE.lower()}) (?:(?:{_PARTICLE}) ){{0,2}}{_STREET_NAME}"
)
_LEADING_NUMBER = r"(?<!\w|[0-9][.,-])[1-9][0-9]{0,4}[A-Za-z]?"
_TRAILING_NUMBER = r"[1-9][0-9]{0,2}[a-z]?(?!\w|[.,-][0-9])"
# Matches one component of a lowercase address: a street type, a number or a name.
_ADDRESS_PART = (
    rf"(?P<kind>(?:\b(?:{_AFTER.lower()}|{_BEFORE.lower()}|{_PARTICLE})|{_ENDING})\b)"
    rf"|(?P<number>[0-9]+)|\p{{L}}+?(?=(?:{_ENDING})?\b)"
)
_BIRTH_CUE = rf"(?i:{'|'.join(BIRTH_CUES)}):? "


class _Pattern(NamedTuple):
    """A PII regex and its prefilter. Group 1 of ``full`` is the span to replace.

    Every match of ``full`` contains a match of ``hint``, which Arrow finds much faster than Python.
    """

    kind: str
    hint: str
    full: str


# Earlier patterns take precedence when matches overlap.
_PATTERNS = (
    _Pattern(
        "email", r"\S@\S", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.){1,127}\p{L}{2,})"
    ),
    _Pattern(
        "secret",
        _SECRET_LABEL,
        rf"""{_SECRET_LABEL} ?(?:["']|(?=[^\s0-9]{{0,64}}[0-9]))([\w+/=.!#$%*-]{{7,}}[\w=])""",
    ),
    _Pattern(
        "secret",
        rf"(?:{_SECRET_PREFIX})[A-Za-z0-9-]{{16}}",
        rf"\b(?:{_SECRET_PREFIX})((?=[A-Za-z-]{{0,64}}[0-9A-Z])[A-Za-z0-9-]{{16,}})",
    ),
    _Pattern(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    ),
    _Pattern(
        "card",
        "[0-9]{4}[ -][0-9]{4,6}[ -]",
        r"(?<![\w+]|[0-9]\.)([0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
    ),
    _Pattern("card", "[0-9]{13}", r"(?<![\w+]|[0-9]\.)([0-9]{13,19})(?!\w|\.[0-9])"),
    _Pattern(
        "national_id",
        "-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w|-[0-9])",
    ),
    _Pattern(
        "ipv4",
        r"(?:\.[0-9]{1,3}){3}",
        rf"(?<!\w|[0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
    ),
    _Pattern(
        "ipv6",
        ":[0-9A-Fa-f]{1,4}:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4})(?!\w|:\w)",
    ),
    _Pattern(
        "phone",
        "[ ).-][0-9]{3}[.-][0-9]{4}",
        r"(?<!\w|[0-9]{2}[.-])((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?!\w|[.-][0-9])",
    ),
    _Pattern(
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9](?:\)?[ .-]?\(?[0-9]){6,11})(?![0-9])",
    ),
    _Pattern(
        "birth_date",
        f"{_BIRTH_CUE}[0-9]",
        rf"\b{_BIRTH_CUE}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}([./])[0-9]{{1,2}}\2[0-9]{{4}})(?![0-9])",
    ),
    _Pattern(
        "address",
        rf"[0-9]\w? (?:\S+ ){{1,3}}(?:{_AFTER})",
        rf"({_LEADING_NUMBER} {_STREET_NAME} (?:{_AFTER}))\b",
    ),
    _Pattern(
        "address",
        rf"[0-9]\w?,? (?i:{_BEFORE}) ",
        rf"({_LEADING_NUMBER},? {_NAMED_STREET})\b",
    ),
    _Pattern(
        "address",
        rf"(?i:{_BEFORE}) (?:\S+ ){{1,5}}[1-9]",
        rf"\b({_NAMED_STREET},? {_TRAILING_NUMBER})",
    ),
    _Pattern(
        "address",
        f"(?:{_ENDING}) [1-9]",
        rf"\b(\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_ENDING}) {_TRAILING_NUMBER})",
    ),
)
_PERSON_HINT = rf"(?:{_TITLE}|{_GIVEN})\.? "
_PERSON = (
    rf"\b(?:(?P<title>{_TITLE})\.? )*(?:(?P<given>{_GIVEN})\b ?)*(?:\p{{Lu}}\. )?"
    rf"(?:(?<= )(?:(?:von|van|van der|de la|di) )?(?P<family>{_FAMILY})\b)?"
)

# Kinds whose separators are only formatting. For other kinds, every character is significant.
_NUMERIC_KINDS = ("phone", "card", "national_id", "iban")


class Mention(NamedTuple):
    """An occurrence of an entity, with character offsets. ``value`` is the entity's canonical form."""

    start: int
    end: int
    kind: str
    value: str


class PiiDetector:
    """Detects PII mentions. Create one instance per task to reuse its compiled patterns."""

    def __init__(self) -> None:
        self._patterns = [
            (kind, regex.compile(pattern)) for kind, _, pattern in _PATTERNS
        ]
        self._person = regex.compile(
            rf"(?=\p{{Lu}})(?=(?:{_TITLE}|{_GIVEN})\b){_PERSON}"
        )
        self._capitalised = regex.compile(rf"\b(?:{_FAMILY}|\p{{Lu}}{{2,}})\b")

    def mentions_in_batch(self, texts: pa.Array) -> list[list[Mention]]:
        """Return the mentions in each text, running only the patterns whose prefilter matches it."""
        prefilters = [*(pattern.hint for pattern in _PATTERNS), _PERSON_HINT]
        indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, "|".join(prefilters))
        )
        candidates = texts.take(indices)
        prefilter_hits = [
            pc.match_substring_regex(candidates, prefilter).to_pylist()
            for prefilter in prefilters
        ]
        results = [[] for _ in range(len(texts))]
        for index, text, *enabled in zip(
            indices.to_pylist(), as_strings(candidates), *prefilter_hits
        ):
            results[index] = self.mentions(text, enabled)
        return results

    def mentions(
        self, text: str, enabled: Sequence[bool] = (True,) * (len(_PATTERNS) + 1)
    ) -> list[Mention]:
        """Return sorted, non-overlapping mentions. ``enabled`` has one flag per pattern, then one for names."""
        covered, results = bytearray(len(text)), []
        for kind, (start, end) in chain(
            self._patterned(text, enabled), self._names(text) if enabled[-1] else ()
        ):
            value = _canonicalize(kind, text[start:end])
            if not any(covered[start:end]) and _is_valid(kind, value):
                covered[start:end] = b"\1" * (end - start)
                results.append(Mention(start, end, kind, value))
        return sorted(results)

    def _patterned(
        self, text: str, enabled: Sequence[bool]
    ) -> Iterator[tuple[str, tuple[int, int]]]:
        for kind, pattern in compress(self._patterns, enabled):
            yield from ((kind, match.span(1)) for match in pattern.finditer(text))

    def _names(self, text: str) -> Iterator[tuple[str, tuple[int, int]]]:
        """Find names written with a title or in full, then yield every occurrence of their parts."""
        kind_by_name = {}
        for match in self._person.finditer(text):
            if match["family"]:
                kind_by_name.setdefault(match["family"].lower(), "family_name")
            if match["family"] or match["title"] or len(match.captures("given")) > 1:
                kind_by_name |= {
                    name.lower(): "given_name" for name in match.captures("given")
                }
        for word in self._capitalised.finditer(text) if kind_by_name else ():
            if kind := kind_by_name.get(word[0].lower()):
                yield kind, word.span()


def make_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate that can be linked to ``value`` only with ``secret``. Vary ``attempt`` to retry."""
    if kind == "given_name":
        return _permute_in_pool(
            secret, value, next(pool for pool in _NAME_POOLS if value in pool)
        )
    if kind == "birth_date":
        return _permute_in_pool(
            secret, value, _days_of_year(date.fromisoformat(value).year)
        )
    rng = _KeyedRandom(secret, f"{kind}\0{value}\0{attempt}")
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "family_name":
        return _generate_family_name(rng, value, extra_length)
    if kind == "address":
        return _generate_address(rng, value, extra_length)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{rng.like('a' * extra_length + address)}.{tld}"
    if kind == "ipv4":
        range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        octets = [
            rng.choose(range(256) if extra_length else range_by_width[len(octet)])
            for octet in value.split(".")
        ]
        return ".".join(map(str, octets)) + rng.like("0" * (extra_length - 3))
    value += "0" * extra_length
    if kind == "card":
        payload = value[0] + rng.like(value[1:-1])
        return payload + str(-_luhn_sum(payload + "0") % 10)
    if kind == "iban":
        account = rng.like(value[4:])
        return (
            f"{value[:2]}{98 - _iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        )
    if kind in _NUMERIC_KINDS:
        return ("0" if value[0] == "0" else rng.choose("2345678")) + rng.like(value[1:])
    if set(value) <= set(string.hexdigits + ":-"):
        return "".join(
            rng.choose("0123456789abcdef") if char.isalnum() else char for char in value
        )
    return rng.like(value)


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators and case of the original mention."""
    if kind.endswith("_name"):
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind == "birth_date":
        fields = (
            surrogate.split("-")[index].lstrip("0")
            for index in _infer_date_order(original)
        )
        return regex.sub(
            "[0-9]+", lambda match: next(fields).zfill(len(match[0])), original
        )
    if kind == "address":
        words = iter(regex.findall(r"[\p{L}\p{M}]+", original))
        return regex.sub(
            r"[\p{L}\p{M}]+",
            lambda match: _match_capitalisation(next(words), match[0]),
            surrogate,
        )
    chars = iter(surrogate)
    formatted = [
        next(chars, "") if _is_significant(kind, char) else char for char in original
    ]
    return "".join(
        [
            *(
                new.upper() if old.isupper() else new
                for old, new in zip(original, formatted)
            ),
            *chars,
        ]
    )


class _KeyedRandom:
    """A deterministic random generator seeded by a secret and a message, using HMAC in counter mode."""

    def __init__(self, secret: bytes, message: str) -> None:
        seed = hmac.digest(secret, message.encode(), "sha256")
        blocks = (hmac.digest(seed, b"%d" % counter, "sha512") for counter in count())
        self._rolls = chain.from_iterable(
            struct.unpack("<16I", block) for block in blocks
        )

    def choose(self, options: Sequence):
        return options[next(self._rolls) % len(options)]

    def like(self, template: str) -> str:
        """Replace each digit with a random digit and each letter with a random letter of the same script."""
        return "".join(self.choose(_same_category_chars(char)) for char in template)


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0].lower()


def _same_category_chars(char: str) -> str:
    if not char.isalnum():
        return char
    if char in string.digits:
        return string.digits
    if char.isascii() or _get_script(char) == "latin":
        return string.ascii_lowercase
    block = map(chr, range(ord(char) & ~0x1F, (ord(char) | 0x1F) + 1))
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(char)
    )


def _match_capitalisation(template: str, word: str) -> str:
    return word.capitalize() if template[0].isupper() else word


def _permute_in_pool(secret: bytes, value: str, pool: Sequence[str]) -> str:
    """Map ``value`` through a keyed cyclic permutation of ``pool``, which has no fixed points or collisions."""
    cycle = sorted(pool, key=lambda item: hmac.digest(secret, item.encode(), "sha256"))
    return cycle[cycle.index(value) - 1]


def _days_of_year(year: int) -> list[str]:
    days = range(date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1)
    return [date.fromordinal(day).isoformat() for day in days]


def _infer_date_order(raw_date: str) -> tuple[int, int, int]:
    """Return the field order (0 = year, 1 = month, 2 = day). Dates with slashes are month-first where possible."""
    if "-" in raw_date:
        return 0, 1, 2
    return (
        (1, 2, 0)
        if "/" in raw_date and int(raw_date.partition("/")[0]) <= 12
        else (2, 1, 0)
    )


def _generate_address(rng: _KeyedRandom, address: str, extra_length: int) -> str:
    def replace_part(part: regex.Match) -> str:
        if part["number"]:
            return rng.choose("123456789") + rng.like(part[0][1:] + "0" * extra_length)
        return part["kind"] or (
            rng.like(part[0])
            if len(part[0]) == 1
            else _generate_family_name(rng, part[0], 0)
        )

    return regex.sub(_ADDRESS_PART, replace_part, address)


def _generate_family_name(rng: _KeyedRandom, name: str, extra_length: int) -> str:
    if _get_script(name[0]) not in SYLLABLE_LETTERS:
        return rng.like(name + name[0] * extra_length)
    suffix = next(
        (suffix for suffix in GENDERED_ENDINGS.split() if name.endswith(suffix)), ""
    )
    letters = SYLLABLE_LETTERS[_get_script(name[0])]
    length = max(3, len(name) - len(suffix) + extra_length) | bool(suffix)
    return "".join(rng.choose(letters[index % 2]) for index in range(length)) + suffix


def _canonicalize(kind: str, raw: str) -> str:
    if kind == "birth_date":
        year, month, day = (
            int(field)
            for _, field in sorted(
                zip(_infer_date_order(raw), regex.split("[./-]", raw))
            )
        )
        return f"{year:04d}-{month:02d}-{day:02d}"
    return "".join(char for char in raw if _is_significant(kind, char)).lower()


def _is_significant(kind: str, char: str) -> bool:
    return kind not in _NUMERIC_KINDS or char.isalnum()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        # Accept 16 digits even if the Luhn check fails: a mistyped card number is still PII.
        return len(value) == 16 or (value[0] in "3456" and _luhn_sum(value) % 10 == 0)
    if kind == "iban":
        return _iban_remainder(value) == 1
    if parse := {"ipv6": ipaddress.IPv6Address, "birth_date": date.fromisoformat}.get(
        kind
    ):
        try:
            parse(value)
        except ValueError:
            return False
    return True


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )


def _iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
