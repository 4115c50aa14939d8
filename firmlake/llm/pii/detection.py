"""Detect mentions of people, addresses, account numbers and secrets in text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from firmlake.llm.arrays import items
from firmlake.llm.pii.checksums import is_card_number, is_iban
from firmlake.llm.pii.names import (
    FAMILY,
    GIVEN,
    HAN_FAMILY_NAMES,
    HAN_TITLES,
    KNOWN_NAMES,
    PLACE_WORDS,
    TRAILING_STREET_TYPES,
    LEADING_STREET_TYPES,
    STREET_ENDINGS,
    TITLES,
)

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
NATIONAL_ID = "national_id"
IPV4 = "ipv4"
HEX_ADDRESS = "hex_address"
STREET_ADDRESS = "street_address"
SECRET = "secret"

# Formatting characters. Mentions that differ only in these refer to the same entity.
SEPARATORS_BY_KIND = {PHONE: " ().-", CARD: " -", IBAN: " ", HEX_ADDRESS: ":-"}
# Separators, initials and particles allowed between two parts of a person's name.
NAME_CONNECTOR = r"(?:-| (?:\p{Lu}\. |(?:van|von|de|der|del|la) ){0,2}(?:[OD]['’])?)"


class Mention(NamedTuple):
    """A text span and the entity it refers to, identified by ``kind`` and normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def normalize_entity(kind: str, raw: str) -> str:
    """Return an entity's canonical form: lowercase and without separators. Secrets are returned unchanged."""
    if kind == SECRET:
        return raw
    # The dotted capital I is the only letter that gets longer when lowercased.
    return (
        "".join(filter(lambda char: char not in SEPARATORS_BY_KIND.get(kind, ""), raw))
        .replace("İ", "I")
        .lower()
    )


@dataclass(frozen=True)
class _RegexDetector:
    """Extracts the ``value`` group of ``pattern`` from texts that match ``hint``, a cheap prefilter.

    A match for a number written ``in_groups`` may run into the next word, so it is retried without trailing groups.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool] = bool
    in_groups: bool = False

    def _mention(self, match: regex.Match) -> Mention | None:
        raw, start = match["value"], match.start("value")
        separator_positions = (
            [i for i, char in enumerate(raw) if char in " -"] if self.in_groups else []
        )
        for length in (len(raw), *reversed(separator_positions)):
            value = normalize_entity(self.kind, raw[:length])
            if self.is_valid(value) and any(map(str.isalnum, value)):
                return Mention(start, start + length, self.kind, value)
        return None

    def __call__(self, text: str) -> Iterator[Mention]:
        search = regex.compile(self.pattern).search
        pos = 0
        while match := search(text, pos):
            if mention := self._mention(match):
                yield mention
            pos = mention.end if mention else match.start() + 1


class _PersonNameDetector:
    """Detects names that start with a title or known given name, then all other mentions of their parts in the text."""

    _TITLE_KINDS = {title: kind for kind, titles in TITLES.items() for title in titles}
    _TITLE = "|".join(_TITLE_KINDS)
    _GIVEN = "|".join(
        name.title() for name, (kind, _) in KNOWN_NAMES.items() if kind != FAMILY
    )
    _PART = r"(?P<part>\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?)"
    _LINK = NAME_CONNECTOR
    _NO_PLACE = rf"(?<!\b(?:{'|'.join(PLACE_WORDS)})\.?[ -])"
    _TITLED = rf"\b(?:(?P<title>{_TITLE})\.? ){{1,3}}+(?:\p{{Lu}}\. ){{0,3}}{_PART}(?:{_LINK}{_PART}){{0,2}}"
    _NAME = rf"(?:{_TITLED}|\b(?=\p{{Lu}}){_NO_PLACE}(?P<part>{_GIVEN})(?:{_LINK}{_PART}){{1,2}})\b"
    _HAN_NAME = rf"[{HAN_FAMILY_NAMES}](?={'|'.join(HAN_TITLES)})"

    hint = rf"(?:{_TITLE})\.? |(?:{_GIVEN})[ -]|{'|'.join(HAN_TITLES)}"

    def _parts(self, text: str) -> dict[str, str]:
        kind_by_part = {}
        for match in regex.finditer(self._NAME, text):
            title_kinds = {
                self._TITLE_KINDS[title] for title in match.captures("title")
            } - {GIVEN}
            *given, family = match.captures("part")
            for part, kind in [
                *((part, min(title_kinds, default=GIVEN)) for part in given),
                (family, FAMILY),
            ]:
                kind_by_part.setdefault(part, KNOWN_NAMES.get(part.lower(), (kind,))[0])
        return kind_by_part | {
            part.upper(): kind for part, kind in kind_by_part.items()
        }

    def __call__(self, text: str) -> Iterator[Mention]:
        kind_by_part = self._parts(text)
        for word in regex.finditer(r"\b\p{Lu}\p{L}++", text) if kind_by_part else ():
            if kind := kind_by_part.get(word[0]):
                yield Mention(*word.span(), kind, normalize_entity(kind, word[0]))
        for name in regex.finditer(self._HAN_NAME, text):
            yield Mention(*name.span(), FAMILY, name[0])


def _with_number_boundaries(pattern: str, prefix: str = "") -> str:
    """Wrap ``pattern`` so that it cannot match inside a longer word or number."""
    return rf"(?<![A-Za-z0-9_]|[0-9][.-]){prefix}(?P<value>{pattern})(?![A-Za-z0-9_]|[.-][0-9])"


def _with_loose_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it cannot match inside a word or decimal. Check digits resolve other ambiguities."""
    return rf"(?<![A-Za-z0-9_]|[0-9]\.)(?P<value>{pattern})(?![A-Za-z0-9_]|\.[0-9])"


_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"
_SECRET_NAME = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)["']?[ \t]*"""
# An ampersand ends a secret only when it starts the next URL query parameter.
_SECRET_VALUE = r"""(?:[^\0\s"'&]|&(?![\w.-]{1,64}+=))*[\p{L}\p{N}]"""
_TOKEN_PREFIX = "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_live_|sk-|Bearer )"
_TOKEN = r"(?=[a-z_-]{0,64}+[A-Z0-9])[\w-]{16,}+(?:\.[\w-]++)*+"
_CARD = r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}"
_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
_NATIONAL_ID = r"[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:0[1-9]|[12][0-9]|3[01])(?:0[1-9]|1[0-2])[0-9]{2}-[0-9]{4}"
_HEX_ADDRESS = (
    rf"{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}|{_HEX}{{4}}(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}}"
    rf"|{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}"
)
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_AMERICAN_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}"
_PHONE_LABEL = (
    r"(?i:t[eé]l|tlf|(?:t[eé]l[eé])?phone|telefon|teléfono|mobile?|fax)\.?:? {0,2}"
)
_HOUSE = "[0-9]{1,4}[A-Za-z]?"
_PLACE = r"\p{Lu}\p{Ll}{1,30}(?: \p{Lu}\p{Ll}{1,30})?"
_STREET_AFTER, _STREET_BEFORE, _STREET_ENDING = map(
    "|".join, (TRAILING_STREET_TYPES, LEADING_STREET_TYPES, STREET_ENDINGS)
)
_ROMANCE_STREET = rf"(?:{_STREET_BEFORE}) (?:(?:de|del|des|du|la) ){{0,2}}{_PLACE}"
_STREET_HINT = f" (?:{_STREET_AFTER}|{_STREET_BEFORE})|(?:{_STREET_ENDING}) [0-9]"
_STREET_ADDRESS = (
    rf"{_HOUSE} (?:{_PLACE} (?:{_STREET_AFTER})|{_ROMANCE_STREET})\b"
    rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_STREET_ENDING}) {_HOUSE}"
)

# Order matters: each detector's matches are masked with NUL characters before the next one runs.
_DETECTORS = (
    _RegexDetector(
        SECRET,
        "PRIVATE KEY-",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]++)-----END",
    ),
    _RegexDetector(SECRET, "://", r"://[^\s/:@]{1,256}+:(?P<value>[^\0\s/@]{1,256}+)@"),
    _RegexDetector(
        EMAIL,
        "@",
        r"(?<![\w%+-])(?P<value>[\w%+-][\w.%+-]{0,255}+@(?:[\w-]{1,63}+\.){1,9}\p{L}{2,63})",
    ),
    _RegexDetector(SECRET, _TOKEN_PREFIX, rf"\b{_TOKEN_PREFIX}(?P<value>{_TOKEN})"),
    _RegexDetector(
        SECRET,
        f"{_SECRET_NAME}[=:]",
        rf"""{_SECRET_NAME}[=:][ \t]*(["'])(?P<value>[^\0\n"']{{4,}}+)\1""",
    ),
    # An unquoted value after a colon must contain a digit, to avoid matching prose like "the secret: patience".
    _RegexDetector(
        SECRET,
        f"{_SECRET_NAME}[=:]",
        rf"{_SECRET_NAME}(?:=[ \t]*|:[ \t]*(?=[^\s0-9]{{0,256}}+[0-9]))(?P<value>{_SECRET_VALUE})",
        lambda value: len(value) >= 6,
    ),
    _RegexDetector(IBAN, _IBAN, _with_loose_boundaries(_IBAN), is_iban, in_groups=True),
    _RegexDetector(
        CARD, _CARD, _with_loose_boundaries(_CARD), is_card_number, in_groups=True
    ),
    _RegexDetector(NATIONAL_ID, _NATIONAL_ID, _with_number_boundaries(_NATIONAL_ID)),
    _RegexDetector(
        HEX_ADDRESS,
        _HEX_ADDRESS,
        _with_number_boundaries(_HEX_ADDRESS),
        lambda value: not value.isalpha(),
    ),
    _RegexDetector(IPV4, _IPV4, _with_number_boundaries(_IPV4)),
    _RegexDetector(
        PHONE,
        _AMERICAN_PHONE,
        _with_number_boundaries(_AMERICAN_PHONE, r"(?:\+?1[ .-]?)?"),
    ),
    _RegexDetector(
        PHONE,
        r"\+1",
        _with_number_boundaries(r"[0-9]{3} ?[0-9]{3} ?[0-9]{4}", r"\+1 ?"),
    ),
    _RegexDetector(
        PHONE,
        r"\+[2-9]",
        _with_number_boundaries(r"\+[2-9](?:[ ().-]{0,2}[0-9]){7,13}"),
    ),
    # Without a country code or US formatting, only a label distinguishes a phone number from other numbers.
    _RegexDetector(
        PHONE,
        rf"{_PHONE_LABEL}\(?[0-9]",
        _with_number_boundaries(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,13}", _PHONE_LABEL),
    ),
    _RegexDetector(
        STREET_ADDRESS, _STREET_HINT, _with_number_boundaries(_STREET_ADDRESS)
    ),
    _RegexDetector(
        STREET_ADDRESS,
        rf"\b(?:{_STREET_BEFORE}) ",
        _with_number_boundaries(f"{_ROMANCE_STREET},? {_HOUSE}"),
    ),
    _PersonNameDetector(),
)


def replace_mentions(text: str, replacements: Iterable[tuple[Mention, str]]) -> str:
    """Return ``text`` with each mention replaced. ``replacements`` must be sorted by position."""
    parts, pos = [], 0
    for mention, replacement in replacements:
        parts += text[pos : mention.start], replacement
        pos = mention.end
    return "".join(parts) + text[pos:]


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(items(pc.match_substring_regex(texts, pattern)))


def find_mentions(texts: pa.Array) -> dict[int, list[Mention]]:
    """Return sorted, non-overlapping mentions keyed by row index. Rows without mentions are omitted."""
    row_indices = _find_matching_rows(
        texts, "|".join(f"(?:{detector.hint})" for detector in _DETECTORS)
    )
    candidates = texts.take(row_indices)
    masked_texts = items(candidates)
    mentions_by_row = defaultdict(list)
    for detector in _DETECTORS:
        for i in _find_matching_rows(candidates, detector.hint):
            if mentions := sorted(detector(masked_texts[i])):
                mentions_by_row[int(row_indices[i])] += mentions
                masks = (
                    (mention, "\0" * (mention.end - mention.start))
                    for mention in mentions
                )
                masked_texts[i] = replace_mentions(masked_texts[i], masks)
    return {row: sorted(mentions) for row, mentions in mentions_by_row.items()}
