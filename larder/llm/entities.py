"""Detect PII and secrets in text using regular expressions, checksums and name lists."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Common given names by script and gender, used both for detection and as replacements.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Aisha Alice Amanda Amelia Angela Anna Barbara Camille Carmen Caroline Catherine Charlotte "
        "Christine Claire Claudia Elena Elizabeth Emily Emma Fatima Giulia Hannah Ingrid Isabel "
        "Jane Jennifer Jessica Julia Karen Katarzyna Laura Linda Lisa Lucía Margaret Maria María "
        "Marie Mary Melissa Michelle Monika Nancy Natalia Nicole Olga Olivia Patricia Priya Rachel "
        "Rebecca Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Bob Brian Carlos "
        "Charles Christopher Daniel David Diego Edward Francisco François George Giovanni Hans "
        "Henry Hiroshi Ivan Jacques James Jason Javier John José Joseph Juan Jürgen Kevin Klaus "
        "Luis Marco Matthew Michael Miguel Mohammed Nicolas Oliver Omar Pablo Patrick Paul Pedro "
        "Peter Pierre Piotr Rahul Richard Robert Samuel Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
_ALL_GIVEN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)

# Honorifics that precede a name.
_TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora "
    "господин госпожа κυρία κύριος"
).split()

# Phrases that introduce a name, even one that does not start with a known given name.
_INTRODUCTIONS = (
    "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут|"
    "(?:First|Full|Last) [Nn]ame:|Surname:"
)

# Street types by position: after the street name, before it, or attached as a suffix.
_TRAILING_STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace"
)
_LEADING_STREET_TYPES = (
    "[Aa]venida|[Aa]venue|[Bb]oulevard|[Cc]alle|[Cc]hemin|[Pp]aseo|[Rr]ue"
)
_STREET_ENDING = "allee|gasse|platz|straße|strasse|weg"
_PARTICLES = "de|del|des|du|la|las|los"

# Non-identifying parts of an address, preserved when the address is replaced.
STREET_WORDS = re.compile(
    rf"(?:\b(?:{_TRAILING_STREET_TYPES}|{_LEADING_STREET_TYPES}|{_PARTICLES})|{_STREET_ENDING})\b"
)

# Gendered suffixes of family names and patronymics, preserved when the stem is replaced.
_GENDERED_ENDING = re.compile(
    r"(?<=\w\w)(?:[ое]вич|[ое]вна|[оеё]ва?|ина?|ский|ская|ος|ου|ης|sk[ia]|ová)$"
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_PROPER_NOUN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{2,24}"
_ROMANCE_STREET = rf"(?:{_LEADING_STREET_TYPES})(?: (?:{_PARTICLES})){{0,2}}(?:[ -]{_PROPER_NOUN}){{1,3}}"
_NAME_PREFIXES = "|".join([_INTRODUCTIONS, *_TITLES, *sorted(_ALL_GIVEN_NAMES)])
_NAME_PREFILTER = rf"(?:{_NAME_PREFIXES})\.?[ -](?:v[ao]n |[A-Z]|[^\x00-\x7F])"
_KEY_PREFILTER = "PRIVATE KEY|eyJ|Bearer "
_STREET_PREFILTER = (
    rf"[0-9][a-zA-Z]?,? (?:[A-ZÀ-Þ]|{_LEADING_STREET_TYPES})|[a-zß-ÿ],? [0-9]"
)
_WORD_PATTERN = re.compile(r"\b[^\W\d_]++\b")
_NEXT_NAME_PATTERN = re.compile(r"(?: (?:[A-Z]\. |O'|van |von )?|-)([^\W\d_]{2,}+)\b")
_MAX_NAME_WORDS = 3


class Mention(NamedTuple):
    """The character span and type of a detected entity."""

    start: int
    end: int
    kind: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum of a card number modulo 10, which is 0 for a valid number."""
    terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_card(value: str) -> bool:
    """Check for a card number. Mistyped numbers are still PII, so any 16 digits are accepted."""
    digits = re.sub(r"\D", "", value)
    return len(digits) == 16 or (digits[0] in "23456" and luhn_remainder(digits) == 0)


def _has_digit(value: str) -> bool:
    return any(map(str.isdigit, value))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(str.isdigit, value)) >= 3


class _Detector(NamedTuple):
    """A regex-based detector. The last capture group of ``pattern`` holds the detected value.

    ``cue`` is a cheap RE2 prefilter that matches within every match of ``pattern``.
    """

    kind: str
    cue: str
    pattern: str
    accepts: Callable[[str], object] = bool


# Earlier detectors take precedence when matches overlap.
_DETECTORS = (
    _Detector(
        "secret",
        _KEY_PREFILTER,
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/]++(?:\s++[A-Za-z0-9+/]++)*+)[=\s]*+-----END",
    ),
    _Detector("secret", _KEY_PREFILTER, r"(?a)(?<![\w-])eyJ((?:[\w-]++\.){2}[\w-]++)"),
    _Detector("secret", _KEY_PREFILTER, r"(?a)\bBearer ([\w+/~-]{20,}+)", _has_digit),
    _Detector(
        "secret", "@", r"://[^\s/:@]*+:([^\s/@]++)@", re.compile(r"[^\W_]").search
    ),
    _Detector(
        "email", "@", r"(?<![\w.+-])([\w.+-]++@[\w-]++(?:\.[\w-]++)*\.[^\W\d_]{2,})"
    ),
    _Detector(
        "secret",
        "[:=]",
        r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""
        r"([a-z0-9_+/~-]{8,}+(?:\.[a-z0-9_-]{8,}+)*+)",
        lambda value: len(value) >= 20 or _has_digit(value),
    ),
    _Detector("secret", '"', r'"([0-9a-fA-F]{32,}+)"'),
    _Detector(
        "secret",
        "AKIA|[_-]",
        r"\b(?:AKIA|gh[opsu]_|xox[abp]-|sk-|[ps]k_live_)([A-Za-z0-9-]{16,}+)",
        lambda value: value.isupper() or _has_digit(value),
    ),
    _Detector(
        "iban",
        "[0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        lambda value: iban_remainder(value.replace(" ", "")) == 1,
    ),
    _Detector(
        "card",
        "[0-9]",
        r"(?<![\w+])(?<![0-9]\.)([0-9]{4}"
        r"(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))(?![0-9])",
        _is_card,
    ),
    _Detector(
        "ipv4",
        "[0-9]",
        rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?![0-9]|\.[0-9])",
    ),
    _Detector(
        "ipv6",
        "[:=]",
        r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])",
        _is_ipv6,
    ),
    _Detector(
        "national_id", "[0-9]", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"
    ),
    _Detector(
        "phone",
        "[0-9]",
        r"(?<![\w+])((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
    ),
    _Detector(
        "phone",
        "[0-9]",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
        r"((?:\([0-9]{1,4}\) ?)?[0-9]{1,12}+(?:[ .-][0-9]{2,8}+){0,4})(?![0-9])",
        lambda value: 7 <= sum(map(str.isdigit, value)) <= 13,
    ),
    _Detector(
        "street",
        _STREET_PREFILTER,
        rf"\b([0-9]{{1,5}}[a-zA-Z]?(?: {_PROPER_NOUN}){{1,3}} (?:{_TRAILING_STREET_TYPES})"
        rf"|[0-9]{{1,4}},? {_ROMANCE_STREET}"
        rf"|(?:{_ROMANCE_STREET},?|{_PROPER_NOUN}(?:{_STREET_ENDING})) [0-9]{{1,3}}[a-z]?)\b",
    ),
)

PREFILTERS = (*dict.fromkeys(detector.cue for detector in _DETECTORS), _NAME_PREFILTER)


def find_mentions(text: str, prefilters: tuple[str, ...] = PREFILTERS) -> list[Mention]:
    """Return sorted, non-overlapping mentions. ``prefilters`` may omit any that do not match."""
    candidates = [
        Mention(*match.span(1), detector.kind)
        for detector in _DETECTORS
        if detector.cue in prefilters
        for match in re.finditer(detector.pattern, text)
        if detector.accepts(match[1])
    ]
    if _NAME_PREFILTER in prefilters:
        candidates.extend(_find_name_mentions(text))
    covered_mask, mentions = bytearray(len(text)), []
    for start, end, kind in candidates:
        if 1 not in covered_mask[start:end]:
            covered_mask[start:end] = b"\x01" * (end - start)
            mentions.append(Mention(start, end, kind))
    return sorted(mentions)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield all occurrences of words found in a full name or after a title or introduction."""
    words = list(_WORD_PATTERN.finditer(text))
    name_words = set()
    for introduction in re.finditer(rf"\b(?:{_INTRODUCTIONS})", text):
        name_words.update(_extract_name_words(text, introduction.end()))
    for word in words:
        if word[0] in _ALL_GIVEN_NAMES and (
            next_words := _extract_name_words(text, word.end())
        ):
            name_words.update([word[0], *next_words])
        elif word[0] in _TITLES:
            name_words.update(
                _extract_name_words(text, word.end() + text.startswith(".", word.end()))
            )
    for word in words:
        if word[0] in name_words and word[0] not in _TITLES:
            if word[0] in _ALL_GIVEN_NAMES:
                yield Mention(*word.span(), "given_name")
            else:
                stem = _GENDERED_ENDING.sub("", word[0])
                yield Mention(word.start(), word.start() + len(stem), "family_name")


def _extract_name_words(text: str, position: int) -> list[str]:
    """Return up to ``_MAX_NAME_WORDS`` capitalized words that follow ``position``."""
    words = []
    while len(words) < _MAX_NAME_WORDS and (
        match := _NEXT_NAME_PATTERN.match(text, position)
    ):
        if not match[1][0].isupper() or match[1].isupper():
            break
        words.append(match[1])
        position = match.end()
    return words
