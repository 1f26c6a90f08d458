"""Keyed, format-preserving surrogates for PII pseudonymization.

Each value has a *canonical* form shared by its formatting variants, and a *shape* that encodes its
format and script but not the value. Surrogates are generated from the shape and a keyed digest only.
"""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

from larder.llm.entities import (
    GIVEN_NAMES,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)

# Consonants and vowels used to generate synthetic words, keyed by Unicode script name.
_LETTERS = {
    "LATIN": ("bcdfghjklmnprstvwz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфхш", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρστφχ", "αεηιο"),
}

# Domains and an IPv6 prefix reserved for documentation, so they never reach a real recipient.
_EXAMPLE_DOMAINS = ("example.com", "example.net", "example.org")
_EXAMPLE_IPV6 = "2001:db8"

# Entity kinds whose identity does not depend on whitespace or punctuation.
_PUNCTUATED_KINDS = ("card", "iban", "national_id", "phone", "street")

# Add a character after this many collisions, since the format's value space may be exhausted.
_ATTEMPTS_PER_LENGTH = 3


def canonicalize(kind: str, value: str) -> str:
    """Normalize case and strip punctuation where they do not affect the entity's identity."""
    if kind in _PUNCTUATED_KINDS:
        value = "".join(value[pos] for pos in _identifying_positions(kind, value))
    return value if kind in ("given_name", "iban", "secret") else value.lower()


def get_shape(kind: str, value: str) -> str:
    """Return the canonical form with identifying characters masked by class placeholders."""
    value = canonicalize(kind, value)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        value = f"{local_part}@" + "".join(
            f"{label}." for label in domain.split(".")[:-2]
        )
    if kind == "secret" and all(char in string.hexdigits for char in value):
        return ("F" if value.isupper() else "f") * len(value)
    prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
    return value[:prefix_length] + "".join(
        map(_char_class_placeholder, value[prefix_length:])
    )


def match_formatting(kind: str, surrogate: str, mention: str) -> str:
    """Apply the original mention's punctuation and case to the surrogate."""
    if kind in _PUNCTUATED_KINDS:
        chars = list(mention)
        positions = _identifying_positions(kind, mention)
        for pos, char in zip(positions, surrogate):
            chars[pos] = char.upper() if mention[pos].isupper() else char
        chars[positions[-1]] += surrogate[len(positions) :]
        return "".join(chars)
    if kind == "family_name":
        return surrogate.capitalize()
    return surrogate.upper() if mention.isupper() and kind != "secret" else surrogate


@dataclass(frozen=True)
class Surrogates:
    """Generates entity digests and surrogates from a secret key."""

    key: bytes = field(repr=False)

    def digest(self, kind: str, value: str) -> bytes:
        """Return the HMAC that identifies an entity in tables. Verifying a guess requires the key."""
        return hmac.digest(
            self.key, f"{kind}:{canonicalize(kind, value)}".encode(), "sha256"
        )[:16]

    def given_names(self) -> dict[str, str]:
        """Map each name to another of the same script and gender, in a cycle so it is one-to-one."""
        replacements = {}
        for names in GIVEN_NAMES.values():
            cycle = sorted(names, key=lambda name: self.digest("given_name", name))
            replacements.update(zip(cycle, cycle[1:] + cycle[:1]))
        return replacements

    def propose(self, entity_digest: bytes, kind: str, shape: str, attempt: int) -> str:
        """Generate a candidate surrogate in canonical form. Cards and IBANs get valid checksums."""
        rng = self._draws(entity_digest, attempt)
        extra_chars = attempt // _ATTEMPTS_PER_LENGTH
        if kind == "ipv4" and extra_chars < 2:
            octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            choices = [
                range(1, 255) if extra_chars else octet_ranges[len(part)]
                for part in shape.split(".")
            ]
            return ".".join(str(values[next(rng) % len(values)]) for values in choices)
        if kind in ("ipv4", "ipv6"):
            return ":".join(
                [_EXAMPLE_IPV6, *(f"{next(rng) % 0x10000:x}" for _ in range(6))]
            )
        if kind == "email":
            return (
                _fill_shape("a" * extra_chars + shape, rng)
                + _EXAMPLE_DOMAINS[next(rng) % 3]
            )
        if kind == "card":
            body = shape[0] + _fill_shape(shape[2:] + "0" * extra_chars, rng)
            return body + str(-luhn_remainder(body + "0") % 10)
        if kind == "iban":
            country = shape[:2]
            account = _fill_shape(shape[4:] + "0" * extra_chars, rng)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        if kind == "phone":
            return str(2 + next(rng) % 8) + _fill_shape(
                shape[1:] + "0" * extra_chars, rng
            )
        if kind == "street":
            address = _fill_shape(shape + shape[-1] * extra_chars, rng)
            return re.sub("(?<![0-9])0", str(1 + next(rng) % 9), address)
        return _fill_shape(
            shape + next(filter(str.isalnum, shape), "0") * extra_chars, rng
        )

    def _draws(self, entity_digest: bytes, attempt: int) -> Iterator[int]:
        seed = hmac.digest(self.key, entity_digest + attempt.to_bytes(4), "sha256")
        for counter in count():
            block = hashlib.sha512(seed + counter.to_bytes(4)).digest()
            yield from (
                int.from_bytes(block[i : i + 4]) for i in range(0, len(block), 4)
            )


def _identifying_positions(kind: str, value: str) -> list[int]:
    if kind == "street":
        value = STREET_WORDS.sub(lambda match: " " * len(match[0]), value)
    return [pos for pos, char in enumerate(value) if char.isalnum()]


def _char_class_placeholder(char: str) -> str:
    if char.isdigit():
        return "0"
    if not char.isalpha():
        return char
    alphabet = _LETTERS.get(_unicode_script(char))
    placeholder = alphabet[1][0] if alphabet else _nearby_script_letters(char)[0]
    return placeholder.upper() if char.isupper() else placeholder


def _fill_shape(shape: str, rng: Iterator[int]) -> str:
    """Fill each placeholder with a random character of its class. Consonants and vowels alternate."""
    chars = []
    for pos, placeholder in enumerate(shape):
        if placeholder in "0fF":
            choices = string.digits if placeholder == "0" else string.hexdigits[:16]
        elif placeholder.isalpha():
            alphabet = _LETTERS.get(_unicode_script(placeholder))
            choices = (
                alphabet[pos % 2] if alphabet else _nearby_script_letters(placeholder)
            )
        else:
            choices = placeholder
        char = choices[next(rng) % len(choices)]
        chars.append(char.upper() if placeholder.isupper() else char)
    return "".join(chars)


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _nearby_script_letters(letter: str) -> str:
    """Return the same-script letters in the aligned range of 128 code points containing ``letter``."""
    start = ord(letter) & ~0x7F
    candidates = map(chr, range(start, start + 0x80))
    return "".join(
        c
        for c in candidates
        if c.isalpha() and _unicode_script(c) == _unicode_script(letter)
    )
