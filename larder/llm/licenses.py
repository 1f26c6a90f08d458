"""Rule-based licence detection using only native Spark expressions, with no shuffle.

Each text is split into sentences, which are normalized and mapped to the IDs of the known licence
sentences they match. Rules are then applied in priority order and consume consecutive IDs, so
BSD-3-Clause does not also match as BSD-2-Clause, and an isolated clause does not match a licence.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# Sentence IDs for unrecognized licensing text, a negated licence grant, and all other text.
UNKNOWN, DENIAL, PROSE = "UNKNOWN", "DENIAL", "."

# Prefilter keywords. Every rule requires at least one, so texts with none can be skipped.
_CUES = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribution",
    "commons",
    "domain",
    "under",
    "terms",
)

_GRANTS = (
    r"\b(?:licensed|released|distributed|available|published|provided|redistribute it|subject)\b"
    r".{0,80}?\b(?:under|terms of)\b|\bspdx license identifier\b|^license\b"
    r"|(?<!this )\blicense$"
)
_DENIES = r"\b(?:not|never|no longer) (?:\w+ ){0,2}(?:licensed|released|distributed|available)\b"
_VERSION = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)


class _LicenseRule(NamedTuple):
    """A licence and the sequence of sentence IDs that identifies it; ``?`` marks optional IDs."""

    license: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf"{_VERSION} ?(?:version |v ?)?{digits}(?![.\d])"


def _gnu_license_patterns() -> dict[str, tuple[str, str]]:
    families = {
        "AGPL": ("(?:affero general public|agpl)", ["3.0"]),
        "GPL": ("(?:(?<!affero |lesser |library )general public|gpl)", ["2.0", "3.0"]),
        "LGPL": ("(?:(?:lesser|library) general public|lgpl)", ["2.0", "2.1", "3.0"]),
    }
    or_later = r".{0,40}\blater\b"
    return {
        f"{family}-{version}-{scope}": (
            "copyleft",
            pattern + _version_pattern(version) + lookahead,
        )
        for family, (pattern, versions) in families.items()
        for version in versions
        for scope, lookahead in (
            ("only", f"(?!{or_later})"),
            ("or-later", f"(?={or_later})"),
        )
    }


def _creative_commons_patterns() -> dict[str, tuple[str, str]]:
    elements = {
        "NC": "(?:nc|non ?commercial)",
        "ND": r"(?:nd|no ?deriv\w+)",
        "SA": "(?:sa|share ?alike)",
    }
    variants = {
        "BY": "permissive",
        "BY-NC": "restricted",
        "BY-NC-ND": "restricted",
        "BY-NC-SA": "restricted",
        "BY-ND": "restricted",
        "BY-SA": "copyleft",
    }
    patterns = {}
    for variant, category in variants.items():
        parts = [
            "(?:cc by|creative commons attribution)",
            *map(elements.get, variant.split("-")[1:]),
        ]
        for version in ("2.0", "3.0", "4.0"):
            patterns[f"CC-{variant}-{version}"] = (
                category,
                " ".join(parts) + _version_pattern(version),
            )
    return patterns


# Maps each SPDX identifier to its category and a regex for its name in a normalized grant.
_NAMES = {
    **_gnu_license_patterns(),
    **_creative_commons_patterns(),
    "Apache-2.0": ("permissive", "apache(?: software)?" + _version_pattern("2.0")),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    "BSL-1.0": ("permissive", "(?:boost software|bsl)" + _version_pattern("1.0")),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons zero)"),
    "EPL-2.0": ("copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    "GFDL-1.3-only": (
        "copyleft",
        "(?:free documentation|gfdl)" + _version_pattern("1.3"),
    ),
    "ISC": ("permissive", "(?:isc license|(?<=identifier |license |under |or )isc)"),
    "MIT": (
        "permissive",
        "(?:mit license|(?<=identifier |license |under |under the |or )mit)",
    ),
    "MPL-2.0": ("copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    "Unlicense": ("public_domain", "unlicense"),
}

# Normalized key phrases that identify sentences in licence notices and full licence texts.
_SENTENCES = {
    "COPYRIGHT": r"\bcopyright (?:c |copyright )?\d{4}",
    "RESERVED": r"\ball rights reserved\b",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice .{0,40}shall be included in all",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTS": "all advertising materials mentioning features or use of this software must",
    "BSD_CREDIT": "this product includes software developed by",
    "BSD_ENDORSE": "be used to endorse or promote products derived from this software",
    "AS_IS": r"software is provided (?:by .{0,80})?as is\b",
    "ZLIB_LIABILITY": "in no event will the authors be held liable for any damages",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "UNENCUMBERED": "free and unencumbered software released into the public domain",
    "DEDICATION": r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "BOOST_GRANT": "permission is hereby granted free of charge to any person or organization",
    "BOOST_NOTICE": "the copyright notices in the software and this entire statement",
    "APACHE2_TITLE": r"apache license version 2\.0 january 2004",
    "APACHE_TERMS": "terms and conditions for use reproduction and distribution$",
    "MPL2_TITLE": r"^mozilla public license version 2\.0$",
    "DEFINITIONS": "^definitions$",
    "MPL_CONTRIBUTOR": "contributor means each individual or legal entity that creates",
    "AGPL3_TITLE": "gnu affero general public license version 3 19 november 2007",
    "GPL2_TITLE": "gnu general public license version 2 june 1991",
    "GPL3_TITLE": "gnu general public license version 3 29 june 2007",
    "LGPL2_TITLE": "gnu library general public license version 2 june 1991",
    "LGPL21_TITLE": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL3_TITLE": "gnu lesser general public license version 3 29 june 2007",
    "GFDL13_TITLE": r"gnu free documentation license version 1\.3 3 november 2008",
    "GNU_VERBATIM": "everyone is permitted to copy and distribute verbatim copies of this license",
    "HOW_TO_APPLY": "how to (?:apply these terms to your new|use this license for your documents)",
}

# Order matters: earlier rules consume their matching sentences first.
_RULES = (
    _LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTS BSD_CREDIT? BSD_ENDORSE",
    ),
    _LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"
    ),
    _LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    _LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    _LicenseRule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    _LicenseRule("ISC", "permissive", "ISC_GRANT AS_IS"),
    _LicenseRule("Zlib", "permissive", "AS_IS ZLIB_LIABILITY ZLIB_GRANT"),
    _LicenseRule("Unlicense", "public_domain", "UNENCUMBERED DEDICATION?"),
    _LicenseRule("BSL-1.0", "permissive", "BOOST_GRANT BOOST_NOTICE"),
    _LicenseRule("Apache-2.0", "permissive", "APACHE2_TITLE APACHE_TERMS"),
    _LicenseRule("MPL-2.0", "copyleft", "MPL2_TITLE DEFINITIONS MPL_CONTRIBUTOR"),
    _LicenseRule("AGPL-3.0-only", "copyleft", "AGPL3_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("GPL-2.0-only", "copyleft", "GPL2_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("GPL-3.0-only", "copyleft", "GPL3_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("LGPL-2.0-only", "copyleft", "LGPL2_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("LGPL-2.1-only", "copyleft", "LGPL21_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("LGPL-3.0-only", "copyleft", "LGPL3_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("GFDL-1.3-only", "copyleft", "GFDL13_TITLE COPYRIGHT? GNU_VERBATIM"),
    _LicenseRule("LicenseRef-Public-Domain", "public_domain", "DEDICATION"),
)
_ALL_RIGHTS_RESERVED = _LicenseRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", "RESERVED"
)

# The first grant after a licence's "how to apply" heading is only an example, so it is ignored.
_SAMPLE_GRANT = r"HOW_TO_APPLY (?:(?:\.|COPYRIGHT|UNKNOWN) )*+GRANT:\S+"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences declared in each row's ``text``.

    Returns ``doc_id``, ``licenses`` (sorted SPDX identifiers), the most restrictive ``license`` and
    its ``category``, the ``sentence_ids`` used for rule matching, and ``n_unknown`` (the number of
    unrecognized sentences that mention a licence). "All rights reserved" is ignored when a grant
    immediately follows it. Ties between licences are broken by name, in ascending order.

    Texts with no detected licence, including null and empty texts, get an empty ``licenses`` array,
    a null ``license`` and the category 'none'. IDs are passed through and duplicate rows are
    preserved. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    lowercase_df = docs.select("doc_id", F.lower("text").alias("text"))
    has_keyword = F.greatest(*(F.col("text").contains(keyword) for keyword in _CUES))
    sentence_ids = F.transform(_normalize_sentences(F.col("text")), _identify_sentence)
    sequence = F.regexp_replace(
        F.array_join(sentence_ids, " "), r"(?<=\.)(?: \.)++", ""
    )
    # Wrap the sequence in a generator so Spark evaluates it once, however many columns use it.
    sequence = F.explode(F.array(F.when(has_keyword, sequence).otherwise("")))
    sequences_df = lowercase_df.select("doc_id", sequence.alias("sentence_ids"))

    licenses_df = sequences_df.withColumn(
        "licenses", _apply_rules(F.col("sentence_ids"))
    )
    strictest = F.array_min(
        F.transform("licenses", lambda name: F.struct(_category_rank(name), name))
    )
    strictest = strictest.cast("struct<rank: int, name: string>")
    category = F.get(F.lit(list(CATEGORIES)), F.col("strictest.rank"))
    return licenses_df.withColumn("strictest", strictest).select(
        "doc_id",
        "licenses",
        F.col("strictest.name").alias("license"),
        F.coalesce(category, F.lit("none")).alias("category"),
        "sentence_ids",
        F.regexp_count("sentence_ids", F.lit(UNKNOWN))
        .cast("bigint")
        .alias("n_unknown"),
    )


def _normalize_sentences(lowercase_text: Column) -> Column:
    """Split text into sentences, stripping comment markers, list numbering and line breaks."""
    boundary_pattern = (
        r"(?<=[.!?])(?<!\bv\.|\binc\.|\bltd\.)\s|(?<=:)[ \t]*\r?\n|\n[ \t\r#*/;%-]*+\n"
    )

    def normalize(sentence: Column) -> Column:
        standardized = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
        standardized = F.replace(standardized, F.lit("©"), F.lit(" copyright "))
        standardized = F.regexp_replace(standardized, r"(?<=\d)\+", " or later")
        without_periods = F.regexp_replace(standardized, r"(?<!\d)\.|\.(?!\d)", " ")
        return F.trim(F.regexp_replace(without_periods, r"[^\p{L}\p{N}.]+", " "))

    sentences = F.transform(F.split(lowercase_text, boundary_pattern), normalize)
    return F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}{2}"))


def _identify_sentence(sentence: Column) -> Column:
    """Return the IDs that match a sentence. A grant of a named licence becomes ``GRANT:<name>``."""
    clause_ids = (
        F.when(sentence.rlike(pattern), name) for name, pattern in _SENTENCES.items()
    )
    license_matches = (
        F.when(sentence.rlike(rf"\b{pattern}\b"), f"GRANT:{name}")
        for name, (_, pattern) in _NAMES.items()
    )
    grant_ids = F.when(sentence.rlike(_GRANTS), F.concat_ws(" ", *license_matches))
    matched_ids = F.trim(F.concat_ws(" ", *clause_ids, grant_ids))
    fallback_id = F.when(sentence.rlike(r"\blicens"), UNKNOWN).otherwise(PROSE)
    sentence_ids = F.regexp_replace(matched_ids, F.lit("^$"), fallback_id)
    return F.when(sentence.rlike(_DENIES), DENIAL).otherwise(sentence_ids)


def _apply_rules(sequence: Column) -> Column:
    """Replace rule matches with ``[licence]`` markers and return the sorted, distinct licences."""
    sequence = F.concat(
        F.lit(" "), F.regexp_replace(sequence, _SAMPLE_GRANT, PROSE), F.lit(" ")
    )
    for rule in _RULES:
        sequence = _replace_rule_matches(
            sequence, f"RESERVED? {rule.sentences}", rule.license
        )
    sequence = F.regexp_replace(sequence, r"(?:RESERVED )?GRANT:(\S+)", "[$1]")
    sequence = _replace_rule_matches(
        sequence, _ALL_RIGHTS_RESERVED.sentences, _ALL_RIGHTS_RESERVED.license
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(\S+)\]")))
    )


def _replace_rule_matches(sequence: Column, sentence_ids: str, name: str) -> Column:
    pattern = re.sub(r"(\w+)\? ", r"(?:\1 )?", f"{sentence_ids} ")
    return F.regexp_replace(sequence, f"(?<= ){pattern}", f"[{name}] ")


def _category_rank(name: Column) -> Column:
    """Return the index of a licence's category in ``CATEGORIES``."""
    categories = {
        rule.license: rule.category for rule in (*_RULES, _ALL_RIGHTS_RESERVED)
    }
    categories |= {name: category for name, (category, _) in _NAMES.items()}
    ranks = [CATEGORIES.index(category) for category in categories.values()]
    return F.map_from_arrays(F.lit(list(categories)), F.lit(ranks))[name]
