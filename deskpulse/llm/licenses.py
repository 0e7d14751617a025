"""Licence statements in documents, recognised sentence by sentence.

Texts are cut into normalised sentences.  Each known licence sentence has an
identifier, and ordered rules name the licence that a sequence of identifiers
stands for, longest sequences first.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A version right after a licence's name.
_VERSION = r"(?:[ ,(-]*(?:version |v\.? ?)?(\d(?:\.\d)?)(?!\d))?"

#: The version of a GNU licence, before its name or later in the sentence.
_OF = r"(?:\bversion (\d(?:\.\d)?) (?:\([^()]*\) )?of the )?"
_LATER = r"(?:(?:(?!apache|boost|eclipse|mozilla|gnu|mit licen).)*?\b(?:version |v\.? ?)(\d(?:\.\d)?))?"

#: Licences that texts state by name alone, with the name before "license".
NAMED = (
    ("AFL", "academic free"),
    ("Artistic", "artistic"),
    ("BUSL", "business source"),
    ("CDDL", "common development and distribution"),
    ("ECL", "educational community"),
    ("EPL", "eclipse public"),
    ("EUPL", "european union public"),
    ("MPL", "mozilla public"),
    ("ODbL", "open database"),
    ("OFL", "open font"),
    ("OSL", "open software"),
    ("PSF", "python software foundation"),
    ("SSPL", "server side public"),
    ("UPL", "universal permissive"),
)

#: Licence sentences: an identifier, words that each such sentence contains, and
#: a pattern, both over lower-case text with single spaces and no slashes.  The
#: words are quick to look for.  A version that a pattern captures is added to
#: the identifier.  Where a pattern has ".*", its second part is looked for once,
#: after the first, so that long texts take no longer than their length asks.
SENTENCES = (
    ("apache", "apache", r"\bapache(?: software)? license" + _VERSION),
    ("apache", "apache", r"\bapache[ -](\d\.\d) license"),
    ("agpl", "gnu affero", _OF + r"\bgnu affero general public license\b" + _LATER),
    ("lgpl", "gnu l", _OF + r"\bgnu (?:lesser|library) general public license\b" + _LATER),
    ("gpl", "gnu general", _OF + r"\bgnu general public license\b" + _LATER),
    ("gfdl", "gnu free documentation", _OF + r"\bgnu free documentation license\b" + _LATER),
    ("or-later", "later", r"\bany later version\b|\bversion \d(?:\.\d)? or (?:later|newer)\b"),
    *((name.lower(), words, rf"\b{words} licen[cs]e\b" + _VERSION) for name, words in NAMED),
    ("eupl", "eupl", r"\beupl\b" + _VERSION),
    ("ms-pl", "microsoft public", r"\bmicrosoft public license\b"),
    ("wtfpl", "what the fuck you want", r"\bdo what the fuck you want to public license\b"),
    ("boost", "boost software", r"\bboost software license\b" + _VERSION),
    ("boost-grant", "any person or organization", r"\bpermission is hereby granted, free of charge, to any person or organization obtaining a copy\b"),
    ("boost-grant", "license_1_0.txt", r"\blicense_1_0\.txt\b"),
    ("mit-name", "mit license", r"\b(?:under|subject to|or|and) (?:the )?(?:terms of the )?mit license\b"),
    ("mit-grant", "permission is hereby granted", r"\bpermission is hereby granted, free of charge, to any person obtaining a copy\b"),
    ("mit-free", "furnished to do so", r"\bfurnished to do so\.?$"),
    ("mit-notice", "this permission notice", r"\babove copyright notice and this permission notice shall be included\b"),
    ("isc-grant", "permission to use, copy", r"\bpermission to use, copy, modify, and(?: or)? distribute this software for any purpose\b"),
    ("isc-free", "without fee", r"\bwith or without fee is hereby granted\.?$"),
    ("hpnd-grant", "permission to use, copy", r"\bpermission to use, copy, modify,? and distribute this software and its documentation for any purpose\b"),
    ("hpnd-free", "written agreement", r"\bwithout a written agreement is hereby granted\b"),
    ("zlib-grant", "permission is granted to anyone", r"\bpermission is granted to anyone to use this software for any purpose\b"),
    ("unlicense", "unencumbered software", r"\bfree and unencumbered software released into the public domain\b"),
    ("unlicense", "unlicense.org", r"\bunlicense\.org\b"),
    ("bsd-forms", "redistribution and use", r"\bredistribution and use in source and binary forms\b"),
    ("bsd-source", "redistributions of source", r"\bredistributions of source code must retain\b"),
    ("bsd-binary", "redistributions in binary", r"\bredistributions in binary form must reproduce\b"),
    ("bsd-advertising", "advertising materials", r"\badvertising materials mentioning features or use of this software must display\b"),
    ("bsd-endorse", "endorse or promote", r"\bneither the names? of\b.*\bendorse or promote\b"),
    ("mit-advertising", "used in advertising", r"\bshall not be used in advertising or otherwise to promote\b"),
    ("as-is", "software is provided", r"\bsoftware is provided\b.*\bas[ -]is\b"),
    ("cc0", "cc0", r"\bcc0(?:[ -](\d\.\d))?\b"),
    ("cc", "cc by", r"\bcc (by(?:-(?:nc-sa|nc-nd|nc|sa|nd))?[ -]\d\.\d)"),
    ("cc", "cc-by", r"\bcc-(by(?:-(?:nc-sa|nc-nd|nc|sa|nd))?[ -]\d\.\d)"),
    ("cc", "creative commons", r"\bcreative commons[ -](by(?:-(?:nc-sa|nc-nd|nc|sa|nd))?[ -]\d\.\d)"),
    ("cc", "creative commons", r"\bcreative commons (attribution(?:[ -](?:non-?commercial|share ?alike|no ?deriv(?:ative)?s))*(?: (?:license )?\d\.\d)?)"),
    ("spdx", "spdx-license", r"\bspdx-license-identifier: ?\(*([a-z0-9.+-]+(?:\)* (?:or|and|with) \(*[a-z0-9.+-]+)*)"),
    ("reserved", "rights reserved", r"\ball rights reserved\b"),
)

#: Licences by their sequence of sentences.  The first rule that fits at a
#: sentence wins; {} stands for the version of its first sentence.
RULES = (
    (("bsd-forms", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse", "as-is"), "BSD-4-Clause"),
    (("bsd-forms", "bsd-source", "bsd-binary", "bsd-endorse", "as-is"), "BSD-3-Clause"),
    (("bsd-forms", "bsd-source", "bsd-binary", "as-is"), "BSD-2-Clause"),
    (("mit-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is"), "NCSA"),
    (("mit-grant", "mit-notice", "as-is", "mit-advertising"), "X11"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-free", "mit-notice"), "MIT"),
    (("mit-grant", "mit-free"), "MIT-0"),
    (("isc-grant", "isc-free"), "0BSD"),
    (("hpnd-grant", "hpnd-free"), "PostgreSQL"),
    (("agpl", "or-later"), "AGPL-{}-or-later"),
    (("lgpl", "or-later"), "LGPL-{}-or-later"),
    (("gpl", "or-later"), "GPL-{}-or-later"),
    (("gfdl", "or-later"), "GFDL-{}-or-later"),
    (("isc-grant",), "ISC"),
    (("hpnd-grant",), "HPND"),
    (("mit-grant",), "MIT"),
    (("mit-name",), "MIT"),
    (("zlib-grant",), "Zlib"),
    (("unlicense",), "Unlicense"),
    (("boost-grant",), "BSL-1.0"),
    (("boost",), "BSL-{}"),
    (("apache",), "Apache-{}"),
    (("agpl",), "AGPL-{}"),
    (("lgpl",), "LGPL-{}"),
    (("gpl",), "GPL-{}"),
    (("gfdl",), "GFDL-{}"),
    *(((name.lower(),), name + "-{}") for name, _ in NAMED),
    (("ms-pl",), "MS-PL"),
    (("wtfpl",), "WTFPL"),
    (("cc0",), "CC0-{}"),
    (("cc",), "CC-{}"),
    (("spdx",), "{}"),
    (("reserved",), "all-rights-reserved"),
)

#: Parts of Creative Commons names, and their short forms.
_SHORT = (("attribution", "by"), (r"non-?commercial", "nc"), (r"share ?alike", "sa"), (r"no ?deriv(?:ative)?s", "nd"), (" license", ""))

_KNOWN = [(name, words, [re.compile(part) for part in pattern.split(".*")]) for name, words, pattern in SENTENCES]
_MARKS = str.maketrans(dict.fromkeys("*#/|\"'`“”‘’", " "))
#: Comment marks that are only such at the start of a line.
_LINE_MARKS = re.compile(r"\n[^\S\n]*(?:--+|;+|%+|>+)(?=\s)")
#: How the sentences after a licence's name speak of it.
_REFERS = re.compile(r"\b(?:the|this)(?: above)? licen[cs]e\b|\.(?:com|org) licenses\b|license\.org\b")

#: What stands before a licence that a sentence says does not apply.
_DENIED = re.compile(
    r"\b(?:not|never|no longer) (?:(?:made )?(?:available|covered|distributed|licensed|offered|provided|published|released) )?"
    r"(?:(?:under|by|subject to) )?(?:the )?(?:terms of (?:the )?)?$"
)
_DENIAL_CHARS = 80


def flatten(text: str) -> str:
    """Lower-case text with comment marks and line breaks removed."""
    return " ".join(_LINE_MARKS.sub("\n", text.lower()).translate(_MARKS).split())


def sentences(flat: str) -> list[str]:
    """The sentences of a flattened text; a version stays with the name before it."""
    return re.split(r"(?<!identifier)(?<!\bv)(?<![.;:!?])[.;:!?]+ (?!(?:either )?(?:version\b|v\.? ?\d))", flat)


def _version(name: str, match: re.Match) -> str:
    """What a pattern captured, with the parts of Creative Commons names in their short form."""
    version = next(filter(None, match.groups()), "")
    if name == "cc":
        for part, short in _SHORT:
            version = re.sub(part, short, version)
    return version.rstrip(".")


def _matches(parts: list[re.Pattern], sentence: str) -> list[re.Match]:
    """Where a known sentence's pattern fits, licences that are denied left in."""
    if len(parts) == 1:
        return list(parts[0].finditer(sentence))
    first = parts[0].search(sentence)
    return [first] if first and parts[1].search(sentence, first.end()) else []


def identify(text: str) -> tuple[list[tuple[str, str]], int]:
    """Known licence sentences in order with their versions, and the number of unknown ones.

    A sentence that states several licences is listed once for each.  One that
    says a licence does not apply is known, but not listed.
    """
    flat = flatten(text)
    known = [(name, words, parts) for name, words, parts in _KNOWN if words in flat]
    found, unknown = [], 0
    for sentence in sentences(flat) if known or "licen" in flat else []:
        matches = sorted(
            (m.start(), name, _version(name, m))
            for name, words, parts in known
            if words in sentence
            for m in _matches(parts, sentence)
        )
        found += [
            (name, version)
            for start, name, version in matches
            if not _DENIED.search(sentence[max(0, start - _DENIAL_CHARS) : start])
        ]
        unknown += not matches and "licen" in sentence and not (found and _REFERS.search(sentence))
    return found, unknown


def _spelled(version: str) -> list[str]:
    """Versions and SPDX expressions in their usual spelling, one per licence."""
    usual = {"APACHE": "Apache", "ZLIB": "Zlib", "CLAUSE": "Clause", "UNLICENSE": "Unlicense"}
    usual |= {"ONLY": "only", "OR": "or", "LATER": "later"}
    parts = re.split(r"\)* (?:OR|AND) \(*", version.upper())
    return [re.sub("[A-Z]+", lambda m: usual.get(m[0], m[0]), p).replace(" ", "-") or "any" for p in parts]


def apply_rules(found: list[tuple[str, str]]) -> list[str]:
    """Licences that a sequence of identified sentences states, in order, once each.

    A licence named without a version is the one named with a version, if any is.
    """
    names = tuple(name for name, _ in found)
    licenses: list[str] = []
    at = 0
    while at < len(found):
        rule = next(((sequence, name) for sequence, name in RULES if names[at : at + len(sequence)] == sequence), None)
        if rule:
            licenses += [rule[1].format(version) for version in _spelled(found[at][1])]
        at += len(rule[0]) if rule else 1
    versioned = {name.split("-")[0] for name in licenses if not name.endswith("-any")}
    return [n for n in dict.fromkeys(licenses) if not n.endswith("-any") or n.split("-")[0] not in versioned]


def license_statements(text: Column) -> Column:
    """A struct of ``licenses``, ``sentences`` (identifiers) and ``unknown`` per text.

    ``unknown`` counts sentences that speak of a licence but are not known.
    NULL and empty texts have no statements.
    """

    @F.arrow_udf("licenses array<string>, sentences array<string>, unknown int")
    def scan(texts: pa.Array) -> pa.Array:
        found = [identify(t) if t else ([], 0) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([apply_rules(f) for f, _ in found], pa.list_(pa.string())),
                pa.array([["-".join(filter(None, s)) for s in f] for f, _ in found], pa.list_(pa.string())),
                pa.array([n for _, n in found], pa.int32()),
            ],
            names=["licenses", "sentences", "unknown"],
        )

    return scan(text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and the fields of ``license_statements``."""
    return docs.select(F.col(id_col), license_statements(F.col(text_col)).alias("found")).select(id_col, "found.*")
