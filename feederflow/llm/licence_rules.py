"""Licences recognised by the order of their sentences.

Known sentences of licence texts and notices have identifiers. A document
becomes the sequence of identifiers of its sentences, and each rule is an
ordered run of identifiers that stands for one licence. Everything is a
DataFrame expression; the tables of sentences and rules are constants.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licences by the names that one-line notices give them.
_NAMES = {
    "MIT": ["the mit license", "mit license", "mit"],
    "Apache-2.0": ["the apache license version 2 0", "the apache license 2 0", "apache license 2 0", "apache 2 0"],
    "GPL-2.0-only": ["the gnu general public license version 2", "the gnu general public license v2 0", "gpl 2 0 only", "gpl 2 0"],
    "GPL-2.0-or-later": ["the gnu general public license version 2 or later", "gpl 2 0 or later"],
    "GPL-3.0-only": ["the gnu general public license version 3", "the gnu general public license v3 0", "gpl 3 0 only", "gpl 3 0"],
    "GPL-3.0-or-later": ["the gnu general public license version 3 or later", "gpl 3 0 or later"],
    "LGPL-2.1-only": ["the gnu lesser general public license version 2 1", "lgpl 2 1 only", "lgpl 2 1"],
    "LGPL-2.1-or-later": ["the gnu lesser general public license version 2 1 or later", "lgpl 2 1 or later"],
    "LGPL-3.0-only": ["the gnu lesser general public license version 3", "lgpl 3 0 only", "lgpl 3 0"],
    "LGPL-3.0-or-later": ["the gnu lesser general public license version 3 or later", "lgpl 3 0 or later"],
    "AGPL-3.0-only": ["the gnu affero general public license version 3", "agpl 3 0 only", "agpl 3 0"],
    "AGPL-3.0-or-later": ["the gnu affero general public license version 3 or later", "agpl 3 0 or later"],
    "MPL-2.0": ["the mozilla public license version 2 0", "the mozilla public license 2 0", "mpl 2 0"],
    "ISC": ["the isc license", "isc"],
    "BSD-2-Clause": ["the bsd 2 clause license", "bsd 2 clause"],
    "BSD-3-Clause": ["the bsd 3 clause license", "bsd 3 clause"],
    "CC0-1.0": ["cc0 1 0 universal", "cc0 1 0"],
    "Unlicense": ["the unlicense", "unlicense"],
    "EPL-2.0": ["the eclipse public license 2 0", "the eclipse public license version 2 0", "the eclipse public license v2 0", "the eclipse public license v 2 0"],
    "BSL-1.0": ["the boost software license version 1 0", "the boost software license 1 0"],
    "Zlib": ["the zlib license", "zlib"],
    "CC-BY-4.0": ["cc by 4 0", "a creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "a creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "a creative commons attribution noncommercial 4 0 international license"],
}
_OPENINGS = [
    "released under", "licensed under", "this project is licensed under", "this work is licensed under", "this software is licensed under",
    "this program is licensed under", "distributed under", "license", "spdx license identifier",
    "this program and the accompanying materials are made available under the terms of",
]

# The GNU licences: name, version, and the date below the title of the full text.
_GNU = {
    "GPL-2.0": ("gnu general public license", "2", "june 1991"),
    "GPL-3.0": ("gnu general public license", "3", "29 june 2007"),
    "LGPL-2.1": ("gnu lesser general public license", "2 1", "february 1999"),
    "LGPL-3.0": ("gnu lesser general public license", "3", "29 june 2007"),
    "AGPL-3.0": ("gnu affero general public license", "3", "19 november 2007"),
}


def _gnu_sentences() -> dict[str, str]:
    """Their notices, from behind the program's name, and their titles."""
    out = {}
    for licence, (name, version, date) in _GNU.items():
        short, terms = licence.lower(), f"you can redistribute it and or modify it under the terms of the {name}"
        published = "as published by the free software foundation"
        for later in (f"either version {version} of the license or at your option any later version", f"either version {version} or at your option any later version"):
            out[f"{terms} {published} {later}"] = f"{short}-or-later"
        for only in (f"{published} version {version} of the license", f"{published} version {version}", f"version {version} {published}", f"version {version} only {published}"):
            out[f"{terms} {only}"] = f"{short}-only"
        out[f"{name} version {version} {date}"] = f"{short}-title"
    return out


_ENDORSE = "used to endorse or promote products derived from this software without specific prior written permission"
_ISC = "distribute this software for any purpose with or without fee is hereby granted"

# Normalised sentence (lower case, words only) -> identifier; * stands for a
# few words that differ, such as the holder's name.
SENTENCES = {
    **{f"{opening} {name}": f"notice-{licence.lower()}" for licence, names in _NAMES.items() for name in names for opening in _OPENINGS},
    **_gnu_sentences(),
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-condition",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all copies "
    "or substantial portions of the software": "mit-condition",
    "licensed under the apache license version 2 0 the license": "apache-header",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "apache license version 2 0 january 2004": "apache-title",
    "without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "advertising",
    f"neither the name of * may be {_ENDORSE}": "no-endorsement",
    f"the name * may not be {_ENDORSE}": "no-endorsement",
    f"permission to use copy modify and or {_ISC} provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    f"permission to use copy modify and {_ISC} provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    f"permission to use copy modify and or {_ISC}": "0bsd-grant",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-header",
    "mozilla public license version 2 0": "mpl-title",
    "to the extent possible under law * waived all copyright and related or neighboring rights to *": "cc0-waiver",
    "creative commons legal code cc0 1 0 universal": "cc0-title",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "all rights reserved": "all-rights-reserved",
}

# Licence, and the identifiers that must follow one another. Where several rules
# fit, the longest one counts.
RULES = [
    *((licence, [f"notice-{licence.lower()}"]) for licence in _NAMES),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("Apache-2.0", ["apache-title"]),
    *((f"{licence}-{kind}", [f"{licence.lower()}-{kind}"]) for licence in _GNU for kind in ("only", "or-later")),
    *((f"{licence}-only", [f"{licence.lower()}-title"]) for licence in _GNU),
    # The full texts end with a notice to copy.
    *((f"{licence}-or-later", [f"{licence.lower()}-title", f"{licence.lower()}-or-later"]) for licence in _GNU),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "no-endorsement"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "advertising", "no-endorsement"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl-header"]),
    ("MPL-2.0", ["mpl-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Unlicense", ["unlicense-grant"]),
    ("LicenseRef-all-rights-reserved", ["all-rights-reserved"]),
]

# Each known sentence holds one of these, so other documents need no splitting.
HINTS = ["licen", "copyright", "permission", "redistribut", "reserved", "warranty", "advertising", "creative", "released", "distributed under", "made available under"]


def marked_sentences(text: Column) -> Column:
    """Lower-case words with single spaces, and ``|`` wherever a sentence may end.

    That is at a mark followed by white space and at every line break, since a
    line may be a notice of its own or the middle of a wrapped sentence.
    Comment marks in front of lines vanish.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.!?:;\n\r]+", " ")
    ends = F.regexp_replace(words, r" ?(?:[.!?:;]+(?=[ \n\r]|$)|[\n\r])[ .!?:;\n\r]*", "|")
    return F.regexp_replace(F.regexp_replace(ends, r"[ .!?:;]+", " "), r"\|(?:(?:dnl|rem)(?:\||(?= )) ?)+", "|")


def _pattern(sentence: str) -> str:
    """The sentence wherever it is wrapped or holds marks."""
    return "[ |]".join(r"[^ |]+(?:[ |][^ |]+){0,20}?" if word == "*" else re.escape(word) for word in sentence.split())


_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.-]*\+?\)*"
_TAG = rf"(?i:spdx-license-identifier):[ \t]*({_ID}(?: +(?:AND|OR|WITH) +{_ID})*)"


def tagged_licences(text: Column) -> Column:
    """Identifiers in the licence expressions of SPDX tags, without exceptions.

    The old names of the GNU licences, as in ``GPL-2.0+``, become today's.
    """
    joined = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), " AND "), r" +WITH +[^ ]+", "")
    named = F.filter(F.split(joined, r"[() ]+"), lambda x: ~x.isin("", "AND", "OR", "NONE", "NOASSERTION"))
    gnu = r"^([AL]?GPL-[0-9.]+)"
    return F.transform(named, lambda x: F.regexp_replace(F.regexp_replace(x, gnu + "$", "$1-only"), gnu + r"\+$", "$1-or-later"))


def recognised_licences(
    docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES, hints: list[str] = HINTS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The licences that documents state.

    Returns one row per document with a known sentence or an SPDX tag: its id,
    ``sentences`` (identifiers in text order) and ``licences`` (sorted, distinct,
    perhaps empty when a rule is incomplete). Null texts and texts without
    either have no row. Rows that repeat an id are judged one by one.
    """
    low = F.lower(F.col(text_col))
    hinted = F.lit(False)
    for hint in hints:
        hinted = hinted | low.contains(hint)
    # A list number or letter may stand in front; of two sentences the longer is tried first.
    either = "|".join(_pattern(s) for s in sorted(sentences, key=len, reverse=True))
    stated = F.regexp_extract_all(marked_sentences(F.col(text_col)), F.lit(rf"(?:^ ?|\|)(?:(?:\d+|[a-z]) )?({either})(?= ?(?:\||$))"), F.lit(1))
    known = F.create_map(*[F.lit(x) for s, name in sentences.items() if "*" not in s for x in (s, name)])

    def name_of(sentence: Column) -> Column:
        varying = [F.when(sentence.rlike(f"^(?:{_pattern(s)})$"), F.lit(name)) for s, name in sentences.items() if "*" in s]
        return F.coalesce(F.try_element_at(known, F.translate(sentence, "|", " ")), *varying)

    found = docs.where(hinted).select(F.col(id_col), stated.alias("stated"), tagged_licences(F.col(text_col)).alias("tagged"))
    found = found.where((F.size("stated") > 0) | (F.size("tagged") > 0))
    found = found.select(id_col, F.transform("stated", name_of).alias("sentences"), "tagged")
    runs = "|".join(re.escape(" ".join(run)) for _, run in sorted(rules, key=lambda rule: len(rule[1]), reverse=True))
    fitting = F.regexp_extract_all(F.concat(F.array_join("sentences", " "), F.lit(" ")), F.lit(rf"(?<![^ ])({runs}) "), F.lit(1))
    found = found.withColumn("fitting", fitting)
    hits = F.array(*[F.when(F.array_contains("fitting", " ".join(run)), F.lit(name)) for name, run in rules])
    return found.select(id_col, "sentences", F.array_sort(F.array_union(F.array_compact(hits), "tagged")).alias("licences"))
