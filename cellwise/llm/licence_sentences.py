"""Licence recognition from the order of known licence sentences.

Each text is cut into sentences, each sentence is brought to a plain form (lower
case, words only), and the known ones are replaced by their identifiers. A
licence is recognised when its sentences occur in the order its rule lists
them; other sentences may stand between. The known sentences come from the
notices below, cut by the same expressions as the texts, so a notice always fits
its own rule. A sentence that says under which licence something is released has
many wordings, so it is known by the licence's name instead. Everything runs in
Spark's own expressions, row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.common import quoted

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_ISC_GRANT = """
Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
_BSD_NAMES = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_CLOSING = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
_APACHE_HEADER = """
you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0"""
_GNU_GRANT = """
you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{}
either version {} of the License, or (at your option) any later version."""
_GNU_COPYING = """
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""

#: The GNU licences: identifier, name, short name, version and the date in the title of the full text.
_GNU = (("GPL-2.0", "General Public License", "gpl", "2", "June 1991"),
        ("GPL-3.0", "General Public License", "gpl", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser General Public License", "lgpl", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General Public License", "lgpl", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General Public License", "agpl", "3", "19 November 2007"))

#: Licences and the sentences that must occur, in this order. A licence may have several notices.
NOTICES = (
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("BSD-2-Clause", _BSD_OPENING + "\n" + _BSD_CLOSING),
    ("BSD-3-Clause", _BSD_OPENING + "\n" + _BSD_NAMES + "\n" + _BSD_CLOSING),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", _ISC_GRANT.format("")),
    ("ISC", _ISC_GRANT.format("/or")),
    ("MIT", _MIT_GRANT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *[(f"{key}-or-later", _GNU_GRANT.format(name, stop, version))
      for key, name, _, version, _ in _GNU for stop in (",", ";")],
    *[(f"{key}-only", f"GNU {name}\nVersion {version}, {date}\n\n{_GNU_COPYING}")
      for key, name, _, version, date in _GNU],
)

_LICENCE = "licen[sc]e"
_LATER = r"(?:\+|[ -]or[ -](?:at your option )?(?:any )?later)"


def _named() -> dict[str, str]:
    """How each licence is called in plain sentences, as patterns."""
    version2, short = r"(?:version |v)?2(?:\.0)?", rf"(?= {_LICENCE}| or | and |$)"
    names = {
        "Apache-2.0": rf"apache(?: software)?(?: {_LICENCE})?[ -]{version2}",
        "BSD-2-Clause": r"(?:bsd[ -](?:2|two)[ -]clause|(?:2|two)[ -]clause bsd|simplified bsd)",
        "BSD-3-Clause": r"(?:bsd[ -](?:3|three)[ -]clause|(?:3|three)[ -]clause bsd|(?:new|modified|revised) bsd)",
        "CC0-1.0": r"(?:cc0|creative commons zero)(?:[ -](?:version |v)?1\.0)?",
        "ISC": "isc" + short,
        "MIT": "(?:mit|expat)" + short,
        "MPL-2.0": rf"(?:mozilla public {_LICENCE}|mpl)[ -]?{version2}",
    }
    for key, name, initials, version, _ in _GNU:
        called = (rf"(?:gnu )?(?:{name.lower().replace('license', _LICENCE)}|{initials})[ -]?(?:version |v)?"
                  rf"{version.replace('.', '[.]')}(?:\.0)?")
        names |= {f"{key}-only": rf"{called}(?:-only)?(?!{_LATER})", f"{key}-or-later": called + _LATER}
    for key, words in (("BY", ""), ("BY-NC", "-noncommercial"), ("BY-SA", "-sharealike"), ("BY-ND", "-noderivatives"),
                       ("BY-NC-SA", "-noncommercial-sharealike"), ("BY-NC-ND", "-noncommercial-noderivatives")):
        names[f"CC-{key}-4.0"] = rf"(?:cc|creative commons)[ -](?:{key.lower()}|attribution{words})[ -]4\.0"
    return names


#: The first licence is left out where the second, whose sentences include its own, is recognised too.
CONTAINED = {"BSD-2-Clause": "BSD-3-Clause"} | {f"{key}-only": f"{key}-or-later" for key, *_ in _GNU}

# Every known sentence has one of these words; texts without them need no cutting.
_HINTS = rf"(?i){_LICENCE}|permission|redistribut|copyright|\bunder\b|\bcc0\b"
# Signs that comments put before and after each line.
_COMMENT = r"(?m)^[ \t]*(?:(?://+|#+|/?\*+/?|--+|;+|%+|<!--|(?:rem|dnl)\b)[ \t]*)+|[ \t]+\*+/?[ \t]*$"
# A sentence ends at . ! ? : or ; before white space, or at an empty line.
_ENDS = r"[.!?:;]+(?=\s|$)|\n\s*\n"
# The full stop of these abbreviations ends no sentence when "and" follows.
_COMPANY = r"(?i)\b(inc|ltd|corp|co)\.,?\s+(?=and\b)"
# Who holds the rights may be named in these sentences.
_HOLDERS = ((r"^neither the names? of .+ nor the names of (?:its|their) contributors", "neither the name of the copyright holder "
             "nor the names of its contributors"),
            (r"^this software is provided by .+ as is and any express",
             "this software is provided by the copyright holders and contributors as is and any express"))
_RELEASED = (r"\b(?:licen[sc]ed|released|distributed|available|published|provided|covered|modify it|modified)\b"
             r"(?: \S+){0,3}? under (?:(?:the|a|either|terms|conditions|and|of) )*")
_DENIED = r"\b(?:not|never|no longer|cannot)(?: \S+)? (?:licen[sc]ed|released|distributed|available|published|provided|covered)\b"


def plain(sentence: Column) -> Column:
    """Lower-case words and numbers, one space apart; quotes and the names of holders go."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.+\-]+", " ")
    words = F.trim(F.regexp_replace(words, r"(^|\s)[.+\-]+(?=\s|$)", " "))
    for named, general in _HOLDERS:
        words = F.regexp_replace(words, named, general)
    return words


def sentences(text: Column) -> Column:
    """A text's sentences in plain form.

    They may run over several lines, as in a licence header, or take one line
    among others without a full stop before it, so the lines of a sentence
    follow it as sentences of their own.
    """
    bare = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), _COMMENT, "")
    whole = F.regexp_replace(F.regexp_replace(bare, r"(?i)\bv\.\s+(?=\d)", "v"), _COMPANY, "$1 ")
    pieces = F.split(whole, _ENDS)
    return F.flatten(F.transform(pieces, lambda piece: F.array_distinct(F.concat(
        F.array(plain(piece)), F.transform(F.split(piece, "\n"), plain)))))


def known_sentences(spark: SparkSession) -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Identifiers of the notices' sentences by plain form, and each notice's rule."""
    joined = [F.regexp_replace(F.lit(text.strip()), r"(?<!\n)\n(?!\n)", " ") for _, text in NOTICES]
    cut = spark.range(1).select(*[sentences(text).alias(str(i)) for i, text in enumerate(joined)]).first()
    ids, rules = {}, []
    for (licence, _), found in zip(NOTICES, cut):
        rules.append((licence, [ids.setdefault(words, f"{licence} {n}")
                                for n, words in enumerate(filter(None, found), 1)]))
    return ids, rules


def sentence_ids(text: Column, ids: dict[str, str]) -> Column:
    """The known sentences of a text in order, as an array of identifiers."""
    known = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])

    def identify(words: Column) -> Column:
        # One sentence may name several licences: "under the MIT licence or the Apache licence 2.0".
        named = F.array_compact(F.array(*[
            F.when(words.rlike(rf"{_RELEASED}(?:.* (?:or|and) (?:the )?)?{name}(?= |$)"), F.lit(f"under {licence}"))
            for licence, name in _named().items()]))
        return F.when(words.rlike(_RELEASED) & ~words.rlike(_DENIED), named).otherwise(F.array().cast("array<string>"))

    return F.flatten(F.transform(sentences(text), lambda words: F.concat(
        F.array_compact(F.array(F.try_element_at(known, words))), identify(words))))


def licences(found: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Names of the licences whose sentences occur in order, sorted."""
    line = F.concat(F.lit("<"), F.array_join(found, "><"), F.lit(">"))
    every = rules + [(licence, [f"under {licence}"]) for licence in _named()]
    hits = F.array_compact(F.array(*[F.when(line.like("%" + "%".join(f"<{s}>" for s in rule) + "%"), F.lit(licence))
                                     for licence, rule in every]))
    smaller = F.create_map(*[F.lit(x) for larger in CONTAINED.items() for x in larger])
    kept = F.filter(hits, lambda name: ~F.coalesce(F.array_contains(hits, F.try_element_at(smaller, name)), F.lit(False)))
    return F.array_sort(F.array_distinct(kept))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``sentences`` (known ones, in order) and ``licences``.

    Both arrays are empty for a NULL or empty text and for a text without
    licence sentences. Repeated rows are returned as often as they occur; other
    columns are ignored, whatever their names.
    """
    ids, rules = known_sentences(docs.sparkSession)
    text, none = quoted(text_col), F.array().cast("array<string>")
    scanned = docs.select(quoted(id_col).alias("id"),
                          F.when(text.rlike(_HINTS), sentence_ids(text, ids)).otherwise(none).alias("sentences"))
    return scanned.select(F.col("id").alias(id_col), "sentences",
                          F.when(F.size("sentences") > 0, licences(F.col("sentences"), rules)).otherwise(none)
                          .alias("licences"))
