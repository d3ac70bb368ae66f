"""Recognise licences by their sentences.

Sentences are normalised and looked up among known licence sentences. The
identifiers found, in order, are then matched against licence rules: a rule
holds when its sentences follow one another with few others between them. The
longest rule wins, so a three-clause licence is not also reported as the
two-clause one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship

ship(__name__)

#: Names by which a one-line notice refers to a licence, normalised.
NOTICE_NAMES = {
    "Apache-2.0": ("apache license version 2.0", "apache license 2.0", "apache license v2.0", "apache license v2", "apache 2.0", "apache-2.0"),
    "MIT": ("mit license", "mit"),
    "BSD-2-Clause": ("bsd 2-clause license", "simplified bsd license", "bsd-2-clause"),
    "BSD-3-Clause": ("bsd 3-clause license", "new bsd license", "modified bsd license", "bsd-3-clause"),
    "ISC": ("isc license", "isc"),
    "MPL-2.0": ("mozilla public license version 2.0", "mozilla public license v. 2.0", "mpl 2.0", "mpl-2.0"),
    "EPL-2.0": ("eclipse public license version 2.0", "eclipse public license 2.0", "epl-2.0"),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1.0", "cc0-1.0", "creative commons zero 1.0"),
    **{f"CC-{kind}-{version}": (f"cc {kind.lower()} {version}", f"cc-{kind.lower()}-{version}",
                                f"creative commons {words} {version} international license", f"creative commons {words} {version} license",
                                f"creative commons {words} {version} international", f"creative commons {words} {version}")
       for version in ("2.0", "2.5", "3.0", "4.0")
       for kind, words in (("BY", "attribution"), ("BY-SA", "attribution-sharealike"), ("BY-ND", "attribution-noderivatives"),
                           ("BY-NC", "attribution-noncommercial"), ("BY-NC-SA", "attribution-noncommercial-sharealike"),
                           ("BY-NC-ND", "attribution-noncommercial-noderivatives"))},
}

#: Versions of the GNU licences; each may hold alone, ``-only`` or ``-or-later``.
GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("1.0", "3.0")}
GNU_NAMES = [f"{kind}-{version}{end}" for kind, versions in GNU_VERSIONS.items() for version in versions for end in ("", "-only", "-or-later")]

#: Further identifiers that an SPDX tag may name.
SPDX_NAMES = """0BSD AFL-2.1 AFL-3.0 Apache-1.0 Apache-1.1 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause
    BSD-2-Clause-Patent BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSL-1.0 BUSL-1.1 bzip2-1.0.6 CC-BY-1.0 CC-BY-SA-1.0
    CC-PDDC CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0
    curl ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EUPL-1.1 EUPL-1.2 FSFAP FTL GFDL-1.1 GFDL-1.1-only GFDL-1.1-or-later GFDL-1.2 GFDL-1.2-only
    GFDL-1.2-or-later GFDL-1.3 GFDL-1.3-only GFDL-1.3-or-later HPND ICU IJG Intel IPL-1.0 JSON Libpng libtiff LPPL-1.3c MIT-0 MIT-Modern-Variant
    MPL-1.0 MPL-1.1 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-2.0 NCSA NTP ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OLDAP-2.8 OpenSSL OSL-2.1
    OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby Sleepycat SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2016 UPL-1.0
    Vim W3C WTFPL X11 Xnet Zend-2.0 Zlib zlib-acknowledgement ZPL-2.0 ZPL-2.1""".split()

#: Sentences of licence texts and headers, as they are written.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

#: GNU headers that are known by their sentence; the others are recognised by pattern alone.
GRANTS = {"GPL-2.0-or-later": "gpl2-grant", "GPL-3.0-or-later": "gpl3-grant"}

#: Ordered rules: the sentences that a licence's text or header consists of.
RULES = {
    "mit-text": ("MIT", ("mit-grant", "mit-notice")),
    "isc-text": ("ISC", ("isc-grant",)),
    "bsd-2-text": ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    "bsd-3-text": ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    "apache-header": ("Apache-2.0", ("apache-grant",)),
    "apache-full-header": ("Apache-2.0", ("apache-grant", "apache-copy")),
    "gpl-2-header": ("GPL-2.0-or-later", ("gpl2-grant",)),
    "gpl-2-full-header": ("GPL-2.0-or-later", ("gpl2-grant", "gpl-hope")),
    "gpl-3-header": ("GPL-3.0-or-later", ("gpl3-grant",)),
    "gpl-3-full-header": ("GPL-3.0-or-later", ("gpl3-grant", "gpl-hope")),
    **{f"{name.lower()}-{part}": (name, (f"grant:{name}", *more)) for name in GNU_NAMES if name not in GRANTS
       for part, more in (("header", ()), ("full-header", ("gpl-hope",)))},
    "mpl-header": ("MPL-2.0", ("mpl-grant",)),
    "unlicense-text": ("Unlicense", ("unlicense-grant",)),
    **{f"notice:{name}": (name, (f"notice:{name}",)) for name in (*NOTICE_NAMES, *GNU_NAMES, *SPDX_NAMES)},
}
RULES_BY_START: dict[str, list] = {}
for _rule in sorted(RULES.items(), key=lambda r: -len(r[1][1])):
    RULES_BY_START.setdefault(_rule[1][1][0], []).append(_rule)

#: Every known sentence holds one of these words, however it is wrapped; texts without any need no parsing.
TELLING = r"(?i)licen[sc]|permi|redistribut|warrant|unencumbered|\bunder\b"
#: What comes before the licence's name in a notice, whatever its subject.
NOTICE = re.compile(
    r"(?<!\S)(?<!not )(?<!never )(?<!longer )(?:(?:dual|multi)-?)?(?:licensed|released|distributed|published|available|provided)(?: [a-z-]+){0,3}? under "
    r"(?:either (?:of )?)?(?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:the |an? )?")
AND_ALSO = re.compile(r" ?(?:and/or|or|and|/) ?(?:under )?(?:the )?(?:terms of )?(?:the |an? )?")
GNU = (r"(?:gnu )?(?P<kind>(?:lesser |library |affero )?(?:general public license|gpl)|lgpl|agpl)(?: l?gpl| agpl)?"
       r"(?: license)?[ -]?(?:version |v\.? ?)?(?P<version>\d(?:\.\d)?)(?![\d.]*\d)(?: of the license)?")
LATER = r"(?P<end>\+|-or-later|-only| only| or (?:at your option )?(?:any )?(?:later|newer|higher|above)(?: versions?)?)?(?: at your option)?"
GNU_NAME = re.compile(GNU + LATER + r"(?: license)?(?!\S)")
#: The GNU header, which names the version before or after the foundation.
GNU_HEADER = re.compile(
    r"(?:.* )?redistribute it and/or modify it under the terms of (?:version (?P<early>\d(?:\.\d)?) of )?the (?:gnu )?"
    r"(?P<kind>(?:lesser |library |affero )?general public license)(?: version (?P<named>\d(?:\.\d)?)(?: only)?)?"
    r"(?: as published by the free software foundation)?(?: either)?(?: version (?P<version>\d(?:\.\d)?)(?: of the license)?)?"
    r"(?P<end> only| or (?:at your option )?any later version)?")
GNU_HOPE = re.compile(r"(?:.* )?distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
                      r"merchantability or fitness for a particular purpose")
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n\r]*)", re.I)
SPDX_TOKEN = re.compile(r"[^\s()]+")
SPDX_EXCEPTION = re.compile(r"\sWITH\s+[^\s()]+", re.I)
#: A stop before white space, a colon before a new clause or line, or a blank line.
BOUNDARY = re.compile(r"(?<=[.!?])(?<!\bv\.)(?=\s)|(?<=:)(?<!Identifier:)(?=\s+[A-Z0-9*(-]|\s*\n)|\n\s*\n|$")
BETWEEN = 2  # unknown sentences allowed between two of a rule

HIT = T.StructType([T.StructField("license", T.StringType()), T.StructField("rule", T.StringType()), T.StructField("start", T.IntegerType()),
                    T.StructField("stop", T.IntegerType()), T.StructField("sentences", T.ArrayType(T.StringType()))])


def normalised(sentence: str) -> str:
    """Lower case, plain words: no list marks, quotes, brackets or final stop, and one spelling of ``license``."""
    text = re.sub(r"^\s*(?:[-*#/]+|\(?\d{1,2}[.)])\s+|[\"'“”‘’`(),;:!?*#|]|//", " ", sentence.lower())
    return " ".join(text.replace("licence", "license").split()).rstrip(". ")


def sentence_table() -> dict[str, str]:
    """Normalised sentence to its identifier; sentences with inner stops are known by their first part too."""
    table = {}
    for name, text in SENTENCES.items():
        parts = [p for p in (normalised(text[a:b]) for a, b in spans(text)) if p]
        table[parts[0]] = name
    return table


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; sentences may run over line ends."""
    ends = [m.end() for m in BOUNDARY.finditer(text)]
    return [(a, b) for a, b in zip([0, *ends], ends) if text[a:b].strip()]


NOTICE_IDS = {normalised(alias): name for name, aliases in NOTICE_NAMES.items() for alias in (name, *aliases)}
#: Names that are ordinary words too need the word ``license`` or the notice's end after them.
NAME = re.compile("(?P<name>" + "|".join(re.escape(n) for n in sorted(NOTICE_IDS, key=len, reverse=True)) + r")(?P<license> license)?(?!\S)")
SPDX_IDS = {name.lower(): name for name in (*NOTICE_NAMES, *GNU_NAMES, *SPDX_NAMES)}
TABLE = sentence_table()


def gnu_name(kind: str, version: str, end: str | None) -> str | None:
    """The identifier of a GNU licence, from its name, version and what follows the version."""
    family = "LGPL" if kind.startswith(("lesser", "library", "lgpl")) else "AGPL" if kind.startswith(("affero", "agpl")) else "GPL"
    version = version if "." in version else f"{version}.0"
    if version not in GNU_VERSIONS[family]:
        return None
    return f"{family}-{version}" + ("" if not end else "-only" if end.endswith("only") else "-or-later")


def noticed(text: str) -> list[str]:
    """The licences that a normalised sentence puts something under; several may be joined by ``or`` and ``and``."""
    for notice in NOTICE.finditer(text):
        names, at = [], notice.end()
        while True:
            gnu, other = GNU_NAME.match(text, at), NAME.match(text, at)
            if gnu:
                name, at = gnu_name(gnu["kind"], gnu["version"], gnu["end"]), gnu.end()
            elif other:
                name, at = NOTICE_IDS[other["name"]], other.end()
                plain = other["name"].isalpha() and not other["license"]
                if plain and at < len(text) and not AND_ALSO.match(text, at):
                    break
            else:
                break
            names += [name] if name and name not in names else []
            more = AND_ALSO.match(text, at)
            if not more:
                break
            at = more.end()
        if names:
            return names
    return []


def tagged(expression: str) -> list[str]:
    """The licences of an SPDX expression, in order; words that no operator joins end it."""
    names, joined = [], True
    for token in SPDX_TOKEN.findall(SPDX_EXCEPTION.sub("", expression)):
        if token.upper() in ("AND", "OR"):
            joined = True
            continue
        if not joined:
            break
        token, joined = token.rstrip(".,;:*/\"'`>").lower(), False
        name = SPDX_IDS.get(token.replace("+", "-or-later")) or SPDX_IDS.get(token.rstrip("+"))
        names += [name] if name and name not in names else []
    return names


def identify(sentence: str) -> list[str]:
    """The identifiers of a known licence sentence; a notice has one for each licence that it names."""
    text = normalised(sentence)
    if text in TABLE:
        return [TABLE[text]]
    tag = SPDX_TAG.search(sentence)
    if tag:
        return [f"notice:{name}" for name in tagged(tag[1])]
    if "redistribute it" in text:
        header = GNU_HEADER.fullmatch(text)
        version = header and (header["version"] or header["named"] or header["early"])
        name = version and gnu_name(header["kind"], version, header["end"] or " only")
        if name:
            return [GRANTS.get(name, f"grant:{name}")]
    if "in the hope that" in text and GNU_HOPE.fullmatch(text):
        return ["gpl-hope"]
    return [f"notice:{name}" for name in noticed(text)] if " under " in f" {text}" else []


def identified(text: str) -> list[tuple[int, int, int, str]]:
    """(sentence number, start, end, identifier) of the known sentences, in order.

    A notice may follow a line without a final stop, so the lines of a sentence are
    tried too. They count when they hold all that the whole sentence does.
    """
    found = []
    for number, (start, end) in enumerate(spans(text)):
        sentence, lines = text[start:end], []
        names = identify(sentence)
        if "\n" in sentence:
            at = start
            for line in sentence.splitlines(keepends=True):
                lines += [(number, at, at + len(line), name) for name in identify(line)]
                at += len(line)
        whole = [(number, start, end, name) for name in names]
        found += lines if set(names) <= {line[3] for line in lines} else whole
    return found


def scan(text: str) -> list[dict]:
    """Licences of a text in order; each known sentence supports one match, of the longest rule that fits."""
    found, hits, at = identified(text), [], 0
    while at < len(found):
        step = 1
        for rule, (name, wanted) in RULES_BY_START.get(found[at][3], ()):
            run = found[at: at + len(wanted)]
            if tuple(f[3] for f in run) == wanted and all(b[0] - a[0] <= BETWEEN + 1 for a, b in zip(run, run[1:])):
                hits.append({"license": name, "rule": rule, "start": run[0][1], "stop": run[-1][2], "sentences": list(wanted)})
                step = len(wanted)
                break
        at += step
    return hits


@F.arrow_udf(T.ArrayType(HIT))
def _scanned(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("license", pa.string()), ("rule", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                               ("sentences", pa.list_(pa.string()))]))
    telling = pc.match_substring_regex(texts, TELLING)
    return pa.array([scan(text.as_py()) if may.as_py() else [] for text, may in zip(texts, telling)], kind)


def license_matches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence found: ``doc_id``, ``license``, ``rule``, ``start``, ``stop`` (characters) and ``sentences``.

    Texts without a licence, null and empty texts yield no row. Repeated rows yield
    repeated matches, and a null id is kept.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(_scanned(F.col(text).cast("string"))).alias("hit")).select("doc_id", "hit.*")
