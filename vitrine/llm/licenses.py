"""Recognising licences by their sentences.

Texts are cut into sentences, which are normalised (case, comment signs, punctuation, white
space). Known licence sentences have identifiers; a rule is an ordered sequence of
identifiers. Rules are tried in order, the most specific first, on the identifiers found in a
text, and each identifier serves one rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import text as t

#: Licence sentences in normalised form, by identifier. {v} stands for a version number, {name} for
#: the name of someone, up to NAME_WORDS words.
SENTENCES = {
    "mit-grant": "permission is hereby granted, free of charge, to any person obtaining a copy of"
                 " this software and associated documentation files (the software), to deal in the"
                 " software without restriction, including without limitation the rights to use,"
                 " copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
                 " software, and to permit persons to whom the software is furnished to do so,"
                 " subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all"
                  " copies or substantial portions of the software",
    "isc-grant": "permission to use, copy, modify, and/or distribute this software for any purpose"
                 " with or without fee is hereby granted, provided that the above copyright notice"
                 " and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms, with or without modification,"
                 " are permitted provided that the following conditions are met",
    "bsd-endorse": "neither the name of {name} nor the names of its contributors may"
                   " be used to endorse or promote products derived from this software without"
                   " specific prior written permission",
    "mit-name": "released under the mit license",
    "mit-name-2": "licensed under the mit license",
    "apache-name": "licensed under the apache license, version {v}",
    "apache-name-2": "licensed under the apache license, version {v} (the license)",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gpl-name": "this work is licensed under the gnu general public license, version {v}",
    "lgpl-name": "this work is licensed under the gnu lesser general public license, version {v}",
    "agpl-name": "this work is licensed under the gnu affero general public license, version {v}",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license,"
                 " v. {v}",
    "cc-by-nc": "licensed under cc by-nc {v}",
    "cc-by-sa": "licensed under cc by-sa {v}",
    "cc-by": "licensed under cc by {v}",
    "cc-zero": "licensed under cc0 {v}",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose, including"
                  " commercial applications, and to alter it and redistribute it freely, subject to"
                  " the following restrictions",
    "boost-grant": "permission is hereby granted, free of charge, to any person or organization"
                   " obtaining a copy of the software and accompanying documentation covered by this"
                   " license",
}
#: The GNU licences, whose file headers differ in their name and in what they call the work.
GNU = {"GPL": "general", "LGPL": "lesser general", "AGPL": "affero general"}
SENTENCES |= {
    f"{licence} {work}": f"this {work} is free software: you can redistribute it and/or modify it under"
                         f" the terms of the gnu {called} public license as published by the free"
                         " software foundation, either version {v} of the license, or (at your option)"
                         " any later version"
    for licence, called in GNU.items() for work in ("program", "library", "file")}
#: Licences by the sentences that make them, in order; the first rule that fits is taken.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("Apache-{v}", ["apache-name-2", "apache-comply"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-name-2"]),
    ("Apache-{v}", ["apache-name"]),
    ("Apache-{v}", ["apache-name-2"]),
    *((f"{licence}-{{v}}-or-later", [f"{licence} {work}"]) for licence in GNU
      for work in ("program", "library", "file")),
    ("GPL-{v}", ["gpl-name"]),
    ("LGPL-{v}", ["lgpl-name"]),
    ("AGPL-{v}", ["agpl-name"]),
    ("MPL-{v}", ["mpl-terms"]),
    ("CC-BY-NC-{v}", ["cc-by-nc"]),
    ("CC-BY-SA-{v}", ["cc-by-sa"]),
    ("CC-BY-{v}", ["cc-by"]),
    ("CC0-{v}", ["cc-zero"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
]
#: What licences are called, in a notice ("available under the ...") or as a line of its own.
NAMES = {
    "MIT": ["mit license", "mit license (mit)", "mit"],
    "Apache-{v}": ["apache license, version {v}", "apache license {v}", "apache {v}"],
    "Apache-2.0": ["apache-2.0 license", "apache-2.0"],
    "GPL-{v}": ["gnu general public license, version {v}", "gnu general public license {v}",
                "gnu gpl version {v}", "gnu gpl {v}", "gpl version {v}", "gpl {v}"],
    "GPL-3": ["gplv3", "gnu gplv3"],
    "GPL-2": ["gplv2", "gnu gplv2"],
    "LGPL-{v}": ["gnu lesser general public license, version {v}",
                 "gnu lesser general public license {v}", "gnu lgpl {v}", "lgpl {v}"],
    "AGPL-{v}": ["gnu affero general public license, version {v}",
                 "gnu affero general public license {v}", "gnu agpl {v}", "agpl {v}"],
    "MPL-{v}": ["mozilla public license, version {v}", "mozilla public license {v}", "mpl {v}"],
    "BSD-3-Clause": ["bsd 3-clause license", "3-clause bsd license", "new bsd license"],
    "BSD-2-Clause": ["bsd 2-clause license", "2-clause bsd license", "simplified bsd license"],
    "ISC": ["isc license"],
    "CC-BY-NC-{v}": ["cc by-nc {v}", "creative commons attribution-noncommercial {v}"],
    "CC-BY-SA-{v}": ["cc by-sa {v}", "creative commons attribution-sharealike {v}"],
    "CC-BY-{v}": ["cc by {v}", "creative commons attribution {v}"],
    "CC-BY-NC-SA-{v}": ["cc by-nc-sa {v}", "creative commons attribution-noncommercial-sharealike {v}"],
    "CC0-{v}": ["cc0 {v}"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license", "zlib/libpng license"],
    "BSL-{v}": ["boost software license, version {v}", "boost software license {v}"],
    "EPL-{v}": ["eclipse public license, version {v}", "eclipse public license {v}",
                "eclipse public license v. {v}"],
}
#: Words that begin a notice, whatever leads up to them in the sentence.
GRANTS = ("licensed", "released", "distributed", "available", "published")
#: In the words before a notice, these say that it grants nothing.
DENIALS = {"he", "she", "who", "not", "never", "isn't", "wasn't", "aren't", "cannot", "longer"}
RULES += [("{v}", ["spdx"]), *((licence, [f"{licence} notice"]) for licence in NAMES)]
#: A line with a mere name counts unless the text states that licence in another way.
TITLES = {f"{licence} title": licence for licence in NAMES}
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:\s*({SPDX_ID}(?:\s+(?:OR|AND|WITH)\s+{SPDX_ID})*)", re.I)
SPDX_PART = re.compile(r"(WITH\s+)?([A-Za-z0-9][A-Za-z0-9.+-]*)", re.I)
#: Every notice holds one of these, so a text without them has none.
ANCHORS = ("licens", "permission", "redistribution", "unencumbered", "under", "gpl", "apache", "mit",
           "cc0", "cc by", "mpl")
#: Signs that may surround a word: punctuation, quotation marks and those that open comments.
AROUND = "\"'“”‘’`.,;:!?()[]<>#/*%-"
WORD = re.compile(r"\S+")
VERSION = re.compile(r"v?[0-9]+(\.[0-9]+)*")
#: Stands after the version in the title of a whole licence text.
DATE = re.compile(r",?[ \t]+([0-9]{1,2} )?[A-Z][a-z]{2,8} [0-9]{4}[ \t]*(\n|$)")
NAME_WORDS = 12


def normal(word: str) -> str:
    """A word in lower case without the signs around it; a mere comment sign is empty."""
    return word.strip(AROUND).lower()


def sentence_tree() -> dict:
    """The known sentences as a tree of words. The key None holds the identifier at an end."""
    tree: dict = {}
    notices = [(f"{licence} notice", f"{grant} under {the}{called}") for licence, names in NAMES.items()
               for called in names for grant in GRANTS for the in ("", "a ", "the ", "the terms of the ")]
    titles = [(f"{licence} title", the + called) for licence, names in NAMES.items()
              for called in names if "license" in called for the in ("", "the ")]
    for name, sentence in [*SENTENCES.items(), *notices, *titles]:
        node = tree
        for word in sentence.split(" "):
            node = node.setdefault(word if word in ("{v}", "{name}") else normal(word), {})
        node.setdefault(None, name)
    return tree


TREE = sentence_tree()


def known_sentences(text: str) -> Iterator[tuple[str, str, int, int]]:
    """``(identifier, version, start, end)`` of each known sentence, in order. It must begin the
    text or a line, or follow the end of a sentence; of two that fit, the longer counts. Other
    words may lead up to one of GRANTS. A title must fill its line."""
    lowered = text.lower()
    if not any(anchor in lowered for anchor in ANCHORS):
        return
    words = [(word, m.start(), m.end()) for m in WORD.finditer(text) if (word := normal(m[0]))]
    i, granted = 0, True
    while i < len(words):
        found = None
        gap = text[words[i - 1][2] - 1:words[i][1]] if i else "\n"
        begins = "\n" in gap or gap[0] in ".!?:;"
        granted = (granted or begins) and words[i][0] not in DENIALS
        if words[i][0].startswith("spdx-license") and (stated := SPDX.match(text, words[i][1])):
            for part in SPDX_PART.finditer(text, *stated.span(1)):
                if not part[1] and part[2].upper() not in ("OR", "AND"):
                    yield "spdx", part[2].rstrip(".-"), words[i][1], part.end()
        if words[i][0] in TREE and (begins or granted and words[i][0] in GRANTS):
            node, k, version = TREE, i, ""
            while k < len(words):
                word = words[k][0]
                if word in node:
                    node = node[word]
                elif "{v}" in node and VERSION.fullmatch(word):
                    node, version = node["{v}"], word.lstrip("v")
                elif "{name}" in node:
                    node = node["{name}"]
                    k = next((j for j in range(k, min(k + NAME_WORDS, len(words)))
                              if words[j][0] in node), len(words))
                    continue
                else:
                    break
                k += 1
                end = words[k - 1][2]
                after = text[end:words[k][1]] if k < len(words) else "\n"
                if None in node and (node[None] not in TITLES or "\n" in after or DATE.match(text, end)):
                    found = node[None], version, words[i][1], words[k - 1][2], k
        if found:
            yield found[:4]
        i = found[4] if found else i + 1


def match_rules(sentences: list[tuple[str, str, int, int]]) -> list[tuple]:
    """``(licence, sentences, start, end)`` for each rule that fits, by start. The sentences of
    a rule need not be neighbours."""
    places: dict[str, list[int]] = {}
    for i, sentence in enumerate(sentences):
        places.setdefault(sentence[0], []).append(i)
    found, taken = [], set()
    for licence, names in RULES:
        rows = [places.get(name, []) for name in names]
        at, nexts = -1, [0] * len(names)
        while all(rows):
            used = []
            for k, row in enumerate(rows):
                # Places only move on, so all matches of a rule take one pass.
                while nexts[k] < len(row) and (row[nexts[k]] in taken or used and row[nexts[k]] < at):
                    nexts[k] += 1
                if nexts[k] == len(row):
                    break
                at = row[nexts[k]]
                used.append(at)
            if len(used) < len(names):
                break
            taken.update(used)
            version = next((sentences[i][1] for i in used if sentences[i][1]), "")
            found.append((licence.replace("{v}", version), names, sentences[used[0]][2],
                          sentences[used[-1]][3]))
    stated = {rule[0] for rule in found}
    for i, (name, version, start, end) in enumerate(sentences):
        licence = TITLES.get(name, "").replace("{v}", version)
        if i not in taken and licence and licence not in stated:
            found.append((licence, [name], start, end))
            stated.add(licence)
    return sorted(found, key=lambda rule: rule[2])


def find_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, licence, sentences, start, end)``: a row for each licence that a text of
    ``docs(doc_id, text)`` states, with its sentences and its place in code points.

    A null or empty text states none; repeated rows are searched each; other columns are
    ignored; an empty table gives an empty result."""

    def run(batch: pa.RecordBatch) -> dict:
        rows = [(doc_id, *rule) for doc_id, text in zip(
            batch.column("doc_id").to_pylist(), t.texts_of(batch), strict=True)
            for rule in match_rules(list(known_sentences(text)))]
        names = ("doc_id", "licence", "sentences", "start", "end")
        return {name: [row[i] for row in rows] for i, name in enumerate(names)}

    return t.map_batches(t.empty_as_blank(docs, "doc_id"), run, "doc_id long, licence string, "
                         "sentences array<string>, start long, end long")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that the documents state."""
    return find_licenses(t.read_documents(spark, base_dir))
