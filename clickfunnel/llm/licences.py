"""Licence texts and notices, recognised by their sentences.

Every sentence of a document is normalised and looked up among known licence sentences. What remains
of the document is a short sequence of sentence identifiers, and a licence is found where that
sequence holds one of its rules: the identifiers of a notice or text, in order and with no other known
sentence between them. Unknown sentences, such as copyright lines, don't matter. Notices such as "This project is
released under the terms of the ..." are brought to one wording first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.tables import documents

# Licence rules: the sentences of a notice or licence text, as published, by licence identifier.
LICENCE_RULES = {
    "MIT": [
        ["Released under the MIT License."],
        ["Licensed under the MIT License."],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
            " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
            " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO"
            " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        ],
    ],
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0."],
        [
            "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
            "You may obtain a copy of the License at",
        ],
    ],
    "GPL-3.0": [
        ["This work is licensed under the GNU General Public License, version 3."],
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
            " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ],
    ],
    "BSD-3-Clause": [
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
            " disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
            " products derived from this software without specific prior written permission.",
        ],
    ],
    "MPL-2.0": [["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]],
    "CC-BY-4.0": [["Licensed under CC BY 4.0."], ["This work is licensed under a Creative Commons Attribution 4.0 International License."]],
    "CC-BY-SA-4.0": [["Licensed under CC BY-SA 4.0."]],
    "CC-BY-NC-4.0": [["Licensed under CC BY-NC 4.0."]],
}

# Names by which one-sentence notices call a licence, without a final "License".
_NAMES = {
    "MIT": ["MIT", "Expat"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\""],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD 3-Clause \"New\" or \"Revised\""],
    "ISC": ["ISC"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _id, _short, _long, _version in [
    ("GPL-2.0", "GPL", "General Public License", "2"),
    ("GPL-3.0", "GPL", "General Public License", "3"),
    ("LGPL-2.1", "LGPL", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "LGPL", "Lesser General Public License", "3"),
    ("AGPL-3.0", "AGPL", "Affero General Public License", "3"),
]:
    _versions = [f"{mark}{_version}{end}" for mark in ("", "v", "version ") for end in ("", ".0")[: 1 + ("." not in _version)]]
    _NAMES[_id] = [f"{name} {x}" for name in (_short, f"GNU {_short}", f"GNU {_long}") for x in _versions]
for _id, _long in [("CC-BY", "Attribution"), ("CC-BY-SA", "Attribution-ShareAlike"), ("CC-BY-NC", "Attribution-NonCommercial")]:
    _NAMES[f"{_id}-4.0"] = [f"{_id} 4.0", f"Creative Commons {_long} 4.0", f"Creative Commons {_long} 4.0 International"]

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_LATER = "of the License, or (at your option) any later version."
_BSD = LICENCE_RULES["BSD-3-Clause"][0]

_SHARE = "designed to take away your freedom to share and change"
_FREE = "intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users."
_COPYLEFT = "is a free, copyleft license for software and other kinds of works"

# Further notices, and sentences from the beginning of full texts. A title alone is no licence.
_MORE_RULES = {
    "Apache-2.0": [
        [
            "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
            "\"Licensor\" shall mean the copyright owner or entity authorized by the copyright owner that is granting the License.",
        ],
    ],
    "GPL-2.0": [
        [f"The licenses for most software are {_SHARE} it.", f"By contrast, the GNU General Public License is {_FREE}"],
        [f"This program is free software; {_GNU.format('General Public License')}; either version 2 {_LATER}"],
        [f"This program is free software; {_GNU.format('General Public License version 2')}."],
    ],
    "GPL-3.0": [[f"The GNU General Public License {_COPYLEFT}.", f"The licenses for most software and other practical works are {_SHARE} the works."]],
    "LGPL-2.1": [
        [f"The licenses for most software are {_SHARE} it.", f"By contrast, the GNU General Public Licenses are {_FREE}"],
        [f"This library is free software; {_GNU.format('Lesser General Public License')}; either version 2.1 {_LATER}"],
    ],
    "LGPL-3.0": [
        [
            "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU"
            " General Public License, supplemented by the additional permissions listed below."
        ],
        [f"This program is free software: {_GNU.format('Lesser General Public License')}, either version 3 {_LATER}"],
    ],
    "AGPL-3.0": [
        [
            f"The GNU Affero General Public License {_COPYLEFT}, specifically designed to ensure cooperation with the community in the"
            " case of network server software."
        ],
        [f"This program is free software: {_GNU.format('Affero General Public License')}, either version 3 {_LATER}"],
    ],
    "BSD-2-Clause": [
        [
            *_BSD[:3],
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES,"
            " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        ],
    ],
    "ISC": [
        [
            f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."
        ]
        for both in ("and/or", "and")
    ],
    "MPL-2.0": [["\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."]],
    "Unlicense": [["This is free and unencumbered software released into the public domain."]],
    "CC0-1.0": [
        [
            "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined"
            " below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a"
            " database (each, a \"Work\")."
        ],
    ],
}
for _id, _long in [("CC-BY", "Attribution"), ("CC-BY-SA", "Attribution-ShareAlike"), ("CC-BY-NC", "Attribution-NonCommercial")]:
    _MORE_RULES[f"{_id}-4.0"] = [
        [
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this"
            f" Creative Commons {_long} 4.0 International Public License (\"Public License\")."
        ]
    ]
for _id, _names in _NAMES.items():
    LICENCE_RULES.setdefault(_id, []).extend([*_MORE_RULES[_id]] if _id in _MORE_RULES else [])
    LICENCE_RULES[_id].extend([f"Licensed under the {name} License."] for name in _names)

_NOTICE_START = (
    r"^(?:(?:this |the |all )?(?:source )?(?:project|software|program|library|package|code|work|repository|module|file|tool|plugin"
    r"|application|app|content|dataset|documentation|document|framework|script)s? (?:is|are) )?"
    r"(?:(?:dual|double|multi) )?(?:licen[sc]ed|released|distributed|published|provided|(?:made )?available) under "
)
_NOTICE = _NOTICE_START + r"(?:the terms (?:and conditions )?of )?(?:the |an |a )?(.*?)(?: licen[sc]e)?(?: see .*(?:licen[sc]e|copying).*)?$"
# A notice can offer several licences, and allow later versions.
_CHOICE = r"(?<=^licensed under )(?:either|both|any)(?: of)? (?:the )?| at your (?:option|choice).*$"
_OR = r"(?: licen[sc]e)? (?:or|and|with) (?:the )?(?!any later|later|revised|simplified)"
_VERSIONS = r"(?: licen[sc]e)?(?: only| or (?:any )?later(?: version)?)?$"
_FILE_TAG = "SPDX-License-Identifier:"
# The clause names its owner, whose name may end a sentence of its own.
_NAMES_CLAUSE = r"^.*nor the names of (?:its |their )?contributors may be used"

# A sentence ends with a mark before white space, or at a web address or an item's number.
_SENTENCE_END = r"[.!?:;](?=\s|$)|https?://\S+"
_LINE_END = r"\r?\n|\r"
_BLANK_LINE = r"(?:\r?\n|\r)[^\p{L}\p{N}\r\n]*(?:\r?\n|\r)"
_NOT_WORD = r"[^\p{L}\p{N}]+"


def normalised(sentence: Column) -> Column:
    """Letters and digits of a sentence in lower case, one space between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), _NOT_WORD, " "))


def _one_wording(sentence: Column) -> Column:
    """A normalised sentence as a list, with the variable parts of notices and of the BSD names clause made equal.

    A notice that names several licences becomes one notice for each.
    """
    notice = F.regexp_replace(F.regexp_replace(sentence, _NOTICE, "licensed under $1"), _CHOICE, "")
    each = F.transform(F.split(notice, _OR), lambda x: F.regexp_replace(x, _VERSIONS, ""))
    each = F.transform(each, lambda x, i: F.when(i == 0, x).otherwise(F.concat(F.lit("licensed under "), x)))
    clause = F.regexp_replace(sentence, _NAMES_CLAUSE, "nor the names of its contributors may be used")
    is_notice = sentence.rlike(_NOTICE_START)
    return F.when(sentence.contains("nor the names of"), F.array(clause)).when(is_notice, each).otherwise(F.array(sentence))


def _sentences(text: Column, also_at: str) -> Column:
    # Source files name their licence in a tag, which is read as a notice.
    text = F.when(text.contains(_FILE_TAG), F.replace(text, F.lit(_FILE_TAG), F.lit("\n\nLicensed under "))).otherwise(text)
    return F.flatten(F.transform(F.transform(F.split(text, f"{_SENTENCE_END}|{also_at}"), normalised), _one_wording))


def _rule_table(spark: SparkSession, rules: dict[str, list[list[str]]]) -> tuple[list[str], dict[str, list[list[int]]]]:
    """Known sentences in normal form, and the rules as lists of their numbers."""
    texts = [(name, i, "\n\n".join(rule)) for name, found in rules.items() for i, rule in enumerate(found)]
    rows = spark.createDataFrame(texts, "licence string, rule int, text string")
    rows = rows.select("licence", F.filter(_sentences(F.col("text"), _BLANK_LINE), lambda x: x != "").alias("sentences")).collect()
    known = sorted({x for row in rows for x in row.sentences})
    return known, {name: [[known.index(x) for x in row.sentences] for row in rows if row.licence == name] for name in rules}


def find_licences(docs: DataFrame, rules: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """Licences of every row: the columns of ``docs`` and ``licences``, sorted names without repeats.

    Sentences are read in two ways, since a notice can share its paragraph with other text, and a
    licence text can be wrapped: once ending at every line, once only at blank lines. A
    null, empty or other text without a complete rule has an empty list. ``docs`` needs a ``text``; a column ``licences`` of its own is
    replaced. ``rules`` maps names to rules, each a list of sentences; the default is ``LICENCE_RULES``.
    """
    known, numbered = _rule_table(docs.sparkSession, rules or LICENCE_RULES)
    lookup = F.array(*[F.lit(x) for x in known])

    def sequence(also_at: str) -> Column:
        # Few sentences are known, and a set tells them faster than the search for their place.
        found = F.filter(_sentences(F.col("text"), also_at), lambda x: x.isin(known))
        places = F.transform(found, lambda x: F.array_position(lookup, x))
        return F.concat(F.lit(","), F.array_join(places.cast("array<string>"), ","), F.lit(","))

    def held(rule: list[int]) -> Column:
        numbers = "," + ",".join(str(x + 1) for x in rule) + ","
        return F.col("_by_line").contains(numbers) | F.col("_by_paragraph").contains(numbers)

    names = []
    for name in sorted(numbered):
        found = F.lit(False)
        for rule in numbered[name]:
            found = found | held(rule)
        names.append(F.when(found, name))
    sequences = docs.drop("licences").withColumns({"_by_line": sequence(_LINE_END), "_by_paragraph": sequence(_BLANK_LINE)})
    found = sequences.withColumn("licences", F.coalesce(F.array_compact(F.array(*names)), F.array().cast("array<string>")))
    return found.drop("_by_line", "_by_paragraph")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the stored documents."""
    return find_licences(documents(spark, folder).select("doc_id", "text")).select("doc_id", "licences")
