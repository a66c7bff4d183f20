import random
import textwrap

from documents import frame, odd_texts

from clickfunnel.llm.licences import LICENCE_RULES, find_licences


def licences(spark, texts, rules=None):
    return [x.licences for x in find_licences(frame(spark, texts), rules).orderBy("doc_id").collect()]


def test_every_rule_is_found_wrapped_and_in_comments(spark):
    plain = [(name, " ".join(rule)) for name, rules in LICENCE_RULES.items() for rule in rules]
    texts = [f"Some code.\n\n{text}\n\nMore text." for _, text in plain]
    texts += ["/*\n" + textwrap.indent(textwrap.fill(text.upper(), 70), " * ") + "\n */" for _, text in plain]
    assert licences(spark, texts) == [[name] for name, _ in plain] * 2


def test_rules_need_all_sentences_in_order(spark):
    mit = LICENCE_RULES["MIT"][2]
    texts = [" ".join(mit[:2]), " ".join([mit[1], mit[0], mit[2]]), "\n".join([mit[0], "Copyright someone.", *mit[1:]])]
    assert licences(spark, texts) == [[], [], ["MIT"]]


def test_notices_on_their_own_line_and_lookalikes(spark):
    texts = ["a | b | c |\nReleased under the MIT License.", "It was never released under the MIT License.", "Licensed under CC BY-NC 4.0.\nReleased under the MIT License."]
    assert licences(spark, texts) == [["MIT"], [], ["CC-BY-NC-4.0", "MIT"]]


def test_common_wordings_and_full_texts(spark):
    bsd = LICENCE_RULES["BSD-3-Clause"][0]
    disclaimer = next(rule for rule in LICENCE_RULES["BSD-2-Clause"] if len(rule) == 4)[3]
    named = "Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    found = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": ["MIT"],
        "The code is released under the terms of the GNU GPL v2.": ["GPL-2.0"],
        "This library is distributed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "Available under the AGPL-3.0 license.": ["AGPL-3.0"],
        "This software is not licensed under the MIT License.": [],
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C) 1989\n\n" + "\n".join(LICENCE_RULES["GPL-2.0"][0]): ["GPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "\n".join([*bsd[:3], disclaimer]): ["BSD-2-Clause"],
        "\n".join([*bsd[:3], named, disclaimer]): ["BSD-3-Clause"],
    }
    assert licences(spark, list(found)) == list(found.values())


def test_file_tags_choices_and_titles(spark):
    found = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause) */": ["BSD-3-Clause", "GPL-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "This crate.\nThis project is dual-licensed under the MIT License and the Apache License 2.0.": ["Apache-2.0", "MIT"],
        "The code is available under the GNU GPL v3 or any later version.": ["GPL-3.0"],
        "CC0 1.0 Universal": [],
        "Mozilla Public License Version 2.0": [],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": [],
        "Tickets are available under the bridge and at the door.": [],
    }
    assert licences(spark, list(found)) == list(found.values())


def test_matches_looking_for_every_rule_in_turn(spark):
    """Random sequences of made-up sentences against a plain search for contiguous known sentences."""
    pick = random.Random(3)
    rules = {"x": [["A b.", "C d."], ["E f."]], "y": [["C d.", "A b.", "C d."]], "z": [["G h.", "G h."]]}
    known = {x for found in rules.values() for rule in found for x in rule}
    texts = [[pick.choice([*sorted(known), "Other words."]) for _ in range(pick.randint(0, 7))] for _ in range(200)]

    def held(text, rule):
        left = [x for x in text if x in known]
        return any(left[i : i + len(rule)] == rule for i in range(len(left)))

    expected = [[name for name, found in rules.items() if any(held(text, rule) for rule in found)] for text in texts]
    assert licences(spark, [" ".join(x) for x in texts], rules) == expected


def test_own_rules_odd_texts_and_empty_table(spark):
    assert licences(spark, ["One. Two! Three?"], {"x": [["Two.", "Three."]], "y": [["One.", "Three."]]}) == [["x"]]
    assert licences(spark, odd_texts()) == [[]] * len(odd_texts())
    assert licences(spark, []) == []
