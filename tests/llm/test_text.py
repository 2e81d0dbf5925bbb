"""Languages, benchmark items, surrogates, licences and vocabulary pieces."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feederflow.llm import decontaminate, language_crf, licence_rules, piece_lattice, pii_surrogates
from tests.llm.rows import documents, sample_texts


def test_word_probabilities_equal_enumeration():
    make = np.random.default_rng(3)
    emissions, transitions = make.normal(size=(5, 3)), make.normal(size=(3, 3))
    want = np.zeros((5, 3))
    for path in np.ndindex(*[3] * 5):
        score = sum(emissions[t, k] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))
        for t, k in enumerate(path):
            want[t, k] += np.exp(score)
    got = language_crf.word_probabilities(emissions, transitions, np.array([0]))
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))
    apart = language_crf.word_probabilities(np.tile(emissions, (80, 1)), transitions, np.arange(0, 400, 5))
    assert np.allclose(apart, np.tile(got, (80, 1)))


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_crf.train(docs.where("doc_id % 5 <> 0"))
    found = language_crf.identify(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id").where("lang is not null")
    right = [r.lang == r.lang_pred for r in found.collect()]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 7 !"), (None, "the")], "doc_id bigint, text string")
    assert sorted(r.lang_pred for r in language_crf.identify(odd, model).collect())[1:] == ["und"] * 3
    assert language_crf.identify(odd.limit(0), model).count() == 0
    untaught = language_crf.train(docs.limit(0))
    assert {r.lang_pred for r in language_crf.identify(odd, untaught).collect()} == {"und"}


def test_moves_are_learned_and_long_texts_are_labelled_in_parts(spark):
    plain, other = "the old house stands near the river and ", "das alte Haus steht nahe dem Fluss und "
    rows = spark.createDataFrame([(1, plain * 700, "en"), (2, other * 700, "de")], "doc_id bigint, text string, lang string")
    model = language_crf.train(rows)
    assert model.transitions[0, 0] > model.transitions[0, 1] and model.transitions[1, 1] > model.transitions[1, 0]
    mixed = spark.createDataFrame([(3, plain * 900 + other * 300)], "doc_id bigint, text string")
    assert np.allclose(language_crf.identify(mixed, model).first().shares, [0.25, 0.75], atol=0.01)


def test_expected_moves_equal_enumeration():
    make = np.random.default_rng(5)
    emissions, transitions = make.normal(size=(5, 3)), make.normal(size=(3, 3))
    want, total = np.zeros((3, 3)), 0.0
    for path in np.ndindex(*[3] * 5):
        moves = list(zip(path, path[1:]))
        weight = np.exp(sum(emissions[t, k] for t, k in enumerate(path)) + sum(transitions[m] for m in moves))
        total += weight
        for move in moves:
            want[move] += weight
    found = language_crf._expected_moves(*language_crf._passes(emissions, transitions, np.array([0])), transitions)
    assert np.allclose(found, want / total)


def test_rare_languages_are_learned(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 2000 = 7, 'слова и дела', concat('plain words ', id)) as text", "if(id % 2000 = 7, 'ru', 'en') as lang")
    model = language_crf.train(rows, language_crf.TrainingSettings(documents=40))
    assert model.languages == ["en", "ru"]
    assert {r.doc_id for r in language_crf.identify(rows, model).where("lang_pred = 'ru'").collect()} == {7, 2007}


def test_reparameterised_items_are_found(spark):
    item = "A train leaves the old station at 9 and meets Anna after 45 km while Anna waits near the river for 3 hours."
    texts = {
        1: f"Some introduction first. {item} And more text.",
        2: item.replace("Anna", "Boris").replace("45", "60").lower().replace("boris", "Boris"),
        3: item.replace("meets Anna", "meets Boris"),  # one of two mentions
        4: "A train leaves the old station, and nothing else happens here today.",
        5: None,
        6: "",
    }
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert set(got) == {1, 2, 3} and got[1].changed_slots == 0 and got[2].changed_slots == 2
    assert got[3].cover >= 22 / 23
    assert decontaminate.benchmark_matches(documents(spark), benchmark.limit(0)).count() == 0


def test_different_values_may_become_equal(spark):
    item = "Tom has 3 apples and 5 pears in his basket, how many fruits does he have?"
    texts = {1: item.replace("3", "4").replace("5", "4"), 2: item.replace("3", "5").replace("5 pears", "3 pears")}
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    got = decontaminate.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.cover, r.changed_slots) for r in got) == [(1, 1.0, 2), (2, 1.0, 2)]


def test_long_quotes_of_long_items_are_found(spark):
    words = [f"w{i}x" for i in range(200)]
    texts = {1: " ".join(words[20:170]), 2: " ".join(words[50:63]), 3: " ".join(words[50:62]), 4: " ".join([*words[:12], "other", *words[13:25]])}
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    got = decontaminate.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.cover) for r in got) == [(1, 0.75), (2, 0.065)]


def test_every_verbatim_item_is_found(spark):
    items = {
        1: "What is 12 + 7 - 3 * 4?", 2: "Obama met Angela Merkel, Emmanuel Macron and Boris Johnson in Paris", 3: "Capital of Peru?",
        4: "小明有3个苹果，他吃了一个。还剩几个？", 5: "東京は？", 6: "เมืองหลวงของไทยคืออะไร", 7: "Zebra",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    around = {i: f"Yesterday they said {t} and went on" for i, t in items.items()} | {10 + i: f"前文{t}后文" for i, t in items.items() if i in (4, 5, 6)}
    clean = {20: "The capital of Chile, of Peru", 21: "小明有很多书", 22: "What is 12 to 7?", 23: None}
    got = decontaminate.benchmark_matches(documents(spark, around | clean), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.cover, r.changed_slots) for r in got) == [(i, i % 10, 1.0, 0) for i in sorted(around)]


def test_surrogates_are_consistent_and_distinct(spark):
    # All persons, numbers and addresses are made up for this test.
    texts = {
        1: "Mrs. Clara Weber (clara.weber@mail.test) called +1 (614) 555-8001 from 97.51.17.173.",
        2: "Weber? Mrs. Weber paid with 4111 1111 1111 1111. Mr. Иван Петров did not.",
        3: "nothing here", 4: None, 5: "",
    }
    got = {r.doc_id: r for r in pii_surrogates.pseudonymised(documents(spark, texts), b"secret").collect()}
    assert [got[i].n_replaced for i in range(1, 6)] == [5, 5, 0, 0, 0]
    assert (got[3].text, got[4].text, got[5].text) == ("nothing here", None, "")
    for word in ("Clara", "clara", "614", "97.51", "4111", "Петров", "Weber"):
        assert word not in got[1].text + got[2].text
    family = got[1].text.split()[2]
    assert f"Mrs. {family} paid" in got[2].text
    assert any("а" <= c <= "я" for c in got[2].text)
    many = spark.createDataFrame([("ip", f"1.{i // 250}.{i % 250}.9") for i in range(6000)], "kind string, value string")
    names = pii_surrogates.assign_surrogates(many, b"secret").collect()
    assert len({r.surrogate for r in names}) == 6000 and not {r.surrogate for r in names} & {r.value for r in names}


def test_every_form_of_personal_data_is_replaced(spark):
    # All persons and numbers are made up for the test.
    texts = {
        1: "Mr Smith-Jones met Mrs O'Neill. Smith-Jones left, and O'Neill's car stayed. Jones did not come.",
        2: "Dear Clara Weber, call (614) 555-8001 or 614-555-8002.\nKind regards,\nPaul Marsh",
        3: "Number 078-05-1120, account GB82 WEST 1234 5698 7654 32 THEN more, or DE89370400440532013000.",
        4: "госпожа Иванова сказала, что господин сказал",
        5: "Dear Hiring Manager, version 614-555 of 2024-01-02 has part GB82 WEST 1234 5698 7654 33. Hello World Cup",
    }
    got = {r.doc_id: r for r in pii_surrogates.pseudonymised(documents(spark, texts), b"secret").collect()}
    assert [got[i].n_replaced for i in range(1, 6)] == [4, 6, 3, 1, 0] and got[5].text == texts[5]
    real = ["Smith", "Smith-Jones", "O'Neill", "Neill", "Clara", "Weber", "555-8001", "555-8002", "Marsh", "Paul", "078-05", "WEST", "0532013000", "Иванова"]
    assert not [x for x in real for i in range(1, 5) if x in got[i].text]
    assert "Jones did not come" in got[1].text and " THEN more" in got[3].text
    accounts = [x[3] for x in pii_surrogates.entities(got[3].text) if x[2] == "account"]
    assert len(accounts) == 2 and accounts[0][:2] == "GB" and accounts[1][:2] == "DE"


def test_full_surrogate_ranges_grow(spark, monkeypatch):
    """With one digit to draw from, 40 numbers still get different surrogates."""
    monkeypatch.setattr(pii_surrogates, "_same_format", lambda text, draw, letters="a": "".join(str(draw(10)) for _ in text[11:]))
    found = spark.range(40).selectExpr("'ssn' as kind", "format_string('078-05-%04d', id) as value")
    got = {pii_surrogates.surrogate(b"k", "ssn", r.value, attempt) for r in found.collect() for attempt in (4, 8, 12)}
    assert {len(x) for x in got} == {1, 2, 3}
    addresses = {pii_surrogates.surrogate(b"k", "ip", "8.8.8.8", attempt).split(".")[0] for attempt in range(12)}
    assert "10" in addresses and any(int(x) >= 240 for x in addresses)


def test_persons_keep_one_surrogate_without_their_title(spark):
    # All persons are made up for this test.
    texts = {
        1: "Mrs. Clara Weber called. Weber paid, and Clara Weber left. WEBER! Clara's Webern.",
        2: "Dr Clara Weber and Dr. Clara Weber",
        3: "Clara and Weber are no persons without a title.",
        4: "Dr Toni Klein met Mr Toni Klein.",
    }
    got = {r.doc_id: r for r in pii_surrogates.pseudonymised(documents(spark, texts), b"secret").collect()}
    given, family = got[1].text.split()[1:3]
    assert got[1].text == f"Mrs. {given} {family} called. {family} paid, and {given} {family} left. {family.upper()}! {given}'s Webern."
    assert got[2].text == f"Dr {given} {family} and Dr. {given} {family}" and {given, family}.isdisjoint({"Clara", "Weber"})
    assert got[3].text == texts[3] and [got[i].n_replaced for i in range(1, 5)] == [7, 4, 0, 4]
    assert got[4].text.split()[1:3] == got[4].text.rstrip(".").split()[5:7]


def test_licences_follow_the_order_of_sentences(spark):
    grant, source, binary = (s for s, name in licence_rules.SENTENCES.items() if name.startswith("bsd"))
    texts = {
        1: "Some code\nReleased under the MIT License.", 2: f"{grant}:\n1. {source}.\n2. {binary}.", 3: f"{binary}. {source}. {grant}.",
        4: "A licence to write poems.", 5: None,
    }
    got = {r.doc_id: r.licences for r in licence_rules.recognised_licences(documents(spark, texts)).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: []}
    assert all(any(h in s for h in licence_rules.HINTS) or s.startswith("you may not use") for s in licence_rules.SENTENCES)


LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated or
waived all copyright and related or neighboring rights to this software.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or""",
}


def test_licences_are_found_in_wrapped_texts_and_comments(spark):
    names = list(LICENCE_TEXTS)
    texts = {}
    for i, text in enumerate(LICENCE_TEXTS.values()):
        texts[i] = text
        texts[100 + i] = "/*\n * " + text.replace("\n", "\n * ") + "\n */\nint main() {}"
        texts[200 + i] = "\n".join(f"# {line}" for line in text.split("\n"))
    got = {r.doc_id: r.licences for r in licence_rules.recognised_licences(documents(spark, texts)).collect()}
    assert got == {i: [names[i % 100]] for i in texts}


@pytest.fixture(scope="module")
def vocabulary():
    return piece_lattice.Vocabulary.load(piece_lattice.default_model())


def test_n_best_segmentations_equal_enumeration(vocabulary):
    lattice = piece_lattice.PieceLattice(vocabulary)

    def all_ways(text: bytes):
        if not text:
            return [(0.0, ())]
        ways = []
        for size in range(1, len(text) + 1):
            piece = text[:size]
            if piece in lattice.by_bytes:
                i = lattice.by_bytes[piece]
                ways += [(s + float(vocabulary.scores[i]), (i, *rest)) for s, rest in all_ways(text[size:])]
            elif size <= 4 and piece_lattice._one_character(piece):
                ways += [(s + vocabulary.unknown_score, (*(vocabulary.byte_ids[b] for b in piece), *rest)) for s, rest in all_ways(text[size:])]
        return ways

    for text in ["the of it", "a\nb", "ñó x", "  a", "𝄞b", "▁", "\0"]:
        ids, score, more = lattice.encode([text.encode()], 4)[0]
        ways = sorted(all_ways(b" " + text.encode()), reverse=True)
        assert np.allclose([score, *(s for s, _ in more)], [s for s, _ in ways[:4]])
        for _, edits in more:
            changed = ids.tolist()
            for at, size, pieces in reversed(edits):
                changed[at : at + size] = pieces
            assert tuple(changed) in {w for _, w in ways}


def test_decoding_gives_every_text_back(spark, vocabulary):
    pick = random.Random(2)
    texts = sample_texts() | {100 + i: "".join(pick.choice("ab ▁\n\t é日𝄞.,") for _ in range(60)) for i in range(50)}
    encoded = piece_lattice.encode(documents(spark, texts), vocabulary)
    got = piece_lattice.decode(encoded, vocabulary).collect()
    assert {r.doc_id: r.text for r in got} == texts


def test_licence_expressions_and_short_notices(spark):
    texts = {
        1: "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode", 2: "License: MIT", 3: "# SPDX-License-Identifier: EPL-2.0",
        4: "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)",
        5: "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 AND LGPL-3.0) OR ISC */",
        6: "SPDX-License-Identifier: NOASSERTION", 7: "", 8: None, 9: "the license mit students hold",
        10: "<!-- SPDX-License-Identifier: MIT -->\n" * 3 + "word " * 100_000,
    }
    rows = documents(spark, texts)
    got = {r.doc_id: r.licences for r in licence_rules.recognised_licences(rows).collect()}
    assert got == {
        1: ["Apache-2.0", "MIT"], 2: ["MIT"], 3: ["EPL-2.0"], 4: ["BSL-1.0"], 5: ["GPL-2.0-or-later", "ISC", "LGPL-3.0-only"], 10: ["MIT"],
    }
    assert licence_rules.recognised_licences(rows.unionByName(rows)).count() == 2 * len(got)
    assert licence_rules.recognised_licences(rows.limit(0)).count() == 0
