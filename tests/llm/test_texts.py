"""Token trees, personal data, licences and main text over small invented texts."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from funnelscope.llm import licenses, main_text, personal_data, token_trees


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_tree_counts_equal_full_encoding_after_any_edits(ranks, monkeypatch):
    monkeypatch.setattr(token_trees, "SEGMENT_CHARS", 8)
    encoder, rng = token_trees.encoding(ranks), random.Random(3)
    parts = ["a", "bc", " ", "  ", "\n", "\n\n", "'s", "é", "12", "!", "\t", "don't", "\x1c", " "]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        tree = token_trees.TokenTree.build(text, encoder)
        for _ in range(3):
            ends = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(1, 3)))
            edits = [(a, b, "".join(rng.choice(parts) for _ in range(rng.randint(0, 6))))
                     for a, b in zip(ends[::2], ends[1::2])]
            wanted = text
            for a, b, new in reversed(edits):
                wanted = wanted[:a] + new + wanted[b:]
            text, _ = tree.edited(text, edits, encoder)
            assert text == wanted and sum(tree.chars) == len(text)
            assert tree.tokens == len(encoder.encode_ordinary(text))


def test_an_edit_encodes_only_its_surroundings(spark, ranks):
    text = "some plain words in a row " * 4000
    edits = [{"start": 50_000, "end": 50_004, "text": "other"}, {"start": 10**6, "end": 10**6, "text": "beyond"}]
    rows = [(1, text, None, edits), (2, None, None, None), (None, "", None, edits[:1])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, tree {token_trees.TREE}, edits {token_trees.EDITS}")
    first, *others = sorted(token_trees.apply_edits(docs, ranks).collect(), key=lambda r: -len(r.text))
    assert 0 < first.encoded_chars < 3 * token_trees.SEGMENT_CHARS
    assert first.tokens == len(token_trees.encoding(ranks).encode_ordinary(first.text))
    assert [(r.tokens_before, r.tokens) for r in others] == [(0, 0), (0, 0)]
    # The stored tree takes the next edit.
    again = spark.createDataFrame([(1, first.text, first.tree, edits[:1])], docs.schema)
    assert token_trees.apply_edits(again, ranks).first().tokens_before == first.tokens


def test_a_grown_segment_is_cut_again(ranks):
    encoder = token_trees.encoding(ranks)
    text = "some plain words in a row " * 100
    tree = token_trees.TokenTree.build(text, encoder)
    text, encoded = tree.edited(text, [(500, 500, " more words" * 30_000)], encoder)
    assert encoded >= 330_000
    text, encoded = tree.edited(text, [(100_000, 100_001, "x")], encoder)
    assert encoded < 3 * token_trees.SEGMENT_CHARS
    assert tree.tokens == len(encoder.encode_ordinary(text)) and sum(tree.chars) == len(text)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """The fixed-format spans by plain patterns."""
    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return {kind: [m.span() for m in re.finditer(p, text) if right(kind, m.group())] for kind, p in PATTERNS.items()}


def test_fixed_formats_equal_the_plain_patterns(spark):
    """All addresses and numbers here are made up at random."""
    rng = random.Random(8)
    parts = ["a@b.c", "x.y@d-e.org", "_", "@", ".", "1.2.3.4", "300.1.1.1", "001.2.3.255", "4111111111111111", " ", "-",
             "4111 1111 1111 1111", "+1 (555) 555-0199", "+", "5", "12", "é", "😀", "\n", "word", "(", ")"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(800)]
    texts += ["", "7" * 30_000, "a" * 30_000, "a@" * 5_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "a@b.c"), (-1, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            wanted = plain_spans(texts[row.doc_id] if row.doc_id >= 0 else "")
            assert {k: [tuple(s) for s in row[k]] for k in PATTERNS} == wanted, row.doc_id
            assert {(k, *s) for k, spans in wanted.items() for s in spans} <= {tuple(s) for s in row.spans}
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trees_add_numbers_that_run_into_others(spark):
    """Two made-up card numbers in a row hide each other from the fixed format."""
    card, wrong = "4111111111111111", "4111111111111112"
    rows = [(i, f"word {card} word") for i in range(200)] + [(i, f"word {wrong} word") for i in range(200, 400)]
    rows += [(1000, f"{card} {card}"), (1001, "no numbers at all")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000].card == [] and [tuple(s) for s in found[1000].spans] == [("card", 0, 16), ("card", 17, 33)]
    assert found[1001].spans == [] and found[300].spans == []


def test_trees_learn_beside_a_hot_source_of_numbers(spark, monkeypatch):
    """Made-up card numbers, few among many numbers with a wrong check digit."""
    monkeypatch.setattr(personal_data, "TRAINING_SPANS", 300)
    card, wrong = "4111111111111111", "4111111111111112"
    rows = [(i, f"word {card} word") for i in range(60)]
    rows += [(i, f"word {wrong} word " * 200) for i in range(100, 400)] + [(1000, f"{card} {card}")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[1000].spans] == [("card", 0, 16), ("card", 17, 33)]
    assert found[100].spans == []


def test_license_statements_are_told_apart(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0."),
            (3, "Licensed under CC BY-NC-SA 4.0."), (4, "A driving license is required here."), (5, None), (6, ""),
            (7, "This work is LICENSED under the GNU General Public License,\nversion 3."),
            (8, "This work is licensed under the GNU General Public License, version 2."), (None, "x")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.line, r.lines) for r in found} == {
        (1, "MIT", 1, 1), (2, "CC-BY-NC-4.0", 0, 1), (7, "GPL-3.0", 0, 2), (8, "GPL-2.0", 0, 1)}


def test_license_statements_inside_longer_text():
    """Texts made up around real licence wordings."""
    other = ("The weather was mild that week and many people walked along the river before dinner. Two boats had just "
             "come back from the islands with crates of fish, salt and oranges, which a cook bought for the evening. "
             "Nobody expected the bridge to close at noon, yet both guards left early because their radio had broken. ")
    found = lambda text: [(line, lines, name) for line, lines, name, *_ in licenses.scan(text)]
    assert found(other + "Licensed under the Apache License, Version 2.0. " + other) == [(0, 1, "Apache-2.0")]
    assert found("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.") == [
        (0, 2, "MPL-2.0")]
    assert found(f"{other}\nReleased under the MIT License. Licensed under CC BY 4.0. {other}") == [
        (1, 1, "MIT"), (1, 1, "CC-BY-4.0")]
    assert found("# This work is licensed\n# under the GNU General\n# Public\n# License,\n# version\n# 3.") == [
        (0, 6, "GPL-3.0")]


def test_every_wording_finds_its_own_license():
    for name, statement in licenses.STATEMENTS:
        assert [(hit[2], hit[4]) for hit in licenses.scan(f"Some words.\n{statement}\nMore words.")] == [(name, [])]


def test_common_notices_are_found():
    """Notices as projects write them, with their own names and line breaks."""
    found = lambda text: [hit[2] for hit in licenses.scan(text)]
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        * Redistributions of source code must retain the above copyright notice, this list of conditions and the
          following disclaimer.
        * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
          following disclaimer in the documentation and/or other materials provided with the distribution."""
    assert found(bsd) == ["BSD-2-Clause"]
    assert found(bsd + """
        * Neither the name of the University nor the names of its contributors may be used to endorse or promote
          products derived from this software without specific prior written permission.""") == ["BSD-3-Clause"]
    gpl = """# Tool is free software; you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation; either version {} of the License, or
        # (at your option) any later version."""
    assert found(gpl.format(2)) == ["GPL-2.0"] and found(gpl.format(3)) == ["GPL-3.0"]
    assert found("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.") == ["ISC"]


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
<article><header><h1>Fish &amp; chips</h1></header><p>First <b>bold</b><br>line<p>Second&nbsp; one
<span class="share">Tweet</span> end</p><!-- <p>no</p> --><form><p>Name</p></form><style>p{}</style>
<div class="comments"><p>Great!</p></div></article><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_one_page():
    assert main_text.parse(PAGE) == "Fish & chips\nFirst bold line\nSecond one end"
    assert main_text.parse(None) == main_text.parse("") == main_text.parse("<p></p>") == ""
    assert main_text.parse("a < b & c") == "a < b & c"
    assert main_text.parse("<div>" * 2000 + "deep") == "deep"
    assert main_text.parse("<p title='x>y'>kept<!-- open") == "kept"


def test_site_template_is_removed_and_copied_articles_stay(spark):
    """Plain markup: only the comparison of a host's pages tells content from template."""
    page = lambda body: f'<body><div class="x">Welcome to our shop</div><div class="y"><p>{body}</p></div></body>'
    rows = [(i, f"https://Shop.example.com/{i}", page(f"story number {i}")) for i in range(20)]
    rows += [(100 + i, f"https://shop.example.com/c{i}", page("a story on many pages")) for i in range(50)]
    rows += [(500, "https://other.example.com/", page("alone")), (501, None, page("lost")), (502, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("template", F.lit(1))
    found = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert len(found) == len(rows)
    assert found[3] == "story number 3" and found[120] == "a story on many pages"
    assert found[500] == "Welcome to our shop\nalone" and found[502] == ""


@pytest.mark.parametrize("most_shared", [main_text.MOST_SHARED, 3])
def test_template_of_a_host_with_many_sections_is_removed(spark, monkeypatch, most_shared):
    """Twelve equal sections, each under its own wrapper, so that none has a tenth of the pages."""
    monkeypatch.setattr(main_text, "MOST_SHARED", most_shared)
    names = "arts books cars dance earth food games health ideas jobs kids law".split()
    rows = [(100 * s + i, f"https://news.example.com/{name}/{i}",
             f'<body><div class="section-{name}"><div class="x">Read our house rules</div>'
             f'<div class="y"><p>{name} story {i}</p></div></div></body>')
            for s, name in enumerate(names) for i in range(10)]
    rows += [(5000 + i, f"https://small.example.com/{i}", f"<body><p>note {i}</p></body>") for i in range(3)]
    rows += [rows[0], (6000, None, "<p>lost</p>"), (6001, "https://news.example.com/", None)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    wanted = [(i, " ".join(re.findall(r"<p>(.*?)</p>", page or ""))) for i, _, page in rows]
    assert sorted((r.page_id, r.text) for r in found) == sorted(wanted)


LONG = "A story with many words in it, told at some length, goes here. " * 3


@pytest.mark.parametrize("page, wanted", [
    (f'<div class="content-sidebar-wrap"><p>{LONG}</p></div>', LONG),
    (f'<div class="site has-sidebar"><article><p>{LONG}</p></article><div class="sidebar">x</div></div>', LONG),
    (f'<div class="widget"><article><p>{LONG}</p></article></div><aside><article>teaser</article></aside>', LONG),
    (f'<form id="aspnetForm"><div><p>{LONG}</p></div><select><option>1</select></form>', LONG),
    (f'<article><div class="share-price">12</div><section class="related-work">ok</section><p>{LONG}</p></article>',
     f"12\nok\n{LONG}"),
    ('<nav>menu</nav><div class="site-footer">us</div><div class="post-comments">so true</div>', ""),
    (f'<p>kept <a title="x<y>z" href=a>link</a></p><p title="open>{LONG}', f"kept link\n{LONG}"),
])
def test_branches_around_the_article_stay(page, wanted):
    assert main_text.parse(page) == wanted.strip()


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<a '\">", "<script ", "<div>", "<p><h1>", "</section>", "<", "<!--", "<li><b class=ad>"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    main_text.parse(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20  # hours if every tag searched the rest of the page


def test_menus_that_change_from_page_to_page_are_template(spark):
    """Invented pages in plain markup, each with five of twelve menu entries."""
    rng = random.Random(4)
    entries = [f"Topic {c}" for c in "ABCDEFGHIJKL"]
    menu = lambda: "".join(f'<div><a href="/{e[-1]}">{e}</a></div>' for e in rng.sample(entries, 5))
    rows = [(i, f"https://plain.example.com/{i}", f'<body><table class="t">{menu()}</table><div class="y">'
             f"<p>report {chr(97 + i % 26) * (1 + i // 26)} of the day</p></div></body>") for i in range(60)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (i, f"report {chr(97 + i % 26) * (1 + i // 26)} of the day") for i in range(60)]
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_short_forms_of_licenses_are_found():
    """Made-up files around tags, titles and short statements."""
    found = lambda text: [hit[2] for hit in licenses.scan(text)]
    assert found("// SPDX-License-Identifier: MIT\nint x;") == ["MIT"]
    assert found("# SPDX-License-Identifier: GPL-2.0-or-later") == ["GPL-2.0"]
    assert found("Tool\n\nMIT License\n\nCopyright us") == ["MIT"]
    assert found("  GNU General Public License v3.0\n") == ["GPL-3.0"]
    assert found("It is licensed under the terms of the MIT license.") == ["MIT"]
    assert found("Some people like the MIT License more than others.") == []


def test_the_wording_that_saves_most_bytes_wins():
    """The ranking of whole blocks agrees with compressing every window of the text."""
    filler = "Rain fell on the harbour while crates of oranges waited there. "
    for name, statement in licenses.STATEMENTS[:12]:
        text = filler + statement + " " + filler
        words = text.split()
        size = len(statement.split())
        best = max(((licenses.ranked(" ".join(words[i:i + size]).encode())[0]) for i in range(len(words) - size + 1)),
                   key=lambda x: x[0])[1]
        assert [hit[2] for hit in licenses.scan(text)] == [best.license] == [name]
