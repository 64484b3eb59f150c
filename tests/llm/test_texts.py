"""Personal data, licences, quality and page text: plain versions of the rules, and odd rows."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from kassa.llm import licences, page_text, personal_data, quality
from tests.llm.cases import documents, odd_texts, prose

RULES = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    """The four rules as plain regular expressions with their checks."""
    spans = []
    for kind, rule in enumerate(RULES):
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == 2:
                doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                if not 12 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in doubled) % 10:
                    continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            spans.append((m.start(), m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def test_plain_identifiers_follow_the_rules():
    # All identifiers here are made up for the test.
    parts = ["@", "a", "b.c", ".", "1", "255", "256", "-", " ", "+", "4111111111111111", "(", ")",
             "+49 30 1234567", "x@y.de", "1.2.3.4", "é"]
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert personal_data.plain_spans(text) == plain(text), text


def test_disguised_identifiers_map_back_to_their_characters():
    # All identifiers here are made up for the test.
    cases = {"mail john (at) example [dot] com now": "john (at) example [dot] com",
             "or jane.doe at mail dot example dot org!": "jane.doe at mail dot example dot org",
             "plus four nine three zero one two three four five six": None,
             "é jоhn@exаmple.com": "jоhn@exаmple.com", "card ４１１１ １１１１ １１１１ １１１１": "４１１１ １１１１ １１１１ １１１１",
             "we met at noon dot and left": "", "one two buckle my shoe": ""}
    for text, want in cases.items():
        spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
        assert [text[a:b] for a, b, _ in spans] == ([] if want == "" else [want or text])
    text = "a@b.de and 1.2.3.4"
    assert personal_data.masked(text, personal_data.plain_spans(text)) == "<EMAIL> and <IP>"


def test_partly_disguised_addresses_are_masked_whole():
    # All identifiers here are made up for the test.
    for address in ("jоhn@example.com", "alice.smіth@example.com", "jane dot doe@example.com"):
        text = f"[{address}], a@b.de"
        plain = personal_data.plain_spans(text)
        spans = sorted(plain + personal_data.disguised_spans(text, plain))
        assert (1, 1 + len(address), 0) in spans
        assert personal_data.masked(text, spans) == "[<EMAIL>], <EMAIL>"


def test_addresses_spelled_with_bare_words():
    # All identifiers here are made up for the test.
    for address in ("jane at company dot ca", "jane at company dot co dot jp", "jane at company dot pl",
                    "jane at company dot dev", "jane.doe at example.com", "jane_7 at mail.example.pl"):
        assert personal_data.disguised_spans(f"({address})", []) == [(1, 1 + len(address), 0)]
    for text in ("write to john at example.com.", "e-mail: john at example.com"):
        (begin, end, _), = personal_data.disguised_spans(text, [])
        assert text[begin:end] == "john at example.com"
    for text in ("Look at the dot in the middle", "prices at example.com", "version 2.0 at example.com"):
        assert personal_data.disguised_spans(text, []) == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "@a" * 150_000, "+1 " * 100_000,
                 "a.b at a.de " * 30_000, "a at " + "a." * 150_000):
        personal_data.disguised_spans(text, personal_data.plain_spans(text))


def test_rarer_disguises_and_prose():
    # Made-up addresses and sentences.
    styled = "".join(chr(0x1D41A + ord(c) - ord("a")) for c in "john")
    for address in ("john_at_example_dot_com", "john&#64;example.com", f"{styled}@example.com",
                    "jo\u200bhn@exam\u200bple.com", "j." + "o" * 300 + " at example.com"):
        text = f"({address})"
        spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
        assert spans == [(1, 1 + len(address), 0)], address
    assert personal_data.disguised_spans("host ١٩٢.١٦٨.١.١ up", []) == [(5, 16, 1)]
    for text in ("They arrived at home dot It was late", "We met at example.com offices", "look_at_this"):
        assert personal_data.disguised_spans(text, []) == [], text


def test_personal_data_of_odd_rows(spark):
    docs = documents(spark, odd_texts() + [(50, "write to a@b.de")])
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert found.pop(50) == "email:9:15" and set(found.values()) == {""}
    masked = personal_data.mask_personal_data(docs)
    assert masked.schema == docs.schema
    changed = [(a["doc_id"], b["text"]) for a, b in zip(docs.collect(), masked.collect()) if a != b]
    assert changed == [(50, "write to <EMAIL>")]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_licences_by_canonical_text(spark):
    mit = licences.LICENCES["MIT"][2]
    texts = [(20, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(" ", "\n")),
             (21, "An article.\nReleased under the MIT Licence"), (22, mit.replace("without", "with")),
             (23, "Intro.\n\n" + mit.replace(". ", ".\n") + "\n\nEnd."),
             (24, "licensed under the apache license version 2 0")]
    found = licences.find_licences(documents(spark, odd_texts() + texts))
    assert sorted(map(tuple, found.collect())) == [
        (20, "MIT", True), (21, "MIT", False), (23, "MIT", False), (24, "Apache-2.0", True)]
    plan = found._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_licences_of_several_paragraphs(spark):
    mit, isc = licences.LICENCES["MIT"][2], licences.LICENCES["ISC"][0]
    apache, first = licences.LICENCES["Apache-2.0"][1], mit.split("\n\n")[0]
    texts = [(20, "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit),
             (21, f"An article.\n\n{isc}\n\nMore of it.\n\n{apache}\n\nEnd."),
             (22, mit.replace("\n\n", "\n\nSomething else.\n\n")), (23, first),
             (24, first), (24, mit[len(first):])]
    found = licences.find_licences(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == [
        (20, "MIT", False), (21, "Apache-2.0", False), (21, "ISC", False)]


def test_full_licence_texts(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1",
             "LGPL-3.0", "MPL-2.0"]
    full = {name: max(licences.LICENCES[name], key=len) for name in names}
    texts = [(i, "Our licence\n\n" + full[name] + "\n\nThe end.") for i, name in enumerate(names)]
    terms = full["GPL-3.0"].split("END OF TERMS")[0]
    texts += [(20, full["GPL-3.0"]), (21, terms), (22, terms[: len(terms) // 2])]
    found = licences.find_licences(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == [
        *((i, name, False) for i, name in enumerate(names)), (20, "GPL-3.0", True), (21, "GPL-3.0", False)]


def test_quality_on_held_out_documents(spark):
    draw, texts, labels = random.Random(3), [], []
    for i in range(500):
        own, good = prose(i % 90, draw.randint(5, 80)), i % 3 > 0
        if not good:
            own = [w + "***" for w in own] if i % 2 else [w for w in own[:9] for _ in range(9)]
        texts.append((i, " ".join(own)))
        labels.append((i, int(good)))
    docs = documents(spark, texts + [(i + 1000 if i else None, t) for i, t in odd_texts()])
    marks = spark.createDataFrame(labels + [(None, 1), (7000, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, marks)
    rows = quality.score_quality(docs, model).where(
        "text is not null").withColumn("held", quality.held_out(F.col("doc_id"))).collect()
    held = [(r["score"], dict(labels)[r["doc_id"]]) for r in rows
            if r["held"] and r["doc_id"] in dict(labels)]
    assert len(held) > 80 and np.mean([(s >= 0.5) == q for s, q in held]) > 0.97
    scores = [r["score"] for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    blind = quality.learn_quality(docs, marks.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, blind).collect()} == {0.5}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="{ad}">Buy this now, it is very cheap today
and only today, so be quick about it!</div>{begin}<h1>Ti&amp;tle</h1><p>Some <b>bo</b>ld text,<br>
that goes&nbsp;on for long enough to be the main part of the page, as articles do; it has sentences.</p>
<form>Your name <input></form><p>End.</p>{end}<div id="comments"><p>Nice, I like it a lot!</p></div>
<footer>&copy; Somebody, all rights reserved</footer></body></html>"""
TEXT = ("Ti&tle Some bold text, that goes on for long enough to be the main part of the page, as "
        "articles do; it has sentences. End.")


def test_main_text_of_pages(spark):
    labelled = PAGE.format(ad="x1", begin="<article>", end="</article>")
    bare = PAGE.format(ad="x1", begin="<div>", end="</div>").replace("<form>Your name <input></form>", "")
    pages = [(1, "u", labelled), (1, "u", labelled), (2, None, bare), (3, "u", None), (4, "u", ""),
             (5, "u", "<p></p>"), (6, "u", "no <b>tags"), (7, "u", "<div <<< &bogus; <p"),
             *[(10 + i, "u", labelled) for i in range(30)]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = page_text.extract_text(frame).collect()
    found = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert found[1] == found[2] == TEXT
    assert found[3] == found[4] == found[5] == "" and found[6] == "no tags"
    assert page_text.extract_text(frame.limit(0)).count() == 0


STORY = "<p>" + " ".join(["Plain words of a story."] * 9) + "</p>"


def found_text(spark, page, others):
    frame = spark.createDataFrame([(0, "u", page), *[(i + 1, "u", o) for i, o in enumerate(others)]],
                                  "page_id long, url string, html string")
    return page_text.extract_text(frame).where("page_id = 0").first()["text"]


def test_lists_and_tables_of_an_article_stay_though_menus_use_them(spark):
    menu = "<ul><li><a href='/'>Home</a></li></ul><table><tr><td><a href='/'>News</a></td></tr></table>"
    others = [f"<body>{menu}<nav>{menu}</nav><article>{STORY}</article></body>"] * 40
    story = STORY + "<ul><li>First item</li></ul>" + STORY + "<table><tr><td>Cell</td></tr></table>"
    want = " ".join(re.sub("<[^>]*>", " ", story).split())
    for name in ("article", "div"):
        page = f"<body>{menu}<{name}>{story}</{name}></body>"
        assert found_text(spark, page, others) == want


def test_containers_around_the_whole_text_do_not_empty_it():
    want = " ".join(re.sub("<[^>]*>", " ", STORY).split())
    for around in ("form", "div class='layout has-sidebar'", "div class='elementor-widget-container'"):
        end = f"</{around.split()[0]}>"
        for begin, close in (("<article>", "</article>"), ("<div>", "</div>"),
                             (f"<article><{around}>", f"{end}</article>")):
            page = (f"<body><{around}><nav>Home and more</nav>{begin}{STORY}{close}"
                    f"<div class='sidebar'>Other stories</div>{end}</body>")
            assert page_text.main_text(page, {}) == want, page
    title = f"<article><header><h1>Title</h1></header>{STORY}<form>Your name</form></article>"
    assert page_text.main_text(title, {}) == "Title " + want
    replies = f"<article>{STORY}</article><div id='comments'><article>Nice story!</article></div>"
    assert page_text.main_text(replies, {}) == want


def test_the_story_wins_over_labelled_teasers_and_comments():
    want = " ".join(re.sub("<[^>]*>", " ", STORY).split())
    teasers = "<article><h3>Another story</h3><p>Read on</p></article>" * 9
    comments = "<div id='comments'>" + "<article>A comment of some length.</article>" * 9 + "</div>"
    for page in (f"<div>{STORY}</div>{teasers}", f"{teasers}<div>{STORY}</div>{comments}",
                 f"<article>{STORY}</article><div>More on other pages</div>{comments}"):
        assert page_text.main_text(f"<body><nav>Home</nav>{page}</body>", {}) == want, page


def test_rare_foreign_elements_count_in_any_number(spark):
    boxes = [f"<div class='x{i}'>Buy this very cheap thing now</div>" for i in range(4)]
    labelled = [f"<body>{box}<article>{STORY}</article></body>" for box in boxes for _ in range(30)]
    bare = [f"<body>{box}<div>{STORY}</div></body>" for box in boxes]
    frame = spark.createDataFrame([(i, "u", page) for i, page in enumerate(bare + labelled + [None])],
                                  "page_id long, url string, html string")
    want = " ".join(re.sub("<[^>]*>", " ", STORY).split())
    for most in (2, 50_000):
        rows = page_text.extract_text(frame, most).collect()
        assert len(rows) == 125 and {r["text"] for r in rows if r["page_id"] < 124} == {want}
