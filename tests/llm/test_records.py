"""Archives, page text and chat formatting: exact round trips and small pages."""

import gzip
import hashlib
import io
import random
import time

import pytest
from pyspark.sql import functions as F

from painel.llm import chat, html_text, warc


def test_archives_return_every_payload(spark):
    long = "é" * 1_500_000
    rows = [(1, "http://a/ü x", "<p>short</p>"), (2, None, None), (3, "u", "y" * 1000), (4, "u", "y" * 1000), (5, "u", "y" * 999), (6, "u", "y" * 999), (7, "", long)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")
    found = {int(r["record_id"]): r for r in warc.round_trip(pages).collect()}
    assert len(found) == len(rows)
    for i, _, text in rows:
        data = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items() if r["record_type"] == "revisit"} == {3: ("revisit", "4")}
    assert warc.round_trip(pages.limit(0)).count() == 0


def test_long_payloads_come_in_chunks_and_damage_is_noticed():
    data = random.Random(1).randbytes(2500)
    head = warc.record_head("a b", None, hashlib.sha1(data).hexdigest(), len(data), None, "2024-01-01T00:00:00Z")
    stream = lambda b: gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(b)))
    rows = list(warc.read_chunks(stream(head + data + b"\r\n\r\n"), 1000))
    assert [r[1] for r in rows] == [0, 1, 2] and [r[5] for r in rows] == [1000, 2000, 2500] and [r[7] for r in rows] == [False, False, True]
    assert b"".join(r[8] for r in rows) == data and rows[1][6] == hashlib.sha1(data[:2000]).hexdigest()
    for damaged in (data[:-1] + b"?", data[:-9]):
        with pytest.raises(ValueError):
            list(warc.read_chunks(stream(head + damaged), 1000))


# A page made up for the test.
PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>One &amp;\n two</h1><p>Some <b>bo</b>ld text<br>goes on.<p>Unclosed<aside>Aside</aside>
<div class=ad>Buy</div><form><label>Mail</label></form><section id="comments"><p>A reader's comment that is long enough to look like part of the article.</p></section>
</article><footer>Foot</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None), (3, "", ""), (4, "plain & simple", ""), (5, "<p" * 5000, "")], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found[1] == "One & two Some bold text goes on. Unclosed" and found[2] == found[3] == "" and found[4] == "plain & simple"


# Texts made up for the tests.
TOWN = "<h1>Rain</h1><p>The river rose again.</p><p>It flooded the lower town for three days.</p>"
TOWN_TEXT = "Rain The river rose again. It flooded the lower town for three days."


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar">{TOWN}</div>',
    f'<section id="full-text-search">{TOWN}</section>',
    f'<article>{TOWN.replace("<h1>", "<h1 id=related-work>")}</article>',
    f'<form action="/"><nav><a href="/">Home</a></nav><div>{TOWN}</div><footer>Foot</footer></form>',
    f'<div class="modal"><main>{TOWN}</main></div>',
    f'<div class="banner"><article>{TOWN}</article></div><aside><article><a href="/x">Another story</a></article></aside>',
])
def test_names_around_an_article_do_not_remove_it(page):
    assert html_text.main_text(page) == TOWN_TEXT


@pytest.mark.parametrize("page", [
    f'<p class="notice">We use cookies<article>{TOWN}</article>',
    f'<p class="notice">We use cookies<div>{TOWN}</div>',
    f'<p class="notice">We use cookies{TOWN}',
    '<p class="notice">We use cookies<hr>' + TOWN_TEXT,
    f'<table><tr><td><p class="notice">We use cookies<td>{TOWN}</table>',
])
def test_block_elements_end_an_open_paragraph(page):
    assert html_text.main_text(f"<body>{page}</body>") == TOWN_TEXT


def test_drawings_and_formulas_do_not_remove_text():
    assert html_text.main_text(f'<svg class="icon"/>{TOWN}') == TOWN_TEXT
    assert html_text.main_text(f'<svg class="icon"/>{TOWN}<svg><title>Logo</title><text>Logo</text></svg>') == TOWN_TEXT
    assert html_text.main_text(f'<svg class="icon">{TOWN}') == TOWN_TEXT
    assert html_text.main_text(f"<svg><title/></svg>{TOWN}") == TOWN_TEXT
    assert html_text.main_text("<p>Let <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math> hold, <math/>then stop.</p>") == "Let x=2 hold, then stop."


def test_long_text_counts_against_the_form_around_it():
    long = "It flooded the lower town for three days. " * 8
    assert html_text.main_text(f"<form><h1>Rain</h1><p>{long}</p></form>") == f"Rain {long.strip()}"
    assert html_text.main_text("<form><label>Name</label><label>Password</label></form>") == ""


@pytest.mark.parametrize("name", ["cookie-notice", "site-footer", "siteFooter", "post-comments", "sidebar-content", "related"])
def test_names_of_boilerplate(name):
    assert html_text.main_text(f'<article>{TOWN}</article><div class="{name}"><p>Something else on the page.</p></div>') == TOWN_TEXT


def test_labels_have_the_least_cost():
    r = random.Random(2)
    for _ in range(200):
        n = r.randint(1, 8)
        costs = [r.uniform(-2, 2) for _ in range(n)]
        links = [(i, j, r.uniform(0, 2)) for i in range(n) for j in range(i) if r.random() < 0.5]
        cost = lambda x: sum(c for c, on in zip(costs, x) if on) + sum(w for i, j, w in links if x[i] != x[j])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert abs(cost([int(x) for x in html_text.cheapest_labels(costs, links)]) - best) < 1e-6


def test_conversations_survive_the_round_trip(spark):
    r = random.Random(3)
    # Texts made up of control strings and parts of them.
    part = lambda: "".join(r.choice([chat.START, chat.END, "<|", "|", "<", "\n", "\\n", "é", "assistant\n"]) for _ in range(r.randint(0, 8)))
    turns = [(c, t, r.choice(["user", "assistant", "sys\ntem", part()]), part()) for c in range(20) for t in range(5)] + [(50, 0, None, None), (51, None, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    formatted = chat.format_turns(table)
    found = {x["conv_id"]: x for x in chat.read_back(formatted).collect()}
    size = {x["conv_id"]: x["n"] for x in formatted.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("n")).collect()}
    for conv in {t[0] for t in turns}:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        digest = hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert tuple(found[conv])[1:] == (len(own), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest(), size[conv])
    assert chat.read_back(chat.format_turns(table.limit(0))).count() == 0


def test_pages_of_unclosed_elements_take_time_in_proportion_to_their_length():
    def seconds(page):
        start = time.process_time()
        html_text.main_text(page)
        return time.process_time() - start

    for part in ("<div>", "<div>word ", "<p><button><div>", "<div></b2>", "<form><main>word</main>"):
        # Eight times the page would take 64 times as long if each element looked at all around it.
        short, long = (min(seconds(part * n) for _ in range(3)) for n in (5_000, 40_000))
        assert long < 24 * short + 0.05, part


def test_deep_page_keeps_its_text():
    page = "<div>" * 100_000 + "<article><p>" + "All of this is kept. " * 30 + "</article>"
    assert html_text.main_text(page) == ("All of this is kept. " * 30).strip()
