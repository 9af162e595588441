from __future__ import annotations

import random
import re

from shelfnet.llm.decontamination import contaminated_documents
from shelfnet.llm.html_tree import read_page
from shelfnet.llm.languages import predicted_languages
from shelfnet.llm.page_text import main_blocks, page_texts, shared_places
from shelfnet.llm.secrets import documents_with_secrets, find_secrets, guess_cost, word_ranks
from tests.llm.conftest import sentence


def test_passages(spark, docs, doc_rows):
    words = doc_rows[0][1].split()
    items = [(1, " ".join(words[20:35])), (2, "nothing like it " * 4), (3, "ONE1"), (4, None), (5, ""), (6, " ".join(words[30:42])), (None, "no, id")]
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 40):  # one block of items, and several
        got = {r.doc_id: r for r in contaminated_documents(docs, items, block_bytes=block).collect()}
        assert (got[0].n_words, got[0].n_hit, got[0].n_items) == (120, 22, 2)
        assert (got[3].n_hit, got[8].n_hit, got[9].n_items, got[5].n_words, got[4].contaminated) == (22, 1, 1, 0, False)
        assert (got[None].n_hit, got[None].n_items, got[None].contaminated) == (2, 0, True)
        assert len(got) == len(doc_rows)


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)

    def text(most: int) -> str:
        return " ".join(rng.choices("abc", k=rng.randint(0, most)))

    items = [(i, text(9)) for i in range(12)] + [(50, "a b c"), (51, "a b c a b c a b c a")]
    docs = [(i, text(14)) for i in range(400)] + [(900, "a b c a b c a b c a b c z")]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), width=5)
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got.collect()}
    for doc, words in ((i, t.split()) for i, t in docs):
        hit, found = set(), set()
        for item, own in ((i, t.split()) for i, t in items):
            n = min(5, len(own))
            for window in {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) == window:
                        hit |= set(range(at, at + n))
                        found.add(item)
        assert got[doc] == (len(words), len(hit), len(found)), words



def test_languages(spark, no_docs):
    # Made-up languages: one of the letters a to e, one of u to z.
    def text(seed: int, letters: str) -> str:
        return sentence(seed, 60).translate(str.maketrans("aeiounrst", letters))

    rows = [(i, text(i, "abcdeabcd" if i % 2 else "uvwxyzuvw"), "one" if i % 2 else "two") for i in range(60)]
    rows += [(100, rows[1][1] + " " + rows[3][1] + " " + rows[2][1], None), (101, None, "one"), (102, "12 34 !", "two"), (103, "", None), (104, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predicted_languages(docs).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, _, lang in rows[:60])
    assert got[100].lang_pred == "one" and 0.55 < got[100].score < 0.8
    assert {got[i].lang_pred for i in (101, 102, 103)} == {"und"}
    assert 0 < sum(r.held_out for r in got.values()) < len(got)
    assert predicted_languages(no_docs).count() == 0
    assert {r.lang_pred for r in predicted_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).filter("lang is null")).collect()} == {"und"}


def test_secrets(spark, docs):
    # All credentials here are made up for the test.
    text = "é my_token = 'abcdefghij12' key AKIAABCDEFGHIJKLMN0 0123456789abcdef password: short; password is xK9#vQ2m! password is summer2024"
    kinds = [(kind, text[start:end]) for start, kind, end in find_secrets(text)]
    assert kinds == [(0, "token = 'abcdefghij12"), (1, "AKIAABCDEFGHIJKLMN0"), (2, "0123456789abcdef"), (3, "xK9#vQ2m")]
    assert find_secrets("token: password: abcdefghijklmnop12") == []
    assigned = "password=qZ7vKx9TbW3m password=password1234"
    assert [(kind, assigned[start:end]) for start, kind, end in find_secrets(assigned)] == [
        (0, "password=qZ7vKx9TbW3m"), (3, "qZ7vKx9TbW3m"), (0, "password=password1234")]
    rows = {r.doc_id: r for r in documents_with_secrets(docs).collect()}
    assert rows[5].spans == "" and rows[5].n_hex == 0 and len(rows) == 14


def test_ordinary_words_are_no_secrets(spark):
    # The credentials are made up for the test.
    prose = ["The token is invalid.", "Sorry, your password is incorrect!", "The passphrase is untranslatable.", "A password is case-sensitive"]
    secret = ["the password is qzkwvxjpf", "your password is qzkwvxjpf", "so the password is qzkwvxjpf"]
    rows = [*prose, *secret, "An untranslatable word", "Untranslatable, they said", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.n_guess for r in documents_with_secrets(docs).collect()}
    assert [got[i] for i in range(len(rows))] == [0] * 4 + [1] * 3 + [0] * 3
    ranks = word_ranks(docs, size=2)
    assert "untranslatable" not in ranks and ranks["the"] == 1


def test_guess_cost_knows_patterns():
    for weak, strong in (("password1", "pqsfwxrd1"), ("qwertyuiop", "qzermyuxop"), ("aaaaaaaaaa", "abzaqaxaka"), ("19870412", "59871952")):
        assert guess_cost(weak) < guess_cost(strong)
    assert guess_cost("") == 0 and guess_cost("İstanbul") > 0


def page(i: int) -> str:
    return (
        f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Menu {i}</a></nav><div><p>Our shop has everything.</div>"
        f"<div class='text'><h1>T{i} &amp; more</h1><p>{sentence(i, 9)}<br>{i}  <b>b</b>old<p>end</div><div id=comments>Nice {i}</div><footer>{i}</footer>"
    )


def test_furniture_of_a_site_is_removed(spark):
    rows = [(i, f"https://Example.org:80/{i}", page(i), 1) for i in range(15)]
    rows += [(20, None, None, 1), (21, "x", "", 1), (22, "//other.org/a", page(3), 1), (23, "u", "<article>A<p>B&lt;c</article><div>D</div>", 1)]
    got = {r.page_id: r for r in page_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    for i in range(15):
        assert got[i].text.startswith(f"T{i} & more {sentence(i, 9)} {i} bold"), got[i].text
        assert "shop" not in got[i].text and got[i].n_chars == len(got[i].text)
    assert (got[20].text, got[21].text, got[23].text) == ("", "", "A B<c")
    assert got[22].text.startswith("Our shop has everything. T3 & more")
    assert page_texts(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_articles_that_repeat_on_a_site_stay(spark):
    def html(i: int, tag: str) -> str:
        return f"<body><div><{tag}><h1>Title {i}</h1><h2>Summary</h2><p>{sentence(i, 20)}</{tag}></div>"

    rows = [(i, "//one.org/a", html(1, "section")) for i in range(20)]
    rows += [(100 + i, "//two.org/a", html(i % 2, "section")) for i in range(40)]
    rows += [(200 + i, "//marked.org/a", html(i, "article")) for i in range(20)]
    got = {r.page_id: r.text for r in page_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for first, article in ((0, lambda i: 1), (100, lambda i: i % 2), (200, lambda i: i)):
        for i in range(20):
            assert got[first + i] == f"Title {article(i)} Summary {sentence(article(i), 20)}"


def test_furniture_of_small_sites_is_removed(spark):
    def html(i: int) -> str:
        return f"<body><div class=w{'abcdefghi'[i % 9]}><b>x</b></div><div><p>Our shop has everything.</div><section><h1>Title {i}</h1><p>{sentence(i, 20)}</section>"

    rows = [(i, "//three.org/a", html(i)) for i in range(3)] + [(10, "//one.org/a", html(0))]
    got = {r.page_id: r.text for r in page_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"x {'Our shop has everything. ' if i == 10 else ''}Title {i % 10} {sentence(i % 10, 20)}" for i in (0, 1, 2, 10)}


def test_places_of_single_pages_are_folded(spark):
    rows = [("a.org", f"<body><div class={'x' * (i + 1)}><p>{sentence(i, 9)}</div>") for i in range(30)]
    got = shared_places(spark.createDataFrame(rows, "host string, html string"), 0.1).collect()
    assert sorted((r.pages, r.rare) for r in got) == [(30, 0), (30, 30)]


def test_names_hide_only_side_matter():
    def text(html: str) -> str:
        return " ".join(main_blocks(read_page(html)[0], set()))

    assert text("<div class='content has-sidebar'><p>Body</p><div class='sidebar'>Side</div></div>") == "Body"
    assert text("<article class='post comments-open'><p>Body</p><div id=comments>Nice</div></article>") == "Body"
    assert text("<article><header class='entry-header'><h1>Headline</h1></header><p>Body</p></article>") == "Headline Body"
    assert text("<div>Shop</div><div class='widget'><article class='notice'><p>Body text</p><p class=ad-1>Buy</p></article></div>") == "Body text"
    assert text("<div><p>A body without a mark</div><div id=comments><article class=comment>Nice</article></div>") == "A body without a mark"
    assert text("<article>Body</article><div class='related'><article>A teaser for another page</article></div>") == "Body"
    assert text("<aside><article>Teaser of a page</article></aside><p>Body") == "Body"


def test_forms_and_teasers_do_not_replace_the_article():
    def text(html: str) -> str:
        return " ".join(main_blocks(read_page(html)[0], set()))

    body = "<h1>Headline</h1><p>A body of several words</p>"
    assert text(f"<form action=x><nav>Menu</nav><div>{body}</div><button>Send</button></form>") == "Headline A body of several words"
    assert text(f"<form><article>{body}</article></form><p>{'Notes below the page. ' * 9}</p>").startswith("Headline A body of several words")
    assert text(f"<div>{body}</div><form><label>Your name</label><input></form>") == "Headline A body of several words"
    assert text(f"<article>Short</article><form>{body}<article>A comment</article></form>") == "Short"
    assert text(f"<div>{body}</div><div class='more-stories'><article>Teaser</article></div>") == "Headline A body of several words Teaser"


def test_reading_unclosed_markup():
    blocks, _ = read_page("A<!-- > -->B<p>one<p>two <i>th</i>ree<ul><li>x<li>y</ul><script>'</p>'</script><div class=ad>no</div>a < b")
    assert [b.text for b in blocks if not b.side] == ["AB", "one", "two three", "x", "y", "a < b"]
    assert re.fullmatch("no", next(b.text for b in blocks if b.side))
