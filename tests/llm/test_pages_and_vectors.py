"""Operators on pages, addresses, vectors and messages, on small made-up rows."""

import numpy as np
import pytest

from feedline.llm import neighbours, page_text, quotations, url_filter


def test_main_text_leaves_furniture_out():
    article = "The first paragraph of the article, with a comma, is long enough."
    page = f"""<!doctype html><head><title>No</title><style>p{{}}</style></head><body class="page">
    <header>Site name</header><nav><a href=x>Home</a></nav><div class='notice'>We use cookies</div>
    <div id=main><h1>A &amp; B</h1><p>{article}<p>Short <b>one</b>,   with&nbsp;space.<script>var a = "</p>";</script>
    <ul><li>point<li>other</ul><form><p>Write to us, please, we answer soon.</p></form></div>
    <div class="comments"><p>{article * 3}</p></div><aside>More</aside><footer>End</footer>"""
    assert page_text.main_text(page) == f"A & B\n{article}\nShort one, with space.\npoint\nother"
    assert page_text.main_text(None) == page_text.main_text("<p></p><!-- x") == ""
    assert page_text.main_text("plain words < 3") == "plain words < 3"


def test_all_blocks_of_an_article_are_kept():
    paragraph = "A long paragraph, with commas, that earns the points of its container."
    parts = f"<h1>Title</h1><div>{f'<p>{paragraph}</p>' * 5}</div><div><p>One closing line</p></div>"
    expected = "\n".join(["Title", *[paragraph] * 5, "One closing line"])
    for tag in ("article", "main"):
        assert page_text.main_text(f"<body><div>Elsewhere</div><{tag}>{parts}<nav>Next</nav></{tag}></body>") == expected


def test_names_do_not_hide_the_article():
    text = "The text of the article, with a comma, is long enough."
    # The author and the comment are made up.
    other = "<div class='author'><p>Ann writes about birds, and about rivers.</p></div><div class='comments'><p>Nice, very nice, thank you all.</p></div>"
    for start, end in (
        ('<div class="content with-sidebar">', "</div>"),
        ('<article class="post has-comments">', "</article>"),
        ('<main id="share">', "</main>"),
        ('<div class="widget"><article>', "</article></div>"),
    ):
        assert text in page_text.main_text(f"{start}{f'<p>{text}</p>' * 5}{end}{other}")
        assert "Nice" not in page_text.main_text(f"{start}{f'<p>{text}</p>' * 5}{end}{other}")
    assert page_text.main_text("<div class='notice'><p>Closed today</p></div>") == "Closed today"


def test_ids_of_headings_and_sections_hide_nothing():
    text = "The text of the article, with a comma, is long enough."
    parts = [f'<h2 id="related-work">Related work</h2><p>{text}</p>', f'<section id="social-impact"><h2>Impact</h2><p>{text}</p></section>']
    expected = f"{text}\nRelated work\n{text}\nImpact\n{text}"
    for tag in ("article", "main", "div"):
        assert page_text.main_text(f"<body><{tag}><p>{text}</p>{''.join(parts)}</{tag}></body>") == expected


def test_comments_marked_up_as_articles_are_left_out():
    text = "The text of the article, with a comma, is long enough."
    # The comments are made up.
    comments = "<article class='comment'><p>Nice, very nice, thank you all for this.</p></article>" * 20
    assert page_text.main_text(f"<body><article class='post'><p>{text}</p></article>{comments}</body>") == text
    assert page_text.main_text(f"<body><article><p>{text}</p>{comments}</article></body>") == text
    assert page_text.main_text(f"<body><div><p>{text}</p></div><section id='comments'>{comments}</section></body>") == text


def test_deeply_nested_pages_take_linear_time():
    depth = 60_000
    page = "<div>" * depth + "<p>Deep text, long enough to earn points.</p></ul>" * depth
    assert page_text.main_text(page).count("\n") == depth - 1


def test_extracted_rows_keep_ids_and_repeats(spark):
    rows = [(1, "u", "<p>é one</p>"), (1, "u", "<p>é one</p>"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "'x' as text")
    found = sorted(map(tuple, page_text.extract_text(pages).collect()), key=repr)
    assert found == [(1, "u", "é one", 5), (1, "u", "é one", 5), (None, None, "", 0)]


def test_url_rules_and_model(spark):
    urls = {
        "http://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://shop.com": ("shop.com", "", None, "allow"),
        "https://a.net/es/1#/": ("a.net", "/es/1", "net/es/", "block"),
        "https://inet/es/": ("inet", "/es/", None, "allow"),
        "https://best-casino-pills.example.org/": ("best-casino-pills.example.org", "/", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = url_filter.judge_urls(pages, url_filter.labelled_addresses(spark)).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(urls.values())


def test_addresses_that_the_model_has_not_seen(spark):
    # Made-up addresses on themes of the training table, and ordinary ones in invented words.
    unwanted = "casino-royal.example/en/4 pills-direct.example/ www.free-bets.example/x/12 spam-sender.example/de/7 adult-films.example/ track-ads.example/p"
    ordinary = "thanthi.example/en/44 www.ndoreth.example/ blog.heating.example/de/9 m.lakeside.example/fr/3 orthnti.example/es/21 library.example/books"
    urls = [f"https://{address}" for address in (unwanted + " " + ordinary).split()]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.judge_urls(pages, url_filter.labelled_addresses(spark), rules={"none.test/": "allow"}).orderBy("page_id").collect()
    assert [row["verdict"] for row in found] == ["block"] * 6 + ["allow"] * 6
    assert url_filter.judge_urls(pages.limit(0), url_filter.labelled_addresses(spark)).count() == 0


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1000)
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 16 * 40)
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(3000, 16)) * pick.uniform(0.5, 2, size=(3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + unusable + rows[:50], "id bigint, vector array<double>")
    found = neighbours.nearest(table, table.where("id % 20 = 0"), k=20).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), -scores.round(12)))[:20]))
    assert hits / len(found) > 0.9
    few = neighbours.nearest(table.where("id < 3"), table.where("id = 0")).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_recall_of_full_shards_without_ranking_them_whole():
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(neighbours.SHARD_ROWS, 64))
    queries = pick.normal(size=(100, 64))
    wanted = int(neighbours.CANDIDATES * len(vectors) ** neighbours.GROWTH)
    hits = ranked = 0
    for query, rows in zip(queries, neighbours.PrefixForest(vectors).candidates(queries, wanted)):
        hits += np.isin(np.argsort(-(vectors @ query))[:20], rows).sum()
        ranked += len(rows)
    assert hits > 0.9 * 20 * 100 and ranked < 0.6 * 100 * len(vectors)


@pytest.mark.parametrize("wanted", [0, 40, 700, 10**6])
@pytest.mark.parametrize("bits", [3, 32])
def test_trees_go_up_one_after_another_until_they_hold_enough(wanted, bits):
    pick = np.random.default_rng(6)
    vectors = pick.normal(size=(200, 4))
    vectors[:60] = vectors[0]
    queries = np.concatenate([vectors[50:70], pick.normal(size=(20, 4))])
    forest = neighbours.PrefixForest(vectors, trees=8, bits=bits)
    stored, asked = (forest.hash(np.column_stack((v, extra))) for v, extra in [
        (vectors, np.sqrt((vectors**2).sum(axis=1).max() - (vectors**2).sum(axis=1))), (queries, np.zeros(len(queries))),
    ])
    for query, found in enumerate(forest.candidates(queries, wanted)):
        levels = [(stored >> (bits - n)) == (asked[:, query, None] >> (bits - n)) for n in range(bits + 1)]
        shared = max([n for n, runs in enumerate(levels) if runs.sum() >= wanted], default=0)
        runs = levels[min(shared + 1, bits)].copy()
        for tree in range(8):
            if runs.sum() < wanted:
                runs[tree] = levels[shared][tree]
        assert found.tolist() == np.flatnonzero(runs.any(axis=0)).tolist()


def test_descent_ends_where_runs_are_too_small(monkeypatch):
    pick = np.random.default_rng(7)
    forest = neighbours.PrefixForest(pick.normal(size=(1000, 8)), trees=4)
    searches, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *args: searches.append(args) or search(*args))
    assert len(list(forest.candidates(pick.normal(size=(50, 8)), 1000))) == 50
    # A quarter of the rows in each tree share two or three bits of the 32.
    assert len(searches) < 10 * 2 * 4


def test_chats_follow_quotations(spark):
    # Made-up messages; 4 answers 1 although 3 came between them.
    rows = [
        (1, 1, "user", "How far is it?\nI walk."),
        (1, 2, "assistant", "On Monday, Ann wrote:\n> how far is it\n> I walk.\n\nTwo miles."),
        (1, 3, "user", "Thanks!\n> Two miles.\n> > How far is it?"),
        (1, 4, "assistant", ">How far is it?\nBy the road three."),
        (1, 4, "assistant", ">How far is it?\nBy the road three."),
        (2, 1, "user", "> Two miles."),
        (2, 2, None, None),
        (None, 1, "user", "lost"),
    ]
    messages = spark.createDataFrame(rows, "conversation int, message int, role string, text string").selectExpr("*", "1 as thread")
    found = quotations.format_chats(messages).orderBy("conversation", "thread", "depth", "message").collect()
    assert [(r["conversation"], r["thread"], r["depth"], r["message"], r["reply_to"], r["text"]) for r in found] == [
        (1, 1, 0, 1, None, "How far is it?\nI walk."),
        (1, 1, 1, 2, 1, "Two miles."),
        (1, 1, 1, 4, 1, "By the road three."),
        (1, 1, 2, 3, 2, "Thanks!"),
        (2, 1, 0, 1, None, ""),
        (2, 2, 0, 2, None, ""),
    ]
    assert found[1]["chat"] == "<|assistant|>\nTwo miles.\n<|end|>\n"


def test_deeper_quotations_stand_in_for_missing_messages(spark):
    # Made-up messages; the one between 1 and 3 is missing.
    rows = [(1, 1, "user", "How far is it?\nI walk."), (1, 3, "user", "Thanks!\n> Two miles.\n> > How far is it?\n> > I walk.")]
    messages = spark.createDataFrame(rows, "conversation int, message int, role string, text string")
    found = quotations.format_chats(messages).orderBy("message").collect()
    assert [(r["thread"], r["depth"], r["reply_to"]) for r in found] == [(1, 0, None), (1, 1, 1)]


def test_wrapped_repeated_and_introduced_quotations(spark):
    # Made-up messages: 3 quotes 1 in lines of another width, 5 answers the later thanks.
    rows = [
        (1, 1, "user", "The ferry leaves the old pier at nine. It takes\nan hour to reach the island."),
        (1, 2, "assistant", "Thanks!"),
        (1, 3, "user", "On Monday, Ann wrote:\n\n> The ferry leaves the old\n> pier at nine. It takes an hour to\n> reach the island.\nWe missed it."),
        (1, 4, "assistant", "Thanks!\nOn reflection she wrote:\nnothing."),
        (1, 5, "user", "> Thanks!\nNot at all."),
    ]
    messages = spark.createDataFrame(rows, "conversation int, message int, role string, text string")
    found = quotations.format_chats(messages).orderBy("message").collect()
    assert [r["reply_to"] for r in found] == [None, None, 1, None, 4]
    assert found[2]["text"] == "We missed it." and found[3]["text"] == rows[3][3]


def test_different_messages_with_one_number_are_kept(spark):
    # Made-up messages: two share a number with an empty one, two have none.
    rows = [
        (1, 1, "user", "How far is it?"),
        (1, 1, "user", "Where is the ferry?"),
        (1, 1, "user", None),
        (1, 2, "assistant", "At the pier.\n> Where is the ferry?"),
        (1, 2, "assistant", "Two miles.\n> How far is it?"),
        (1, None, "user", "Hello"),
        (1, None, "user", "Anyone?"),
        (1, None, "user", "Anyone?"),
    ]
    messages = spark.createDataFrame(rows, "conversation int, message int, role string, text string")
    found = quotations.format_chats(messages).collect()
    texts = {r["key"]: r["text"] for r in found}
    assert sorted((r["text"], texts[r["thread_key"]], texts.get(r["reply_to_key"]), r["depth"]) for r in found) == [
        ("", "", None, 0),
        ("Anyone?", "Anyone?", None, 0),
        ("At the pier.", "Where is the ferry?", "Where is the ferry?", 1),
        ("Hello", "Hello", None, 0),
        ("How far is it?", "How far is it?", None, 0),
        ("Two miles.", "How far is it?", "How far is it?", 1),
        ("Where is the ferry?", "Where is the ferry?", None, 0),
    ]


def test_long_reply_chains_reach_their_root(spark):
    chain = spark.range(1, 300).selectExpr("1 as conversation", "id as message", "id - 1 as reply_to")
    found = quotations.reply_trees(chain).collect()
    assert len(found) == 299 and all(r["thread"] == 0 and r["depth"] == r["message"] for r in found)
