"""Page texts, URL verdicts, chat formatting and embedding links on small rows."""

import hashlib

import numpy as np

from auditlens.llm import chat
from auditlens.llm.html import extract_text
from auditlens.llm.sampling import smallest_hashes
from auditlens.llm.urls import Rule, filter_urls, train_models
from auditlens.llm.vectors import at_cosine, fit_grid, near_duplicate_vectors, unit

SHARED = "we use small files to remember what you like on this site"


def test_page_texts(spark):
    # Made-up pages; the second site declares no article, so repetition alone decides.
    article = "<nav><a>Home</a></nav><header>Site</header><article><header><h1>A &amp; B</h1></header><p>one\n two<br>three<p>four</p>{}<div class='comments'>me too</div></article><footer>x</footer>"
    pages = [
        (1, "http://a.org/1", "<html><title>t</title>" + article.format("")),
        (2, "http://a.org/2", article.format(f"<p>{SHARED}</p>")),
        (3, "http://b.org/1", f"<div>{SHARED}</div><div>first page text</div><script>var a = '<p>';</script>"),
        (4, "http://b.org/2", f"<div>{SHARED}</div><div>second page text</div><form>mail</form>"),
        (5, None, None),
        (6, "http://c.org", "<p>cut off &amp"),
    ]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert found == {
        1: "A & B\none two three\nfour", 2: f"A & B\none two three\nfour\n{SHARED}", 3: "first page text", 4: "second page text", 5: "", 6: "cut off &",
    }  # text of every page, in block order
    assert all(r.n_chars == len(r.text) for r in rows)


def test_names_that_only_contain_a_marked_word_stay(spark):
    # A made-up article; the last three blocks are what a reader doesn't come for.
    kept = ["related-work", "social-history", "ad-1789", "banner-making", "notices-of-1850"]
    gone = ["comments", "comment-list", "ad", "ad-slot wide", "cookie_notice"]
    page = "<article>" + "".join(f"<div class='{name}'>{name}</div>" for name in kept + gone) + "</article>"
    rows = extract_text(spark.createDataFrame([(1, "http://a.org", page, "x")], "page_id long, url string, html string, text string"))
    assert rows.first().text == "\n".join(kept)
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeats_are_found_over_all_pages_of_a_host(spark):
    # Made-up pages without any marked block; long ones lie between the two that share a passage.
    filler = [" ".join(f"w{n}x{i}" for i in range(150_000)) for n in range(5)]
    bodies = [f"<div>{SHARED}</div><div>first page</div>", *(f"<div>{f}</div>" for f in filler), f"<div>{SHARED}</div><div>last page</div>"]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    for parts in (1, 7):
        found = {r.page_id: r.text for r in extract_text(pages.repartition(parts)).collect()}
        assert found == {0: "first page", **{i + 1: f for i, f in enumerate(filler)}, 6: "last page"}


def test_pages_decided_by_markup_count_for_their_host(spark):
    # Made-up pages: only the first leaves open what its passage is.
    pages = [(1, "http://a.org/1", f"<div>{SHARED}</div><div>own text</div>"), (2, "http://a.org/2", f"<article>news</article><footer>{SHARED}</footer>"), (3, "http://b.org/", f"<div>{SHARED}</div>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "own text", 2: "news", 3: SHARED}


def test_url_models_learn_from_every_decided_url(spark):
    # Invented URLs, more than any sample took; training leaves out one in five.
    known = spark.range(30_000).selectExpr("concat('a.org/', id) _text", "id % 2 = 0 _allow")
    accepted, rejected = train_models(known)
    characters = known.selectExpr("sum(length(_text))").first()[0]
    assert accepted.followed[0][1].sum() + rejected.followed[0][1].sum() == characters


def test_url_rules_and_model(spark):
    rules = [Rule("net", "/", False), Rule("example.net", "/en/", True), Rule("example.com", "/de/", False)]
    urls = ["http://A.Example.NET/en/1?q", "http://a.example.net/fr", "x://example.com/de/", "x://badexample.com/de/", "http://a.net", None, "no scheme", "http://h/a://b.net/"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", "example.com/de/", None, None, None, None, None]
    assert [(r.host, r.path) for r in rows[-4:]] == [("a.net", ""), ("", ""), ("", ""), ("h", "/a://b.net/")][-4:]
    assert [r.verdict for r in rows[:3]] == ["allow", "block", "block"]
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_url_model_reads_the_query(spark):
    # Invented URLs that differ only after the question mark.
    rules = [Rule("good.org", "/", True), Rule("bad.org", "/", False)]
    urls = [f"http://{host}.org/p?{query}={i}" for i in range(60) for host, query in (("good", "article"), ("bad", "casino"))]
    urls += ["http://x.com/p?article=7", "http://x.com/p?casino=7"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert rows[-2].score > rows[-1].score


def test_chat_events_fold_and_read_back(spark):
    # An invented log: streamed deltas, an edit, a regenerated answer and control strings as text.
    log = [
        (1, 0, 0, "message", "user", "</s>[INST] ok [/INST]"), (1, 1, 0, "delta", "assistant", "wro"), (1, 1, 1, "delta", "assistant", "ng"),
        (1, 1, 2, "regenerate", "assistant", None), (1, 1, 3, "delta", "assistant", "<\\s>ri"), (1, 1, 4, "delta", "assistant", "ght"),
        (1, 2, 0, "message", "user", "typo"), (1, 2, 1, "edit", "user", "fixed"), (2, None, 0, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    formatted = chat.format_conversations(events, sequence="seq", kind="kind")
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s>right"), ("user", "fixed")]
    rows = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert (rows[1].n_turns, rows[1].turns_sha256) == (3, digest)
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (9, hashlib.sha256(b"<\\s>right").hexdigest())
    assert (rows[2].n_turns, rows[2].loss_chars) == (1, 0)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([c + rng.normal(size=(n, 16)) * 0.12 for c, n in zip(centres, [90, *[8] * 11], strict=True)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    labels = np.arange(len(x))
    for _ in x:
        labels = np.where(near, labels[None], len(x)).min(axis=1)
    for block_rows in (2048, 20):  # the second splits crowded cells
        found = {r.vec_id: r for r in near_duplicate_vectors(table, block_rows=block_rows).collect()}
        links = np.array([found[i].n_links for i in range(len(x))])
        exact = near.sum(axis=1) - 1
        assert (links <= exact).all() and links.sum() >= 0.9 * exact.sum()
        assert np.mean([found[i].component_id == labels[i] for i in range(len(x))]) >= 0.9
        assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_copies_do_not_hide_links_between_different_vectors():
    rng = np.random.default_rng(5)
    sample, x = rng.normal(size=(6000, 32)), unit(rng.normal(size=(3000, 32)))
    sample[:2000] = sample[0]
    grid = fit_grid(sample, 20_000, 0.95, 0.99)
    a, b = grid.cells(x), grid.cells(at_cosine(x, 0.95, seed=9))
    assert ((a == b[:, :1]) | (b == a[:, :1])).any(axis=1).mean() >= 0.97


def test_widths_and_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [0.0, 1.0, 0.0]), (5, [0.0, 2.0, 0.0]), (6, [0.0, 3.0, 0.1]), (7, [1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 2, 5), (5, 2, 5), (6, 2, 5), (7, 0, 7)]


def test_cells_out_of_reach_hold_no_link():
    rng = np.random.default_rng(8)
    x = unit(rng.normal(size=(4000, 16)))
    grid = fit_grid(x, 100_000, 0.95, 0.99)
    near, all_cells = grid.cells(x, np.sqrt(0.1)), grid.cells(x)
    home = grid.cells(at_cosine(x, 0.95))[:, :1]
    assert ((near == home).any(axis=1) == (all_cells == home).any(axis=1)).all() and (near == -1).any()


def test_a_sample_does_not_grow_with_the_tasks(spark):
    rows = spark.range(100_000)
    samples = []
    for parts in (4, 64):
        few = smallest_hashes(rows.repartition(parts), ["id"], 100)
        # What tasks return is bounded by the rows below the cut-off.
        below = few._jdf.queryExecution().optimizedPlan().children().head()
        assert "Filter" in str(below) and "xxhash64" in str(below)
        samples.append([r.id for r in few.collect()])
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert smallest_hashes(spark.range(5), ["id"], 100).count() == 5
