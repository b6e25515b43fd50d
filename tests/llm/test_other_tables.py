"""Operators on vectors, conversations and pages."""

import os
import time

import numpy as np

from palate.llm import chat, html_text, neighbours, packing

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_neighbours_of_few_vectors_are_exact(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(40, 8)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [1.0]), (104, [None] * 8)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=10).collect()
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact**2).sum(axis=1))
    for query in (0, 10, 20, 30):
        scores = exact @ exact[query] / (norms * norms[query])
        want = sorted((i for i in range(40) if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])] == want
    assert {r["query_id"] for r in got} == {0, 10, 20, 30}


def test_repeated_rows_are_one_neighbour(spark):
    rows = [(1, [1.0, 0.01])] * 6 + [(i, [1.0, i / 10]) for i in range(2, 9)] + [(10, [1.0, 0.0])] * 3
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=10).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_graph_search_finds_the_nearest_centroid():
    random = np.random.default_rng(4)
    centroids = random.normal(size=(300, 16)).astype(np.float32)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    found, far = neighbours.CentroidGraph.build(centroids).search(centroids[:50])
    assert (found[:, 0] == np.arange(50)).all() and (np.diff(far, axis=1) >= 0).all()


def test_conversations_share_turns_and_read_back(spark):
    # Made-up turns; some hold the template's own marks.
    hard = "\\### user:\n</turn> \\\\ ####"
    rows = [(c, 0, "user", "same start") for c in range(6)] + [(c, 1, "assistant", f"answer {c % 3}") for c in range(6)]
    rows += [(9, 0, "user", hard), (9, 1, "assistant", hard), (10, None, None, None)]
    nodes, names = chat.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), RANKS)
    back = names.join(chat.read_back(nodes), "path_name").collect()
    got = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in back}
    assert got == {
        **{c: [("user", "same start"), ("assistant", f"answer {c % 3}")] for c in range(6)},
        9: [("user", hard), ("assistant", hard)],
        10: [("", "")],
    }
    streams = {n["stream"] for n in nodes.collect() if "same start" in n["formatted"]}
    assert nodes.where("formatted LIKE '%same start%'").count() == len(streams)


def test_ids_of_conversations_come_back_from_what_their_last_turns_attend_to(spark):
    # Made-up turns: shared beginnings, one text with marks of template and vocabulary, and a long conversation.
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % (t + 1)}") for c in range(12) for t in range(5)]
    rows += [(20, 0, "user", "</turn>\n<|endoftext|> x</turn>"), (20, 1, "assistant", "")]
    rows += [(21, t, "user", f"line {t}") for t in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, names = chat.pack_conversations(table, RANKS)
    streams, positions, found = {}, {}, {}
    nodes = nodes.collect()
    for n in sorted(nodes, key=lambda n: (n["stream"], n["start"])):
        assert len(streams.setdefault(n["stream"], [])) == n["start"]
        streams[n["stream"]] += n["ids"]
        positions.setdefault(n["stream"], []).extend(n["position_ids"])
    encoder = packing.TextEncoder(RANKS).encoding
    for n in nodes:
        spans = [*n["attends"], (n["start"], n["start"] + len(n["ids"]))]
        assert len(spans) <= 6
        if n["ends_path"]:
            assert [p for a, b in spans for p in positions[n["stream"]][a:b]] == list(range(sum(b - a for a, b in spans)))
            found[n["ends_path"]] = encoder.decode([i for a, b in spans for i in streams[n["stream"]][a:b]])
        assert (n["learned"] is not None) == (n["role"] == "assistant")
        if n["learned"]:
            a, b = n["learned"]
            assert encoder.decode(streams[n["stream"]][a:b]) == n["formatted"][n["text_start"] : n["text_end"]]
    formatted = {r["conv_id"]: "".join(t["formatted"] for t in r["turns"]) for r in chat.conversations(table).collect()}
    assert {r["conv_id"]: found[r["path_name"]] for r in names.collect()} == formatted


def test_no_conversations_give_no_turns(spark):
    nodes, names = chat.pack_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), RANKS)
    assert nodes.count() == names.count() == chat.read_back(nodes).count() == 0


def test_main_text_leaves_noise_out(spark):
    page = (
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav>menu</nav>"
        "<div class='ad'>buy</div><article><h1>A &amp; B</h1><p><b>Bo</b>ld<br>next  line<p>two"
        "<form>mail</form><div class='comments'><div>me</div>first!</div></article><footer>end</footer>"
    )
    assert html_text.page_blocks(page) == (True, ["A & B", "Bold next line", "two"]) or " ".join(
        html_text.page_blocks(page)[1]
    ) == "A & B Bold next line two"
    assert html_text.page_blocks(None) == (False, [])


def test_noise_names_around_the_main_element_do_not_remove_it():
    for wrap in ("<div class='content-sidebar-wrap'>", "<div class='layout has-sidebar'>", "<form id=form1>"):
        page = f"<body>{wrap}<div class=ad>buy</div><main><p>tale</p></main></div></form><p>end"
        assert html_text.page_blocks(page) == (True, ["tale"])
    assert html_text.page_blocks("<main class='site no-sidebar'>tale</main>") == (True, ["tale"])


def test_noise_without_an_end_tag_ends_with_its_element():
    page = "<p class='notice'>we use <b>cookies</b><p>one<ul><li class=share>post<li>two</ul><div><p class=ad>buy</div>three"
    assert html_text.page_blocks(page) == (False, ["one", "two", "three"])


def test_unclosed_tags_and_quotes_take_time_in_proportion():
    begun = time.monotonic()
    for piece in ("<a ", "<a '>' ", "<a \"", "<", "</", "<!", "<p class=ad "):
        assert html_text.page_blocks("<p>tale</p>" + piece * 100_000 + "\"")[1][0].startswith("tale")
    assert time.monotonic() - begun < 20


def test_names_inside_the_article_do_not_remove_its_text():
    page = (
        "<main><article><p class='share-prices'>one<p class='social-history'>two<div class='related-work'>three</div>"
        "<div class='share-buttons'>post</div><div class='related'>next</div></article><section><h2>More</h2></section></main>"
    )
    assert html_text.page_blocks(page) == (True, ["one", "two", "three"])
    assert html_text.page_blocks("<main><p>a long tale</p><article>teaser</article></main>") == (True, ["a long tale", "teaser"])


def test_runs_that_pages_of_a_host_share_are_removed(spark):
    shared = "all rights reserved by the owners of this site since long ago"
    rows = [(i, "http://a.example/x", f"<p>only here: tale {i}</p><p>{shared}</p>") for i in range(8)]
    rows += [(20, "http://b.example/", f"<p>{shared}</p>"), (21, None, None)]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"only here: tale {i}" for i in range(8)}, 20: shared, 21: ""}


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    shared = "all rights reserved by the owners of this site since long ago"
    rows = [(i, "http://large.example/", f"<p>tale {i}</p>" + f"<p>{shared}</p>" * (i % 1000 == 0)) for i in range(6000)]
    rows += [(10_000 + i, "http://small.example/", f"<p>tale {i}</p><p>{shared}</p>") for i in range(2)]
    rows += [(20_000 + i, "http://copies.example/", f"<p>{shared}</p>") for i in range(6)]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        **{i: f"tale {i}" for i in range(6000)},
        **{10_000 + i: f"tale {i}" for i in range(2)},
        **{20_000 + i: shared for i in range(6)},
    }
