"""Vectors, page addresses and conversations, on small rows that the tests make up."""

import numpy as np

from urbanlake.llm import neighbours, quotes, url_rules


def test_neighbours_match_brute_force_in_a_clustered_table(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(10, 32))
    x = centres[rng.integers(0, 10, 600)] + rng.normal(size=(600, 32)) * 0.6
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, [1.0])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5, block=256).toPandas()
    assert (got.groupby("query_id")["rank"].apply(list).map(lambda r: sorted(r) == [1, 2, 3, 4, 5])).all()
    found = 0
    for q in range(0, 600, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        found += len(set(np.argsort(-scores)[:5]) & set(got[got.query_id == q].vec_id))
    assert got.query_id.nunique() == 30 and found >= 0.9 * 150


def test_few_vectors_are_all_neighbours(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, -1.0), (2, -1.0)]


def test_longest_rule_wins_and_rules_are_mined_for_the_rest(spark):
    urls = [f"http://a{i % 7}.example.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(200)]
    urls += ["HTTP://X.Example.ORG/es/1?q", "http://example.org/en/12", "http://notexample.org/es/1", "http://site.net/de/5", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(pages).collect()}
    assert [got[i] for i in range(200, 206)] == [
        ("x.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/es/1", "org/", "allow"),
        ("site.net", "/de/5", None, "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_quotes_link_messages_and_leave_the_text(spark):
    # A made-up exchange.
    rows = [
        (1, 0, "user", "Where is the key?\nThanks"),
        (1, 1, "assistant", "> where is the  KEY\nUnder the mat."),
        (1, 2, "user", ">> Where is the key?\n> Under the mat.\nFound it."),
        (1, 3, "user", "Another matter."),
        (1, 4, "user", None),
        (2, 0, "user", "> Under the mat.\nNo source here."),
        (1, 5, "assistant", "> Another matter.\n>\n>>> 1 + 1\n2\n> To be, or not to be\nSo it goes."),
    ]
    got = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r.conv_id, r.turn): r for r in got}
    assert [by[1, t].reply_to for t in range(5)] == [None, 0, 1, None, None]
    assert by[1, 2].quoted == [0, 1] and by[1, 2].text == "Found it."
    assert by[1, 0].thread == by[1, 2].thread != by[1, 3].thread
    assert by[2, 0].reply_to is None and by[2, 0].text == "> Under the mat.\nNo source here."
    assert by[1, 5].reply_to == 3 and by[1, 5].text == ">>> 1 + 1\n2\n> To be, or not to be\nSo it goes."


def test_wrapped_partial_and_repeated_quotes_find_the_message_answered(spark):
    # A made-up exchange.
    long = "The train to the coast leaves at nine from the old station, and the last one back is at ten in the evening."
    rows = [
        (1, 0, long + "\n\nBring a coat."),
        (1, 1, "Thanks"),
        (1, 2, "> The train to the coast leaves at nine from\n> the old station, and the last one back is at\n> ten in the evening.\n>\n> Bring a coat.\nFine."),
        (1, 3, "Thanks"),
        (1, 4, "> Thanks\nYou are welcome."),
        (1, 5, "> leaves at nine from the old\n> station, and the last one back\nIs that sure?"),
        (1, 2500, "> You are\n> welcome.\nLate answer."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string").selectExpr("*", "'user' as role")
    got = {r.turn: r for r in quotes.link_quotes(messages).collect()}
    assert {t: r.reply_to for t, r in got.items()} == {0: None, 1: None, 2: 0, 3: None, 4: 3, 5: 0, 2500: 4}
    assert got[2].text == "Fine." and got[5].quoted == [0]


def test_threads_are_found_without_python_on_the_executors(spark, monkeypatch):
    # Made-up messages: a chain of twelve, a branch at its third one, and a message alone.
    answers = {**{t: t - 1 for t in range(1, 12)}, 12: 2}
    rows = [(1, t, "user", (f"> Message number {answers[t]}\n" if t in answers else "") + f"Message number {t}") for t in range(14)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(messages), name, None)
    got = {r.turn: r for r in quotes.link_quotes(messages).collect()}
    assert {t: r.reply_to for t, r in got.items() if r.reply_to is not None} == answers
    assert len({got[t].thread for t in range(13)}) == 1
    assert got[13].thread != got[0].thread


def test_no_messages_pages_or_vectors(spark):
    assert quotes.link_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert url_rules.judge_pages(spark.createDataFrame([], "page_id long, url string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
