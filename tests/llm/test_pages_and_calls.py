"""Web pages and tool calls; all pages, calls and results here are made up for the tests."""

from shopstream.llm.html_text import main_text, page_texts
from shopstream.llm.tool_calls import link_tool_calls, mismatch

STORY = "The man and the dog went to the sea in the morning, and it was a long way for them to walk."


def test_article_without_its_surroundings(spark):
    page = (f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>{STORY}</div>"
            f"<article><h1>Sea &amp; sand</h1><p>{STORY}<p>Short\n one.<script>var a='<p>';</script></article>"
            f"<section id=comments><p>{STORY}</p></section><footer>&copy; me</footer>")
    assert main_text(page) == f"Sea & sand\n\n{STORY}\n\nShort one."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    assert [r.n_chars for r in page_texts(rows).orderBy("page_id").collect()] == [len(main_text(page)), 0, 0, 0]


def test_unmarked_page_follows_its_neighbours():
    links = "<ul>" + "<li><a href=x>Some other page</a></li>" * 3 + "</ul>"
    assert main_text(f"{links}<div>Title</div><div>{STORY}</div><div>The end.</div>") == f"Title\n\n{STORY}\n\nThe end."


def test_article_without_unnamed_links_and_adverts():
    links = "<ul>" + "<li><a href=x>Some other page</a></li>" * 3 + "</ul>"
    advert = ("<div>Turbo Vacuum 3000: double suction, triple filters, free shipping! Order today, save 50 %, limited stock! "
              "Spare brushes, extra hoses, washable bags: everything half price until Sunday.</div>")
    page = f"<article><h1><a href=x>The sea</a></h1><p>{STORY}</p><p>{STORY}</p>{links}{advert}<p>{STORY}</p></article>"
    assert main_text(page) == "\n\n".join(["The sea", STORY, STORY, STORY])


def test_pages_in_languages_without_common_words():
    links = "<ul>" + "<li><a href=x>Menu</a></li>" * 3 + "</ul>"
    for story in ("Утром человек и собака пошли к морю, и дорога была для них очень долгой, но погода стояла хорошая. " * 2,
                  "Rano mężczyzna i pies poszli nad morze, a droga była bardzo długa, ale pogoda dopisywała przez cały dzień. " * 2,
                  "早上那个人和他的狗去了海边，路很长，但是天气很好。" * 6):
        assert main_text(f"{links}<div>{story}</div><div>{story}</div>{links}") == f"{story.strip()}\n\n{story.strip()}"


def test_calls_follow_what_they_refer_to(spark):
    calls = spark.createDataFrame([
        (1, "b", 1, "add", '{"y": {"$result": "a"}, "x": 1}'), (1, "a", 2, "add", '{"x": 2}'), (1, "c", 3, "add", '{"x": "2"}'),
        (1, "d", 4, "none", "{}"), (1, "e", 5, "add", "{"), (1, "f", 6, "add", '{"x": {"$result": "f"}}'), (1, None, 7, "add", "{}"),
        (2, "a", 1, "add", '{"x": 3}')], "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, c, 9, f"result {c}") for c in "abcdef"], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([("add", '{"required": ["x"], "properties": {"x": {"type": "integer"}}}')], "name string, schema string")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert got[1, "a"].level == 0 and got[1, "b"].level == 1
    assert got[1, "b"].message == '{"arguments":{"x":1,"y":{"$result":"a"}},"id":"b","name":"add","result":"result b"}'
    assert {k: r.problem for k, r in got.items() if r.problem} == {
        (1, "c"): "arguments.x is not of type integer", (1, "d"): "unknown tool", (1, "e"): "arguments are not JSON",
        (1, "f"): "circular references", (2, "a"): "no result"}
    assert mismatch([1, True], {"type": "array", "items": {"type": "integer"}}) == "arguments[1] is not of type integer"


def test_levels_of_long_chains_and_circles(spark):
    refs = {n: [n - 1] for n in range(1, 200)} | {0: [], 300: [199, 5], 301: [300, 0], 400: [401], 401: [402], 402: [400], 403: [402, 1],
                                                 500: [501, 502], 501: [500, 502], 502: [500, 501], 503: [500]}
    rows = [(1, f"c{n}", n, "t", str([{"$result": f"c{k}"} for k in to]).replace("'", '"')) for n, to in refs.items()]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, turn long, name string, arguments string")
    results = calls.selectExpr("conv_id", "call_id", "turn", "'r' AS content")
    tools = spark.createDataFrame([("t", "{}")], "name string, schema string")
    got = {int(r.call_id[1:]): r.level for r in link_tool_calls(calls, results, tools).collect()}
    assert got == {n: n if n < 200 else {300: 200, 301: 201}.get(n) for n in refs}
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0
