"""Alignment of pages against a plain recursive matching, parts told by name, and pages of any size."""

import random
import time

import pytest

from syncbridge.llm import pages
from syncbridge.session import prepare


def plain_matching(a, b):
    """Simple tree matching by recursion over all pairs of children."""
    if a.tag != b.tag:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + plain_matching(x, y))
    return 1 + best[-1][-1]


def random_part(draw, depth):
    tag = draw.choice(["div", "section", "table", "blockquote"])
    return f"<{tag}>" + "".join(random_part(draw, depth - 1) for _ in range(draw.randint(0, 4) if depth else 0)) + f"</{tag}>"


def test_alignment_is_a_largest_matching():
    draw = random.Random(6)
    for _ in range(300):
        a, b = (pages.parse(random_part(draw, 3) + random_part(draw, 2)) for _ in range(2))
        weight, _ = pages.matched(a, b)
        found = pages.aligned(a, b)
        assert weight == plain_matching(a, b) == len(found)
        assert len({x.order for x, _ in found}) == len({y.order for _, y in found}) == len(found)
        assert all(x.tag == y.tag for x, y in found)


def test_long_lists_have_a_largest_matching():
    draw = random.Random(2)
    cells = [[draw.randint(1, 6) for _ in range(600)] for _ in range(2)]
    a, b = (pages.parse("<table>" + "".join(f"<tr>{'<td>x</td>' * n}</tr>" for n in own) + "</table>") for own in cells)
    best = [0] * 601
    for n in cells[0]:
        row = [0]
        for j, m in enumerate(cells[1]):
            row.append(max(row[j], best[j + 1], best[j] + 1 + min(n, m)))
        best = row
    assert len(pages.aligned(a, b)) == best[-1] + 2  # with the table and the page


def texts(spark, bodies, host="h.example"):
    rows = [(i, f"http://{host}/{i}", body, "clash") for i, body in enumerate(bodies)]
    frame = prepare(spark).createDataFrame(rows, "page_id long, url string, html string, host string")
    return [row.text for row in pages.main_texts(frame).orderBy("page_id").collect()]


@pytest.mark.parametrize("count", [1, 3, 12])
def test_comments_notices_and_adverts_go_though_they_vary(spark, count):
    def page(i):
        return (f"<div>Home</div><div class='story'><p>A long story about number {i}, told in full.</p></div><div class='notice'>Note {i}</div>"
                f"<div class='ad-slot'><p class='advert'>Buy {i}</p></div><section id='comments'><h2>{i} comments</h2><div class='comment-body'>I like {i}, {'really ' * 30}</div></section>"
                f"<article class='comment'>So do I, {i}</article><div class='related'>See {i + 1}</div>")

    found = texts(spark, [page(i) for i in range(count)])
    assert all(f"A long story about number {i}, told in full." in text for i, text in enumerate(found))
    assert not any(word in text for text in found for word in ("Note", "Buy", "like", "So do I", "See", "comments"))


def test_an_element_that_only_mentions_comments_stays(spark):
    assert texts(spark, ["<body class='comments'><div class='has-comments comments-open'>Story</div></body>"]) == ["Story"]


def test_pages_of_any_size(spark):
    def table(rows, word):
        return "<table>" + "".join(f"<tr><td>{word} {i}</td>{'<td>x</td>' * (i % 7 % 3)}</tr>" for i in range(rows)) + "</table>"

    nested = ["<div>" * 5000 + f"Story {i}" for i in range(2)]
    began = time.time()
    assert texts(spark, nested) == ["Story 0", "Story 1"]
    found = texts(spark, [table(10_000, "first"), table(9_000, "second")])
    assert [text.count(word) for text, word in zip(found, ("first", "second"))] == [10_000, 9_000]
    assert time.time() - began < 60


def test_repeated_rows_and_empty_table(spark):
    frame = prepare(spark).createDataFrame([(1, "http://a.example/", "<p>Story</p>")] * 2 + [(2, None, None), (None, "x", "")], "page_id long, url string, html string")
    assert sorted(str(tuple(row)) for row in pages.main_texts(frame).collect()) == sorted(map(str, [
        *[(1, "http://a.example/", "Story", 5)] * 2, (2, None, "", 0), (None, "x", "", 0)]))
    assert pages.main_texts(frame.where("false")).collect() == []
