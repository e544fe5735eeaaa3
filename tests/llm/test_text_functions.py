"""Personal data, page text and WARC records on made-up texts."""

import gzip
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from parkledger.llm import html_text, personal_data, quality_rules, warc_derivatives
from parkledger.llm.suffix_array import permuted_common_prefixes, suffix_array


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to john (at) example (dot) com now", "email", "john (at) example (dot) com"),
        ("write to jane.doe at example.com", "email", "jane.doe at example.com"),
        ("at 192[.]168[.]0[.]1 now", "ip", "192[.]168[.]0[.]1"),
        ("at 192 dot 168 dot 0 dot 1 now", "ip", "192 dot 168 dot 0 dot 1"),
        ("at 192.168.zero.one.", "ip", "192.168.zero.one"),
        ("pay 4111 1111 1111 111 one now", "card", "4111 1111 1111 111 one"),
        ("pay four111 1111 one one 11 1111 now", "card", "four111 1111 one one 11 1111"),
        ("call +1 (555) 123-45 six seven", "phone", "+1 (555) 123-45 six seven"),
        ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
        ("+one five five five one two three four five six seven", "phone", "+one five five five one two three four five six seven"),
        ("１９２.168.0.1", "ip", "１９２.168.0.1"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, kind, found):
    assert [(k, text[a:b]) for k, a, b in personal_data.find_disguised(text)] == [(kind, found)]


def test_plain_identifiers():
    text = "a.b@c.org 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111 1111 1111 1112x +1 (555) 123-4567"
    assert [k for k, _, _ in personal_data.find("a.b@c.org, 10.0.0.256, 10.0.0.25, +1 (555) 123-4567")] == ["email", "ip", "phone"]
    assert personal_data.find("") == [] and personal_data.find(text)[0] == ("email", 0, 9)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One&nbsp;<b>two</b>\n three &amp; four</p></article>"
        f"<div class='comments'><p>{'no ' * 90}</p></div><footer>end</footer>"
    )
    assert html_text.main_text(page, html_text.default_tree()) == "Title One two three & four"
    assert html_text.main_text("", html_text.default_tree()) == ""


@pytest.mark.parametrize("wrapper", ["form", "div class='content-sidebar-wrap'", "div class='with-sidebar'", "div class='has-nav'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_inside_a_wrapper(wrapper, inner):
    words = " ".join(["word"] * 60)
    page = (
        f"<body><{wrapper}><nav><a href=x>Menu</a></nav><{inner}><p>{words}</p></{inner}>"
        f"<div class='sidebar'><p>beside it</p></div></{wrapper.split()[0]}><footer>end</footer></body>"
    )
    assert html_text.main_text(page, html_text.default_tree()) == words


@pytest.mark.parametrize(
    "mark",
    [
        "<script><!-- x = 1 </script>",
        "<style><!-- p {} </style>",
        "<script>s = '<!--'</script>",
        "<img alt='<!--'>",
        "<textarea><!-- </textarea>",
        "<!-->",
        "<!-- closed --!>",
    ],
)
def test_text_after_a_comment_mark_stays(mark):
    assert [b.text for b in html_text.blocks(f"<p>one</p>{mark}<p>two</p>")] == ["one", "two"]


def test_unclosed_comment_takes_the_rest():
    assert [b.text for b in html_text.blocks("<p>one</p><!-- a --><p>two</p><!-- <p>three</p>")] == ["one", "two"]


def test_derived_records_refer_to_the_response():
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>caf\xe9</p>"
    metadata, conversion = warc_derivatives.derive("<urn:uuid:1>", "http://a.example/", None, http)
    assert metadata[2] == conversion[2] == "<urn:uuid:1>" and metadata[6] == warc_derivatives.digest(b"<p>caf\xe9</p>")
    head, _, block = conversion[-1].partition("\r\n\r\n")
    assert block == "café" and f"Content-Length: {len(block.encode())}" in head
    assert len(warc_derivatives.derive(None, None, None, None)) == 2


def _chunked(body):
    return b"5\r\n%b\r\n%x;a=b\r\n%b\r\n0\r\n\r\n" % (body[:5], len(body[5:]), body[5:])


@pytest.mark.parametrize(
    ("coding", "encode"),
    [
        ("Content-Encoding: gzip", gzip.compress),
        ("Content-Encoding: deflate", zlib.compress),
        ("Content-Encoding: deflate", lambda body: zlib.compress(body, wbits=-15)),
        ("Transfer-Encoding: chunked", _chunked),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", lambda body: _chunked(gzip.compress(body))),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", bytes),
    ],
)
def test_codings_of_responses_are_undone(coding, encode):
    http = f"HTTP/1.1 200 OK\r\n{coding}\r\n\r\n".encode() + encode(b"<p>some text</p><a href='http://b.example/'>link</a>")
    metadata, conversion = warc_derivatives.derive("<urn:uuid:1>", "http://a.example/", None, http)
    assert "outlink: http://b.example/" in metadata[-1] and conversion[-1].endswith("\r\n\r\nsome text\nlink")


@pytest.mark.parametrize(("letters", "rejected"), [("文章", False), ("かな", False), ("ไทย", False), ("ab", True), ("жы", True)])
def test_long_words_only_count_where_spaces_part_words(letters, rejected):
    data = "\n".join([letters * 50] * 12).encode()
    measures = quality_rules.Measures(quality_rules.Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    assert quality_rules.RULES["long_words"](measures).tolist() == [rejected]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc\xff\x00", bytes(range(256))])
def test_common_prefixes_of_neighbours(alphabet):
    text = np.frombuffer(bytes(random.Random(4).choices(alphabet, k=700)), np.uint8)
    order = suffix_array(text)
    found = permuted_common_prefixes(text, order)
    assert found[order[0]] == 0
    for a, b in zip(order, order[1:]):
        assert found[b] == len(os.path.commonprefix([text[a:].tobytes(), text[b:].tobytes()]))


def test_a_word_at_a_domain_is_no_address():
    assert not personal_data.find_disguised("look at python.org (now)")


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in text.split(".")) if kind == "ip" else False,
        "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def test_plain_identifiers_equal_their_expressions():
    pick = random.Random(6)
    pieces = ["a", "b.c", "@", "@", ".", "-", " ", " ", "(", ")", "+", "+4", "4111 1111 1111 1111", "10", "255", "256", ".1", "0", "7", "%", "é", "x@y.zz"]
    for _ in range(5000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 25)))
        wanted = [(k, *m.span()) for k, e in BASE.items() for m in re.finditer(e, text) if _valid(k, m[0])]
        assert personal_data.find(text) == wanted, text


@pytest.mark.parametrize(
    "text",
    [
        "0" * 1_000_000 + ".1.1.1",
        "a dot b " + "x" * 1_000_000,
        "a (dot) b at " + "x" * 1_000_000,
        "(at) " + " " * 1_000_000 + "x",
        "1 " * 500_000 + "one",
        "x" * 1_000_000 + " at example dot com",
        "one " + "5" * 1_000_000,
        "a.b dot " * 100_000 + "c at d.e",
    ],
    ids=range(8),
)
def test_long_texts_take_seconds(text):
    began = time.process_time()
    personal_data.find(text), personal_data.find_disguised(text)
    assert time.process_time() - began < 20


PARAGRAPH = "<p>" + "word " * 60 + "</p>"


@pytest.mark.parametrize(
    "menu", ["<ul><li><a>Home</a></li></ul>", "<div><a>" + "link " * 14 + "</a></div>", "<ul><li><a>Home</a></li><li><a>News</a></li></ul>"]
)
def test_link_density_decides_outside_known_containers(menu):
    text = html_text.main_text(f"{menu}<h1>Short title</h1>{PARAGRAPH}<div><a>About us</a></div>", html_text.default_tree())
    assert text == "Short title " + "word " * 59 + "word"
    table = [[6, density, 0, 0, 60, 0, 0] for density in (0, 1)]
    assert [html_text.share(html_text.default_tree(), row) > 0.5 for row in table] == [True, False]


@pytest.mark.parametrize("more", ["<a " * 100_000, "<a " * 100_000 + ">", '<a b="' * 50_000 + ">", "<!--" * 100_000])
def test_pages_with_unclosed_tags_take_seconds(more):
    began = time.process_time()
    assert html_text.main_text(PARAGRAPH + more, html_text.default_tree()).startswith("word word")
    assert time.process_time() - began < 10


def test_headers_may_end_with_bare_line_feeds():
    found = warc_derivatives.split_response(b"HTTP/1.1 200 OK\nContent-Type: text/html\n\n<p>\r\n\r\nHi</p>")
    assert found == ("HTTP/1.1 200 OK", [("Content-Type", "text/html")], b"<p>\r\n\r\nHi</p>")
