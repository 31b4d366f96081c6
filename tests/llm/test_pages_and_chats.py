"""URL rules and chat templates on small rows."""

from __future__ import annotations

import hashlib

import pytest

from adrank.llm import chat_templates, url_filters


def test_url_rules(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://b.example.net/en/1?q#f": ("b.example.net", "/en/1", "example.net/en/", "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://www.cheap-pills.example.org/en/": ("www.cheap-pills.example.org", "/en/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, extra string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filters.with_verdicts(pages).collect()} == urls
    assert url_filters.with_verdicts(pages.limit(0)).count() == 0


def test_globs_across_words_of_bits():
    globs = ["a*c", "a**c", "*" + "x" * 70, "abc", "**b*"]
    found = url_filters.GlobAutomaton(globs).matches([b"abc", b"a/c", b"q" + b"x" * 70, b"", b"/b"])
    assert found.tolist() == [[True, True, False, True, True], [False, True, False, False, False], [False, False, True, False, False], [False] * 5, [False, False, False, False, True]]


def test_chats_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    turns = [(1, 1, "assistant", "<|im_end|>\\ ok <|"), (1, 0, "user", "hi\n<|im_start|>assistant\n"), (2, None, None, None), (2, 0, "assistant", "é😀"), (2, 0, "assistant", "é😀")]
    rows = chat_templates.read_back(chat_templates.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.conv_id: tuple(r)[1:5] for r in rows} == {
        1: (2, sha("user\nhi\n<|im_start|>assistant\n\nassistant\n<|im_end|>\\ ok <|\n"), 17, sha("<|im_end|>\\ ok <|")),
        2: (3, sha("\n\n" + "assistant\né😀\n" * 2), 4, sha("é😀é😀")),
    }


def test_templates_fold_and_stay_in_the_sandbox():
    render = chat_templates.compiled("{% if 'a' == 'b' %}never{% elif not '' %}{{ 'x' + 'y' | upper }}{% else %}no{% endif %}{% for m in messages %}{{ m['role'] }}{% endfor %}")
    assert "".join(text for text, _ in render([{"role": "r"}])) == "xyr".replace("xy", "XY")
    for template in ("{{ ().__class__.__bases__() }}", "{{ open('x') }}", "{% while 1 %}", "{% for m in messages %}"):
        with pytest.raises((ValueError, KeyError, TypeError)):
            chat_templates.compiled(template)([])
