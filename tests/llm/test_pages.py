"""What of a page is visible, and where it stands."""

import time

import pytest

from basketlens.llm.pages import page_text

CASES = {
    '<div style="visibility:hidden">a<b style="visibility: visible">b</b>c</div>d': "b\nd",
    '<div style="display:none">a<b style="visibility: visible">b</b></div>d': "d",
    'x <button>Go</button> <input type=submit value="Send it"> <input type=hidden value=no><input value="typed">': "x Go Send it typed",
    "<details><summary>more</summary>secret<p>s</details>end": "more\nend",
    "<details open><summary>more</summary>shown</details>": "more\nshown",
    "<details>secret<p>s</details>end": "end",
    "<dialog>no</dialog><dialog open>yes</dialog>": "yes",
    "a<!-- b <p>c": "a",
    "a <b c": "a",
    "a < b </b": "a < b",
    "a<script><!-- x </script>b<!-- c -->d": "abd",
    "<ol><li>a<li value=7>b<li>c</ol>": "1. a\n7. b\n8. c",
    "<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>": "ab    c\n1  2  3",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tr><td colspan=2>long cell<td>c<tr><td>1<td>2<td>3</table>": "long cell  c\n1  2       3",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>": "a  b\n   c\nd",
}


@pytest.mark.parametrize("page", CASES)
def test_visible_text(page):
    assert page_text(page) == CASES[page]


@pytest.mark.parametrize("part", ["<!-- a ", "<td colspan=1000 rowspan=3>a", "<div>", "&amp <b ", "</b "])
def test_broken_pages_take_time_in_proportion(part):
    seconds = []
    for n in (2_000, 16_000):
        began = time.process_time()
        page_text(part * n)
        seconds.append(time.process_time() - began)
    assert seconds[1] < 20 * max(seconds[0], 0.05)
