"""Page text on made-up templates that the trees did or didn't learn from."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from tickwise.llm import main_text

WORDS = "river stone house cloud walks slowly under green trees while nobody reads old letters again".split()
TEMPLATES = ["<article class='post category-news tag-search'>", "<article class='entry with-sidebar'>",
             "<div class='story author-smith'>", "<section class='tags-share story'>", "<div>", "<form id=aspnetForm><div>"]


def made_up_page(rng: random.Random, opening: str) -> tuple[str, str]:
    """A page and its main text."""
    def sentence(n):
        return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."

    lines = [sentence(5), *(sentence(rng.choice([4, 12, 30])) for _ in range(6))]
    closing = "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(opening.split("<")[1:]))
    links = "".join(f"<li><a href=/{i}>{sentence(1)}</a></li>" for i in range(6))
    return (f"<html><head><title>x</title></head><body><div id=top><ul>{links}</ul></div>{opening}<h2>{lines[0]}</h2>"
            f"{''.join(f'<p>{line}</p>' for line in lines[1:])}{closing}<div class='cookie-notice'>We use cookies.</div>"
            f"<div class=comments><p>{sentence(9)}</p><p>{sentence(6)}</p></div><div class=footer>About us</div>"), "\n".join(lines)


def extracted(html: str, model: main_text.BoostedTrees) -> str:
    nodes = main_text.parse(html)
    return main_text.page_text(nodes, main_text.choose(nodes, model.margin(main_text.features(nodes, model.weights))))


@pytest.mark.parametrize("opening", TEMPLATES)
def test_articles_keep_their_text_whatever_they_are_called(opening):
    rng = random.Random(8)
    own = [main_text.parse(made_up_page(rng, opening)[0]) for _ in range(60)]
    others = [main_text.parse(made_up_page(rng, t)[0]) for t in TEMPLATES if t != opening for _ in range(20)]
    for learned_from in (own, others, own + others, []):
        model = main_text.learn_trees(learned_from)
        for html, text in (made_up_page(rng, opening) for _ in range(30)):
            assert extracted(html, model) == text


def test_examples_outweigh_hints():
    pages = [main_text.parse("<body><div class=note>Short</div><article><div class=widget><p>Long text of the article</p></div></article>")
             for _ in range(100)]
    assert "widget" in main_text.HINTS and main_text.learn_trees(pages).weights["widget"] > 0


def test_choice_is_the_best_of_all_that_keep_parents():
    rng = np.random.default_rng(5)
    for _ in range(20):
        nodes = [main_text.Node("html", None)]
        for _ in range(8):
            parent = nodes[rng.integers(len(nodes))]
            nodes.append(main_text.Node("div", parent))
            parent.children.append(nodes[-1])
        margin = rng.normal(size=len(nodes))

        def worth(kept, nodes=nodes, margin=margin):
            return sum(m for n, m in zip(nodes, margin, strict=True) if id(n) in kept)

        allowed = [{id(nodes[0]), *map(id, some)} for k in range(9) for some in itertools.combinations(nodes[1:], k)
                   if all(n.parent is nodes[0] or n.parent in some for n in some)]
        assert worth(main_text.choose(nodes, margin)) == pytest.approx(max(map(worth, allowed)))


@pytest.mark.parametrize("broken", ["<div ", "<div>", "<div></p>", '<a x="', "<b", "<li><td>"])
def test_broken_pages_parse_in_time_with_their_size(broken):
    def seconds(size):
        start = time.process_time()
        main_text.parse(broken * (size // len(broken)))
        return time.process_time() - start

    assert seconds(1_000_000) < 25 * max(seconds(100_000), 0.05)
