"""Invented page layouts with known main text, to train the extraction on.

An element with class ``keep`` holds main text, one with class ``cut`` inside
or outside of it does not; both hold for what lies below.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "al ber con dor el fi gra hin ist jo kel lum men nor ost pra qui ren sol tur ul ven wes xi yor zen".split()
MAIN_TAGS = ["article", "article", "main", 'div class="post-content"', 'div class="entry"', 'section class="story"',
             'div id="content"', 'div class="article-body"', 'div class="text"', "div", "div", "div", "div"]
WRAPPERS = ['div class="wrapper"', 'div id="page"', 'div class="container"', "div", "section"]
BOXES = ['div class="ad"', 'div class="advert"', 'div class="share"', 'aside', 'div class="related"', 'div class="promo-banner"',
         'form class="newsletter"', 'div class="cookie-notice"', 'div role="dialog"', 'div class="notice"', "form"]
MENUS = ["nav", 'div class="menu"', 'ul class="navbar"', 'div class="breadcrumbs"', "div"]
#: First words of subjects that main text may be filed under.
SUBJECTS = "tags social related menu share comment notice alert promo header ad search popup banner widget".split()
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="replies"', 'div id="respond"']


def words(pick: Random, n: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n)).capitalize() + "."


def element(start: str, inside: str, label: str = "") -> str:
    """An element from the inside of its start tag, with ``label`` as one more class."""
    if label:
        start = start.replace('class="', f'class="{label} ') if 'class="' in start else f'{start} class="{label}"'
    return f"<{start}>{inside}</{start.split()[0]}>"


def named(pick: Random, start: str, chance: float) -> str:
    """An element's start, at times with a class that sounds like other text and is a subject."""
    if pick.random() >= chance:
        return start
    subject = f"{pick.choice(SUBJECTS)}-{pick.choice(SYLLABLES)}{pick.choice(SYLLABLES)}"
    return start.replace('class="', f'class="{subject} ') if 'class="' in start else f'{start} class="{subject}"'


def menu(pick: Random) -> str:
    links = "".join(f'<li><a href="/">{words(pick, pick.randint(1, 3))}</a></li>' for _ in range(pick.randint(2, 9)))
    return element(pick.choice(MENUS), f"<ul>{links}</ul>", "cut")


def box(pick: Random, kinds: list[str] = BOXES) -> str:
    inside = words(pick, pick.randint(2, 40))
    return element(pick.choice(kinds), inside if pick.random() < 0.5 else f"<p>{inside}</p>", "cut")


def comments(pick: Random) -> str:
    return element(pick.choice(COMMENTS), "".join(
        f"<div><p>{words(pick, pick.randint(3, 60))}</p></div>" for _ in range(pick.randint(1, 8))), "cut")


def main_block(pick: Random) -> str:
    text = words(pick, pick.choice([1, 3, 10, 30, 80, 150]))
    kind = pick.random()
    if kind < 0.75:
        return f"<p>{text}</p>"
    if kind < 0.85:
        return "<ul>" + "".join(f"<li>{words(pick, pick.randint(2, 15))}</li>" for _ in range(pick.randint(2, 6))) + "</ul>"
    return element(named(pick, pick.choice(["blockquote", "h2", "pre", "div", "figure", "section"]), 0.2), text)


def page(pick: Random) -> str:
    """One page; every part but the main text may be missing."""

    def maybe(part: str, chance: float) -> str:
        return part if pick.random() < chance else ""

    title = f"<h1>{words(pick, pick.randint(1, 12))}</h1>"
    blocks = [maybe(element("header", title) if pick.random() < 0.3 else title, 0.8)]
    for _ in range(pick.choice([0, 1, 1, 2, 4, 8, 15])):
        blocks += [main_block(pick), maybe(box(pick), 0.08)]
    blocks += [maybe(comments(pick), 0.1)]
    middle = element(named(pick, pick.choice(MAIN_TAGS), 0.3), "".join(blocks), "keep")
    middle = maybe(box(pick), 0.5) + middle + maybe(comments(pick), 0.3)
    middle += maybe(element(pick.choice(['div class="sidebar"', "aside"]), menu(pick) + box(pick), "cut"), 0.4)
    for _ in range(pick.choice([0, 0, 1, 2])):
        middle = element(named(pick, pick.choice(WRAPPERS), 0.2), middle)
    top = maybe(element(pick.choice(["header", 'div class="masthead"']), words(pick, 3) + menu(pick), "cut"), 0.3)
    end = maybe(element(pick.choice(["footer", 'div id="footer"']), words(pick, pick.randint(2, 30)), "cut"), 0.8)
    return f"<html><head><title>{words(pick, 4)}</title></head><body>{top}{maybe(menu(pick), 0.7)}{middle}{end}</body></html>"
