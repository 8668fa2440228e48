"""Features for the content extraction model, derived from each leaf block's ancestors, position and text."""

from __future__ import annotations

import re
from collections import Counter
from operator import attrgetter
from typing import NamedTuple

from hubtally.llm.dom import Block, Element, Page

# Keywords in class names, ids and roles, grouped by the page section they suggest. Section weights are learned.
SECTION_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc toolbar",
    "header": "head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement adverts promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "extra": "author bio byline meta share sharing social tags",
}
TAG_TO_SECTION = {
    "nav": "menu",
    "menu": "menu",
    "footer": "footer",
    "aside": "side",
    "dialog": "notice",
    "form": "form",
}

# Phrases commonly found in boilerplate.
BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments|cookies?|copyright|log in|newsletter|posted by|privacy|"
    r"read more|reply|share this|sign up|sponsored|subscribe)\b|\b(?:said|says|wrote):$",
    re.IGNORECASE,
)

# Elements that format body text rather than define the page layout.
PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

_KEYWORD_TO_SECTION = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _AncestorContext(NamedTuple):
    """Tags and inferred page sections accumulated from an element and its ancestors."""

    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the active feature names for each block."""
    if not page.blocks:
        return []
    sections = {element: _infer_sections(element) for element in page.elements}
    containers: dict[Element, Element] = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
    headline = _find_headline(page)
    main = _find_main_container(
        page, _build_contexts(page, sections, headline), containers, headline
    )
    contexts = _build_contexts(page, sections, main)

    block_features = []
    for index, block in enumerate(page.blocks):
        element, context = block.element, contexts[block.element]
        position = (
            "before"
            if index < main.first_block
            else "core" if index < main.end_block else "after"
        )
        is_peripheral = bool(context.parts - {"content", "header"})
        previous = page.blocks[max(0, index - 1)].element
        features = [
            "any",
            f"tag:{element.tag}",
            f"parent:{(element.parent or element).tag}",
            f"{position}:{is_peripheral}",
        ]
        features += [f"in:{tag}" for tag in sorted(context.tags)] + [
            f"part:{part}" for part in sorted(context.parts)
        ]
        features += _text_features(block)
        flags = {
            "apart": is_peripheral,
            "headline": element is headline,
            "above_headline": headline is not None and index < headline.first_block,
            "core_prose": containers[element] is main,
            "named": bool(element.names) and element is not main,
            "like_core": _have_same_signature(containers[element], main)
            or _have_same_signature(element.parent, main),
            "same_container": containers[element] is containers[previous],
        }
        block_features.append(
            features + [name for name, is_set in flags.items() if is_set]
        )
    return block_features


def _infer_sections(element: Element) -> frozenset[str]:
    names = "" if element.tag in ("html", "body") else element.names
    sections = {
        _KEYWORD_TO_SECTION.get(word.lower())
        for word in _NAME_TOKEN_PATTERN.findall(names)
    } | {TAG_TO_SECTION.get(element.tag)}
    return frozenset(sections - {None})


def _build_contexts(
    page: Page, sections: dict[Element, frozenset[str]], content_node: Element | None
) -> dict[Element, _AncestorContext]:
    """Build the ancestor context of each element.

    `content_node` and its ancestors can only contribute the "content" section, because a wrapper named "has-sidebar"
    is not itself a sidebar.
    """
    ancestors = set()
    while content_node is not None:
        ancestors.add(content_node)
        content_node = content_node.parent
    contexts: dict[Element | None, _AncestorContext] = {None: _AncestorContext()}
    for element in page.elements:
        parent_context = contexts[element.parent]
        own_sections = (
            sections[element] & {"content"}
            if element in ancestors
            else sections[element]
        )
        contexts[element] = _AncestorContext(
            parent_context.tags | {element.tag}, parent_context.parts | own_sections
        )
    return contexts


def _find_headline(page: Page) -> Element | None:
    """Return the heading most likely to be the article headline rather than the site name, if any."""

    def score_heading(block: Block) -> tuple:
        matches_title = block.words > 1 and block.text[:40] in page.title
        return (
            matches_title + (block.element.tag == "h1"),
            block.link_share < 0.5,
            min(block.words, 4),
        )

    headings = [
        block
        for block in page.blocks
        if block.element.tag in ("h1", "h2", "h3") and score_heading(block)[0]
    ]
    return max(headings, key=score_heading).element if headings else None


def _find_main_container(
    page: Page,
    contexts: dict[Element, _AncestorContext],
    containers: dict[Element, Element],
    headline: Element | None,
) -> Element:
    """Return the element with the highest prose score, favouring direct containers.

    Text is down-weighted for each link-heavy block between it and the headline.
    """
    # Fall back to the root for a page that contains only links and so has no main container.
    scores = Counter({page.elements[0]: 0.01})
    start = headline.first_block if headline else 0
    proximity = 1.0
    for index, block in enumerate(page.blocks):
        context = contexts[block.element]
        container = containers[block.element]
        weight = 0.02 if context.parts - {"content", "header"} else 1.0
        weight *= (
            2.0 if "article" in context.tags or "content" in context.parts else 1.0
        )
        weight *= proximity if index >= start else 0.2
        prose_score = weight * (
            block.words * (1 - block.link_share) + 30 * (block.element is headline)
        )
        if (
            container.end_block - container.first_block == 1
            and block.element is container
        ):
            container = container.parent or container
        scores[container] += prose_score
        scores[container.parent or container] += 0.6 * prose_score
        if headline and index > start and block.link_share > 0.5:
            proximity = max(0.2, 0.8 * proximity)
    return max(scores, key=scores.get)


def _have_same_signature(element: Element | None, other: Element) -> bool:
    get_signature = attrgetter("parent", "tag", "names")
    return element is not None and get_signature(element) == get_signature(other)


def _text_features(block: Block) -> list[str]:
    features = [
        f"words:{min(block.words.bit_length(), 7)}",
        f"links:{round(3 * block.link_share)}",
    ]
    if block.text[-1] in ".!?。":
        features.append("sentence")
    if block.words <= 40 and BOILERPLATE_PATTERN.search(block.text):
        features.append("cue")
    return features
