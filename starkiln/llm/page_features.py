"""What the extraction model sees of each node: its markup, its text, and where it lies among the page's landmarks.

None of these observations decides anything by itself; training gives each its weight.
"""

import re
from bisect import bisect
from collections import Counter

from starkiln.llm.dom import TEXT, Node, Page

# Tags, and words in class names, ids and roles, that commonly mark the furniture around an article, or the article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside author banner breadcrumb breadcrumbs"
    " byline comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog"
    " disclaimer discussion disqus feedback foot footer gdpr header legal login masthead menu meta modal nav navbar"
    " navigation newsletter notice pager pagination popup promo rail recommended related replies reply respond"
    " responses search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser thread"
    " toolbar topbar trending widget widgets".split()
)
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())

# Elements that hold running text, as opposed to those that arrange it.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

LEGAL_MARK = re.compile("[©·]")
SENTENCE_ENDS = tuple('.!?"”。')
RATIO_THRESHOLDS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.95)
LEAD_CHARS = 40


def node_features(page: Page) -> list[list[str]]:
    """The names of the features that hold for each node."""
    nodes, hints = page.nodes, _markup_hints(page)
    headline = _find_headline(page, hints)
    regions = _assign_regions(page, hints, headline)
    furnished = [region == "furniture" for region in regions]
    holders = _find_containers(nodes)
    lead = _find_lead_paragraph(page, headline, regions)
    core = _find_main_container(nodes, holders, furnished)
    landmarks = {
        "core": core,
        "lead": holders[lead],
        "story": _common_ancestor(page, headline or lead, lead),
    }
    in_story = _in_same_article(nodes, lead)
    alike = Counter((node.parent, node.tag, node.names) for node in nodes)
    features = []
    for number, node in enumerate(nodes):
        places = {
            name: _relative_position(page, holders, number, landmark)
            for name, landmark in landmarks.items()
        }
        to_headline = (
            _relative_position(page, holders, number, headline) if headline else "none"
        )
        kind = (
            "text" if node.tag == TEXT else "prose" if node.tag in PROSE_TAGS else "box"
        )
        links = bisect(RATIO_THRESHOLDS, node.link_chars / max(node.chars, 1))
        own = [
            f"{kind} chars={node.chars.bit_length()}",
            f"{kind} links={links}",
            f"{kind} headline={to_headline}",
            f"{kind} region={regions[number]}",
            f"{kind} region={regions[number]} linked={2 * node.link_chars > node.chars} story={places['story']}",
            f"{kind} places={'/'.join(places.values())}",
            *(f"{kind} {name}={place}" for name, place in places.items()),
        ]
        if in_story[number] and not furnished[number]:
            own += [
                f"{kind} in_story linked={links > 3}",
                f"{kind} in_story named={bool(node.names)}",
            ]
        if node.chars == nodes[0].chars:
            own.append(f"{kind} whole_page region={regions[-1]} links={links}")
        if kind == "text":
            own += [
                f"text in={nodes[node.parent].tag}",
                f"text sentence={node.text.endswith(SENTENCE_ENDS)}",
                f"text legal={bool(LEGAL_MARK.search(node.text))}",
            ]
        else:
            own += [
                f"tag={node.tag}",
                f"tag={node.tag} named={bool(node.names)} lead={places['lead']} linked={links > 2}",
                f"hint={hints[number]} holds_headline={to_headline == 'above'}",
                *(f"name={name}" for name in dict.fromkeys(node.names)),
            ]
        if kind == "box":
            own += [
                f"box share={bisect(RATIO_THRESHOLDS, (node.chars - node.link_chars) / max(nodes[0].chars, 1))}",
                f"box blocks={min(node.blocks.bit_length(), 4)} links={links}",
                f"box controls={node.controls > 0} holds_headline={to_headline == 'above'}",
                f"box alike={min(alike[node.parent, node.tag, node.names], 3)} single={node.blocks == 1}",
                f"box named={bool(node.names)} region={regions[number]} story={places['story']} titled={headline > 0}",
                f"box like_lead={_same_tag_and_names(node, nodes[nodes[lead].parent])} at={places['lead']}",
            ]
        features.append(own)
    return features


def boilerplate_mask(page: Page) -> list[bool]:
    """Which nodes lie in an element that is named like furniture."""
    hints = _markup_hints(page)
    return [
        region == "furniture"
        for region in _assign_regions(page, hints, _find_headline(page, hints))
    ]


def _markup_hints(page: Page) -> list[str]:
    """What each node's own markup suggests. A header within an article holds its title, and is no furniture."""
    hints, in_article = ["none"], [False]
    for node in page.nodes[1:]:
        furniture = BOILERPLATE_NAMES.intersection(
            node.names
        ) | BOILERPLATE_TAGS.intersection([node.tag])
        is_article = node.tag in ("article", "main") or not ARTICLE_NAMES.isdisjoint(
            node.names
        )
        in_article.append(in_article[node.parent] or is_article)
        if furniture:
            hints.append(
                "title" if furniture == {"header"} and in_article[-1] else "furniture"
            )
        else:
            hints.append("article" if is_article else "none")
    return hints


def _assign_regions(page: Page, hints: list[str], headline: int) -> list[str]:
    """The hint that each node falls under. Furniture overrides all below it, unless it only wraps the content."""
    regions = ["none"]
    main = next(
        (number for number, node in enumerate(page.nodes) if node.tag == "main"), 0
    )
    for number, node in enumerate(page.nodes[1:], 1):
        hint = hints[number]
        inherited = regions[node.parent]
        if hint == "furniture" and (
            main in page.subtree(number) or _wraps_content(page, number, headline)
        ):
            hint = "none"
        regions.append(
            inherited if hint == "none" or inherited == "furniture" else hint
        )
    return regions


def _wraps_content(page: Page, number: int, headline: int) -> bool:
    """Whether an element has the whole page, most of it with the headline, or an article's name and heading."""
    node = page.nodes[number]
    inside = page.subtree(number)
    share = node.chars / page.nodes[0].chars
    if share > 0.5 and headline in inside:
        return True
    if node.tag in BOILERPLATE_TAGS:
        return share == 1 and node.tag == "form"
    is_titled = headline in inside or any(
        page.nodes[early].tag == "h1" for early in inside[1:3]
    )
    return share == 1 or is_titled and not ARTICLE_NAMES.isdisjoint(node.names)


def _find_headline(page: Page, hints: list[str]) -> int:
    """The heading text that most likely titles the article, or 0: best one that the page's title repeats."""
    regions = _assign_regions(page, hints, 0)
    merits = {0: (0, 1.5)}
    prose_begins = _first_prose(
        page, 0, [region == "article" for region in regions]
    ) or len(page.nodes)
    for number, node in enumerate(page.nodes):
        if node.text and (tag := page.nodes[node.parent].tag) in HEADINGS:
            shorter, longer = sorted((node.text, page.title), key=len)
            in_title = 4 * len(shorter) > len(longer) and shorter in longer
            opens_article = (
                regions[number] in ("article", "title") and number <= prose_begins
            )
            prominence = {"h1": 2, "h2": 0.5}.get(tag, 0) + opens_article * 1.25
            prominence -= (regions[number] == "furniture") + (
                node.link_chars == node.chars
            )
            merits[number] = (in_title * node.chars * 2**prominence, prominence)
    return max(merits, key=merits.__getitem__)


def _find_containers(nodes: list[Node]) -> list[int]:
    """For each node, the nearest element that arranges its text, itself included.

    A plain section only divides the text around it, unless it is a part of the page as a whole.
    """
    holders = [0]
    for number, node in enumerate(nodes[1:], 1):
        is_paragraph = node.tag == "div" and node.descendants == 1
        is_chapter = (
            node.tag == "section"
            and not node.names
            and nodes[node.parent].chars < nodes[0].chars
        )
        is_held = (
            node.tag == TEXT or node.tag in PROSE_TAGS or is_paragraph or is_chapter
        )
        holders.append(holders[node.parent] if is_held else number)
    return holders


def _find_main_container(
    nodes: list[Node], holders: list[int], furnished: list[bool]
) -> int:
    """The element that arranges the most text outside links, where text in furniture counts next to nothing."""
    amounts = Counter({0: 0})
    for number, node in enumerate(nodes):
        if node.text:
            amounts[holders[number]] += (node.chars - node.link_chars) * (
                0.001 if furnished[number] else 1
            )
    return amounts.most_common(1)[0][0]


def _find_lead_paragraph(page: Page, headline: int, regions: list[str]) -> int:
    """The first running text after the headline or, without one, in a marked article. The longest text comes last."""
    return (
        (
            not headline
            and _first_prose(page, 0, [region == "article" for region in regions])
        )
        or _first_prose(page, headline, [region != "furniture" for region in regions])
        or headline
        or max(range(len(page.nodes)), key=lambda number: len(page.nodes[number].text))
    )


def _first_prose(page: Page, after: int, eligible: list[bool]) -> int:
    """The first eligible block of running text after a node, or 0."""
    for number, node in enumerate(page.nodes[after + 1 :], after + 1):
        is_prose = node.chars >= LEAD_CHARS or node.text.endswith(SENTENCE_ENDS)
        if (
            node.text
            and is_prose
            and 2 * node.link_chars < node.chars
            and eligible[number]
        ):
            return number
    return 0


def _in_same_article(nodes: list[Node], landmark: int) -> list[bool]:
    """Which nodes have the same nearest `<article>` around them as the landmark, if that has one."""
    articles = [0]
    for number, node in enumerate(nodes[1:], 1):
        articles.append(number if node.tag == "article" else articles[node.parent])
    return [0 < article == articles[landmark] for article in articles]


def _common_ancestor(page: Page, first: int, second: int) -> int:
    while (
        second not in page.subtree(first)
        or page.nodes[first].tag == TEXT
        or page.nodes[first].tag in PROSE_TAGS
    ):
        first = page.nodes[first].parent
    return first


def _same_tag_and_names(first: Node, second: Node) -> bool:
    return first.tag == second.tag and first.names == second.names


def _relative_position(
    page: Page, holders: list[int], number: int, landmark: int
) -> str:
    node = page.nodes[number]
    holder = page.nodes[holders[number]]
    mark = page.nodes[landmark]
    if number <= landmark <= number + node.descendants:
        return "at" if number == landmark else "above"
    if landmark < number <= landmark + mark.descendants:
        return "held" if holder is mark else "below"
    side = "before" if number < landmark else "after"
    if holder.parent == mark.parent and _same_tag_and_names(holder, mark):
        return (
            f"twin {side}"
            if holder.names or holder.tag == "section"
            else f"plain twin {side}"
        )
    return f"sibling {side}" if node.parent == mark.parent else side
