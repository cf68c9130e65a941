"""Parse a web page into a sequence of tags and text blocks. Accepts any input, in linear time."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Tags grouped by their role in HTML.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = set("blockquote figcaption figure p pre".split())
ITEM_TAGS = set("caption dd dl dt li ol table tbody td tfoot th thead tr ul".split())
_SECTION_TAGS = set(
    "address article body center details div hr html main section summary".split()
)
_LAYOUT_TAGS = set("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_BLOCK_TAGS = HEADING_TAGS | PARAGRAPH_TAGS | ITEM_TAGS | _SECTION_TAGS | _LAYOUT_TAGS
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
}
_IMPLIED_END_TAGS |= {"tr": "td th tr"}

# Keywords in a class, id or role attribute that identify boilerplate around an article.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog discussion foot footer gdpr login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Classes with these prefixes describe a state or topic, not the element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
# A section with fewer words under its title may be only a lead or a byline.
_SECTION_WORDS = 60


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``words`` excludes link text; both it and ``titled`` cover the subtree."""

    name: str
    parent: "Element | None" = None
    hint: str = ""
    block: "Element | None" = None
    depth: int = 0
    linked: bool = False
    words: int = 0
    titled: bool = False
    has_text: bool = False
    furniture: bool = False
    in_article: bool = False
    near_title: bool = True


@dataclass(slots=True, eq=False)
class TextBlock:
    """The text between two block boundaries, and the element in which it starts."""

    element: Element
    parts: list[str] = field(default_factory=list)
    words: int = 0
    link_words: int = 0

    @property
    def text(self) -> str:
        """The block's text with whitespace collapsed to single spaces."""
        return " ".join("".join(self.parts).split())


def parse_page(markup: str) -> list[Element | TextBlock]:
    """Return a page's text blocks in order, interleaved with an element per start and end tag.

    Boilerplate identified by the markup (menus, forms, adverts, comments, etc.) is flagged
    ``furniture``, and only its outermost tags are listed. Elements within article markup are
    flagged ``in_article``, and those in the title's section ``near_title``.
    """
    elements, events = _parse_markup(markup)
    _mark_boilerplate(elements, events)
    _mark_article(elements)
    sequence = []
    block = None
    after_line_break = False
    for element, text, word_count in events:
        if element.furniture and (text or element.parent.furniture):
            sequence += (
                [TextBlock(element, [text], word_count, word_count * element.linked)]
                if word_count
                else []
            )
            continue
        if not text:
            # A single line break is whitespace; two in a row end a block.
            if element.name in _BLOCK_TAGS or (
                element.name == "br" and after_line_break
            ):
                block = None
            elif element.name == "br" and block:
                block.parts.append(" ")
            after_line_break |= element.name == "br"
            sequence.append(element)
        elif block or word_count:
            if not block:
                sequence.append(block := TextBlock(element))
            block.parts.append(text)
            block.words += word_count
            block.link_words += word_count * element.linked
            after_line_break &= not word_count
    return sequence


def _parse_markup(markup: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """Return all elements in pre-order, and an (element, text, word count) event per tag or text."""
    root = Element("html")
    root.block = root
    elements, events, open_by_name, current, position = (
        [root],
        [],
        defaultdict(list),
        root,
        0,
    )

    def close_element(element: Element) -> Element:
        node = current
        while node is not element.parent:
            events.append((open_by_name[node.name].pop(), "", 0))
            node = node.parent
        return node

    while position < len(markup):
        tag = _MARKUP.search(markup, position)
        if text := markup[position : tag.start() if tag else None]:
            text = (
                html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
            word_count = len(text.split())
            current.block.has_text |= word_count > 0
            events += [(current, text, word_count)] if text else []
        position = tag.end() if tag else len(markup)
        name = tag[2].lower() if tag and tag[2] else None
        if name in (None, "html", "head", "body"):
            continue
        if tag[1] and name != "br":
            stack = open_by_name[name]
            # A misnested formatting end tag does not close the blocks opened inside it.
            is_structural = name in _BLOCK_TAGS or name in _CONTROL_TAGS or name == "a"
            if stack and (
                is_structural or stack[-1].hint or stack[-1].depth > current.block.depth
            ):
                current = close_element(stack[-1])
        elif name in _RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE).search(
                markup, position
            )
            position = position if tag[3].endswith("/") else end_tag.start()
        else:
            while name in _BLOCK_TAGS and current.block.name in _tags_closed_by(name):
                current = close_element(current.block)
            hint = _infer_role(tag[3]) if tag[3] else ""
            element = Element(
                name,
                current,
                hint,
                current.block,
                current.depth + 1,
                current.linked or name == "a",
            )
            element.block = element if name in _BLOCK_TAGS else current.block
            elements.append(element)
            events.append((element, "", 0))
            if (
                name not in _VOID_TAGS
                and not tag[3].endswith(("'/", '"/', " /"))
                and tag[3] != "/"
            ):
                open_by_name[name].append(current := element)
    return elements, events


@lru_cache(maxsize=len(_BLOCK_TAGS))
def _tags_closed_by(name: str) -> set[str]:
    """Return the block tags that are implicitly closed when the block ``name`` starts."""
    return {"p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(name, "").split()}


def _infer_role(attributes: str) -> str:
    """Infer a role from attributes: "hidden", "article", "main", "furniture", "header" or empty."""
    values = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").replace(" ", "").lower()
    if (
        "hidden" in values
        or "display:none" in style
        or values.get("aria-hidden") == "true"
    ):
        return "hidden"
    if values.get("role") in ("article", "main"):
        return values["role"]
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    role_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    keywords = {part.lower() for part in _NAME_PART.findall(role_names)}
    return (
        "furniture"
        if keywords & _BOILERPLATE_KEYWORDS
        else "header" if "header" in keywords else ""
    )


def _mark_boilerplate(
    elements: list[Element], events: list[tuple[Element, str, int]]
) -> None:
    """Flag likely boilerplate, unless it wraps the article or is the article's own header."""
    for element, _, word_count in events:
        element.words += 0 if element.linked else word_count
    wrappers, article_elements = set(), set()
    for element in reversed(elements[1:]):
        element.titled |= element.name == "h1"
        roles = (element.name, element.hint)
        if (
            element in wrappers
            or "main" in roles
            or ("article" in roles and element.titled)
        ):
            wrappers |= {element, element.parent}
        element.parent.words += element.words
        element.parent.titled |= element.titled
    for element in elements[1:]:
        has_main_content = element.titled and 2 * element.words > elements[0].words
        if element.parent in article_elements or {element.name, element.hint} & {
            "article",
            "main",
        }:
            article_elements.add(element)
        if "header" in (element.name, element.hint) and element.hint != "furniture":
            likely_boilerplate = not (element.titled and element in article_elements)
        elif element.name == "form" or (
            element.hint == "furniture" and element.name not in _LAYOUT_TAGS
        ):
            likely_boilerplate = not has_main_content
        else:
            likely_boilerplate = (
                element.name in _LAYOUT_TAGS or element.name in _CONTROL_TAGS
            )
        likely_boilerplate |= element.hint == "hidden"
        element.furniture = element.parent.furniture or (
            likely_boilerplate and element not in wrappers
        )


def _mark_article(elements: list[Element]) -> None:
    """Flag the titled or longest article, falling back to the main element. Teasers are ignored."""
    boilerplate_roots = (e for e in elements if e.furniture and not e.parent.furniture)
    content_words = elements[0].words - sum(
        element.words for element in boilerplate_roots
    )
    titles = [
        element
        for element in elements
        if element.name == "h1" and not element.furniture
    ]
    if len(titles) == 1:
        section = titles[0].parent
        while section.parent and section.words - titles[0].words < min(
            content_words / 4, _SECTION_WORDS
        ):
            section = section.parent
        for element in elements:
            parent_near_title = element.parent is not None and element.parent.near_title
            element.near_title = parent_near_title or element is section
    for role in ("article", "main"):
        candidates = [
            e for e in elements if role in (e.name, e.hint) and not e.furniture
        ]
        best = max(
            candidates,
            key=lambda element: (element.titled, element.words),
            default=None,
        )
        if best and (best.titled or 2 * best.words >= content_words):
            for element in elements[1:]:
                element.in_article = element is best or element.parent.in_article
            return
