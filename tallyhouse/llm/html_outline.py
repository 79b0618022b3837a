"""Parse HTML, including malformed markup, into text blocks and scored container elements."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

# Tag names grouped by role. All other tags, such as b and span, are treated as inline formatting.
CONTAINER_TAGS = {"article", "main", "section", "div", "td", "center", "form"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_TAGS = {
    "nav",
    "header",
    "footer",
    "aside",
    "form",
    "menu",
    "dialog",
    "button",
    "select",
    "label",
}
HIDDEN_TAGS = {"template", "svg", "canvas", "object", "audio", "video"}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | {
        "p",
        "pre",
        "blockquote",
        "ul",
        "ol",
        "li",
        "dl",
        "dt",
        "dd",
        "table",
        "tr",
        "th",
    }
)
BLOCK_TAGS |= {
    "caption",
    "figure",
    "figcaption",
    "address",
    "details",
    "summary",
    "nav",
    "header",
    "footer",
    "aside",
}
MENU_TAGS = {"ul", "ol", "div", "table", "section"}
BREAK_TAGS = {"br", "hr"}
UNTRACKED_TAGS = BREAK_TAGS | {
    "html",
    "head",
    "body",
    "img",
    "input",
    "meta",
    "link",
    "wbr",
    "source",
    "area",
    "col",
    "embed",
}
# Open elements that each start tag implicitly closes. p is omitted because any block tag closes it.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}
# Keywords in a class, id or role attribute that indicate boilerplate or main content.
BOILERPLATE_WORDS_RE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|dialog|nav|navbar"
    r"|navigation|menu|breadcrumbs?|pagination|toolbar|header|masthead|footer|contentinfo|sidebar|aside|widget"
    r"|complementary|related|share|social|newsletter|subscribe|signup|comments?|replies|disqus"
)
CONTENT_WORDS_RE = re.compile(r"article|content|entry|post|story|main")
# Modifier classes describe the surrounding layout ("has-sidebar") or topic ("tag-social"), not the element's role.
_MODIFIER_CLASS_RE = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")

NESTING_DECAY = 0.8
OTHER_KIND_WEIGHT = 0.25
WRAPPED_WEIGHT = 0.02
TAG_BONUS = {"article": 2.0, "main": 1.2}
CONTENT_WORD_BONUS = 1.2
TITLE_BONUS = 1.6
MAX_DEPTH = 256

_MARKUP_RE = re.compile(
    r"""<(?:(script|style|noscript|title|textarea|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | !--.*?(?:-->|\Z) | [!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SERIAL_NUMBER_RE = re.compile(r"(?<=[-_])[0-9a-f]*[0-9][0-9a-f]*\b|[0-9]{3,}")
_NUMERIC_CHARREF_RE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*")
_MAX_NAME_CHARACTERS = 256


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``step`` is its tag and normalised classes; ``path_id`` hashes all steps from the root."""

    tag: str
    step: str
    parent: "Element | None"
    path_id: int
    furniture: bool = False
    bonus: float = 1.0
    titled: bool = False
    links: int = 0
    linked_chars: int = 0
    plain_chars: int = 0
    mass: float = 0.0
    score: float = 0.0

    def path(self) -> str:
        return f"{self.parent.path()}/{self.step}" if self.parent else self.step


class Outline(NamedTuple):
    """A parsed page: elements in document order (body first) and an (element, raw text) pair per text block."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]

    def containers(self) -> list[Element]:
        return [
            element
            for element in self.elements
            if element.tag in CONTAINER_TAGS or not element.parent
        ]

    def parts_of(self, container: Element) -> set[Element]:
        """Return the container and its siblings with the same ``step``, e.g. an article body split by ads.

        Applies only to sections and containers with a content keyword; other matching siblings are columns or teasers.
        """
        if container.tag != "section" and (
            container.tag in TAG_BONUS or container.bonus == 1
        ):
            return {container}
        siblings = (
            other
            for other in self.elements
            if other.parent is container.parent and not other.furniture
        )
        return {
            container,
            *(sibling for sibling in siblings if sibling.step == container.step),
        }

    def text_of(self, container: Element) -> str:
        """Return the text of a container's parts without boilerplate, keeping headings in the article's own header."""
        content_elements = self.parts_of(container)
        headers = set()
        for element in self.elements:
            if element.parent in content_elements and not element.furniture:
                content_elements.add(element)
            elif element.parent in headers and not element.furniture:
                (content_elements if element.tag in HEADING_TAGS else headers).add(
                    element
                )
            elif (
                element.parent in content_elements
                and "header" in element.step
                and container.parent
            ):
                headers.add(element)
        lines = (
            " ".join(_decode_entities(text).split())
            for parent, text in self.blocks
            if parent in content_elements
        )
        return "\n".join(filter(None, lines))


def parse_outline(html: str) -> Outline:
    """Parse a full HTML page. Unclosed elements are closed with their parents, and unmatched end tags are ignored."""
    body = Element("body", "body", None, 0)
    outline = Outline([body], [])
    open_elements = [body]
    text_buffer = []
    position = 0
    in_link = False

    def flush_block() -> None:
        if text_buffer:
            outline.blocks.append((open_elements[-1], "".join(text_buffer)))
            text_buffer.clear()

    def add_text(text: str) -> None:
        parent = open_elements[-1]
        if parent.tag in BLOCK_TAGS or parent is body:
            text_buffer.append(text)
            if in_link:
                parent.linked_chars += len(text.strip())
            else:
                parent.plain_chars += len(text.strip())

    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > position:
            add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            flush_block()
            in_link &= not closing_slash
        elif tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
            open_elements[-1].links += in_link
        if closing_slash:
            _close_element(open_elements, tag, flush_block)
        elif tag not in UNTRACKED_TAGS and (
            element := _open_element(open_elements, tag, attributes)
        ):
            outline.elements.append(element)
    add_text(html[position:])
    flush_block()
    _propagate_text_weights(outline.elements)
    _score_containers(outline.containers())
    return outline


def _close_element(open_elements: list[Element], tag: str, flush_block) -> None:
    for depth in range(len(open_elements) - 1, 0, -1):
        if open_elements[depth].tag == tag:
            if open_elements[-1].tag in BLOCK_TAGS:
                flush_block()
            del open_elements[depth:]
            return


def _open_element(
    open_elements: list[Element], tag: str, attributes: str
) -> Element | None:
    """Push a block element, or an inline element that is boilerplate, hidden or nested in one with the same tag."""
    step, is_boilerplate, bonus = _classify_element(tag, attributes)
    if tag in BLOCK_TAGS:
        while open_elements[-1].tag == "p" or open_elements[
            -1
        ].tag in IMPLIED_END_TAGS.get(tag, ()):
            open_elements.pop()
    elif attributes.endswith("/") or not (
        is_boilerplate or open_elements[-1].tag == tag
    ):
        return None
    if len(open_elements) >= MAX_DEPTH:
        return None
    parent = open_elements[-1]
    open_elements.append(
        Element(
            tag,
            step,
            parent,
            xxhash.xxh3_64_intdigest(step, parent.path_id) >> 1,
            is_boilerplate,
            bonus,
        )
    )
    return open_elements[-1]


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, float]:
    """Return an element's normalised path step, boilerplate flag and container score multiplier."""
    is_boilerplate = tag in BOILERPLATE_TAGS or tag in HIDDEN_TAGS
    bonus = TAG_BONUS.get(tag, 1.0)
    if not attributes:
        return tag, is_boilerplate, bonus
    attribute_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes, element_id, role = (
        attribute_values.get(name, "")[:_MAX_NAME_CHARACTERS]
        for name in ("class", "id", "role")
    )
    is_boilerplate |= (
        "hidden" in attribute_values
        or "display:none" in attribute_values.get("style", "").replace(" ", "").lower()
    )
    if not (classes or element_id or role):
        return tag, is_boilerplate, bonus
    attribute_text = _MODIFIER_CLASS_RE.sub("", f"{classes} {element_id} {role}")
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)]
    is_boilerplate |= tag not in HEADING_TAGS and any(
        map(BOILERPLATE_WORDS_RE.fullmatch, words)
    )
    bonus *= CONTENT_WORD_BONUS if any(map(CONTENT_WORDS_RE.fullmatch, words)) else 1
    normalised_names = sorted(
        set(
            _SERIAL_NUMBER_RE.sub(
                "#", _MODIFIER_CLASS_RE.sub("", classes or element_id).lower()
            ).split()
        )
    )
    return ".".join([tag, *normalised_names]), is_boilerplate, bonus


def _propagate_text_weights(elements: list[Element]) -> None:
    """Propagate the weight of non-link text to ancestors, stopping at boilerplate elements.

    Child containers are grouped by ``step`` and discounted, with a further penalty on all but the highest-weight
    group. This lets an article outscore its sections without the page outscoring its article and comment thread.
    """
    child_weights = defaultdict(Counter)
    for element in reversed(elements):
        element.mass += element.plain_chars
        if weights_by_step := child_weights.get(element):
            max_weight = max(weights_by_step.values())
            element.mass += NESTING_DECAY * (
                max_weight + OTHER_KIND_WEIGHT * (weights_by_step.total() - max_weight)
            )
        if not (parent := element.parent):
            continue
        element.furniture |= (
            element.links >= 3
            and element.tag in MENU_TAGS
            and element.linked_chars > 3 * element.mass
        )
        parent.titled |= (
            element.tag == "h1"
            or element.titled
            and element.tag == "header"
            and bool(parent.parent)
        )
        if not element.furniture:
            parent.links += element.links
            parent.linked_chars += element.linked_chars
            if element.tag in CONTAINER_TAGS:
                child_weights[parent][element.step] += element.mass
            else:
                parent.mass += element.mass


def _score_containers(containers: list[Element]) -> None:
    """Score containers in place. Those in boilerplate score zero, or are heavily penalised if it may be a page wrapper."""
    for container in containers:
        enclosing_boilerplate_tags = set()
        element = container
        while element:
            if element.furniture:
                enclosing_boilerplate_tags.add(element.tag)
            element = element.parent
        container.score = (
            (container.mass + 1)
            * container.bonus
            * (TITLE_BONUS if container.titled else 1)
        )
        if enclosing_boilerplate_tags:
            in_page_wrapper = enclosing_boilerplate_tags <= (
                CONTAINER_TAGS
                if container.titled or container.tag == "main"
                else {"form"}
            )
            container.score *= WRAPPED_WEIGHT if in_page_wrapper else 0


def _decode_entities(text: str) -> str:
    """Decode HTML character references, truncating numeric ones that could exceed the ``int`` digit limit."""
    return unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text) if "&#" in text else text)
