"""Lenient single-pass HTML parser that represents a page as a tree of containers and their text blocks."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_PATTERN = re.compile("[0-9]+")

# HTML tags grouped by their role in the page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set("article div main section td".split())
_BOILERPLATE_TAGS = set(
    "aside button canvas dialog footer form header menu nav object select svg template".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote body br caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li menu nav ol p pre summary table th tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS - {"br"}}
# Tags whose class, id and role describe their text rather than a region of the page.
_NEVER_BOILERPLATE_TAGS = set(
    "caption code h1 h2 h3 h4 h5 h6 main pre tfoot th thead tr".split()
)
# Keywords in a class, id or role: boilerplate indicators, neutral qualifiers, and content or whole-page indicators.
_DISCUSSION_WORDS = set("comment comments replies".split())
_BOILERPLATE_WORDS = _DISCUSSION_WORDS | set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe toolbar".split()
)
_QUALIFIERS = set(
    "area articles bar block bottom box buttons container form global icons inner item items left links list main "
    "outer overlay panel posts primary reader right secondary section signup site slot stories thread tools top unit "
    "user widget wrap wrapper".split()
)
_ARTICLE_WORDS = set("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | set("body content main text".split())
_PAGE_WORDS = _CONTENT_WORDS | set(
    "app container layout page site wrap wrapper".split()
)
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_NAME_PENALTY = 0.1
_LINK_PENALTY = 0.9
_PARENT_SHARE = 0.7
_CONTENT_BONUS = 2.0


@dataclass(eq=False, slots=True)
class Container:
    """An element that is a main content candidate or boilerplate to exclude. ``path`` hashes its tag-class path.

    ``credit`` multiplies its score and those of its descendants: 0 for definite boilerplate, low for an ambiguous name.
    """

    parent: "Container | None"
    tag: str
    step: str
    path: int
    is_furniture: bool = False
    is_content: bool = False
    in_story: bool = False
    credit: float = 1.0
    may_be_wrapper: bool = False
    article: "Container | None" = None
    weight: float = 0.0

    def path_text(self) -> str:
        """Return the normalised path, such as ``div.page/article.post-#``."""
        steps, node = [], self
        while node.parent:
            steps.append(node.step)
            node = node.parent
        return "/".join(reversed(steps))


class PageOutline:
    """A parsed page: its containers (parents before children) and its text blocks in document order."""

    def __init__(self, html: str):
        self.containers = [Container(None, "", "", 0)]
        self._blocks: list[tuple[Container, str]] = []
        self._open = [("", self.containers[0])]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._linked_chars = 0
        self._landmarks: list[Container] = []
        self._marked: list[Container] = []
        self._read(html)
        self._free_wrappers()

    def best(self, tags: Collection[str] = ()) -> Container | None:
        """Return the top-scoring container, or its enclosing article if it has one. Return None if there is no text.

        Scoring favours non-link text at shallow depth. If ``tags`` is given, only those tags are considered.
        """
        best = self._highest(tags)
        return best and (best.article or best)

    def _highest(self, tags: Collection[str] = ()) -> Container | None:
        scores = {node: node.weight for node in self.containers}
        multipliers = {None: 1.0}
        for node in reversed(scores):
            if node.parent and not node.is_furniture:
                scores[node.parent] += _PARENT_SHARE * node.credit * scores[node]
        for node in scores:
            multipliers[node] = multipliers[node.parent] * node.credit
            scores[node] *= multipliers[node] if not tags or node.tag in tags else 0
        best = max(
            scores,
            key=lambda node: scores[node] * (_CONTENT_BONUS if node.is_content else 1),
        )
        return best if scores[best] else None

    def text(self, selected: Iterable[Container]) -> str:
        """Return the text of the selected containers, one block per line, excluding nested boilerplate."""
        included = set(selected)
        for node in self.containers:
            if node.parent in included and not node.is_furniture:
                included.add(node)
        lines = (
            " ".join(_decode_entities(text).split())
            for node, text in self._blocks
            if node in included
        )
        return "\n".join(filter(None, lines))

    def _read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(html)
        self._pending.append(parts[0])
        in_link = False
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag in _BLOCK_TAGS:
                self._end_block()
            if closing:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
            if text:
                self._pending.append(text)
                self._linked_chars += in_link * len(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._close(self._open[-1][0])
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag not in _BLOCK_TAGS
            and attributes.endswith("/")
        ):
            return
        node = self._open[-1][1]
        if (
            attributes
            and (tag != "a" or "class" in attributes)
            or tag in _CONTAINER_TAGS
            or tag in _BOILERPLATE_TAGS
        ):
            node = self._container(node, tag, attributes)
        is_new = node is not self._open[-1][1]
        if tag == "main" or tag == "h1" and (node.article or self._open_tags["form"]):
            self._landmarks.append(node.article or node)
        if tag == "h1" or is_new and node.is_content and not node.is_furniture:
            self._marked.append(node)
        if is_new and tag not in _BLOCK_TAGS:
            self._pending.append(None)
        if is_new or tag in _BLOCK_TAGS or tag == "code" or self._open_tags[tag]:
            self._open.append((tag, node))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag not in _BLOCK_TAGS and node is not self._open[-1][1]:
                # End of inline boilerplate: discard text back to its None sentinel and continue the enclosing block.
                while self._pending and self._pending.pop() is not None:
                    pass

    def _end_block(self) -> None:
        if not self._pending:
            return
        node = self._open[-1][1]
        if None in self._pending:
            for _ in range(self._pending.count(None)):
                node = node.parent
            del self._pending[self._pending.index(None) :]
        if text := "".join(self._pending).strip():
            self._blocks.append((node, text))
            node.weight += len(text) - _LINK_PENALTY * min(
                self._linked_chars, len(text)
            )
        self._pending, self._linked_chars = [], 0

    def _container(self, parent: Container, tag: str, attributes: str) -> Container:
        """Create a container for the element, or return ``parent`` if it does not need one."""
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not name.startswith(_STATE_PREFIXES)
        ]
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        names = () if in_code else (*classes, *attrs.get("role", "").split())
        element_id = "" if in_code else attrs.get("id", "")
        boilerplate_words, other_words = _extract_name_words(
            names, element_id, parent.in_story
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_definite_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and parent.in_story)
        )
        is_boilerplate = (
            is_definite_boilerplate
            or bool(boilerplate_words)
            and tag not in _NEVER_BOILERPLATE_TAGS
        )
        if not (is_boilerplate or tag in _CONTAINER_TAGS):
            return parent
        step = _DIGITS_PATTERN.sub(
            "#", ".".join([tag, *sorted(classes or attrs.get("id", "").split())])
        )
        path_hash = xxh3_64_intdigest(step.encode(), parent.path) >> 1
        is_landmark = tag in ("article", "main")
        node = Container(
            parent,
            tag,
            step,
            path_hash,
            is_boilerplate,
            is_landmark or bool(other_words & _CONTENT_WORDS),
        )
        node.in_story = (
            parent.in_story or is_landmark or bool(other_words & _ARTICLE_WORDS)
        )
        node.may_be_wrapper = not (
            is_definite_boilerplate or boilerplate_words & _DISCUSSION_WORDS
        )
        if is_boilerplate:
            node.credit = (
                _NAME_PENALTY
                if not is_definite_boilerplate and other_words & _PAGE_WORDS
                else 0.0
            )
        elif other_words & _BOILERPLATE_WORDS and not is_landmark:
            node.credit = _NAME_PENALTY
        node.article = node if tag == "article" else parent.article
        self.containers.append(node)
        return node

    def _free_wrappers(self) -> None:
        """Clear the boilerplate flag on main content wrappers, which are often named after boilerplate they contain.

        A form or boilerplate-named ``div`` around the main element or an article headline is always a wrapper. Around
        other marked content, it is a wrapper only if that content scores highest despite the penalty.
        """
        for node in _with_ancestors(self._marked):
            node.credit = node.credit or _NAME_PENALTY * node.may_be_wrapper
        for node in _with_ancestors(self._landmarks):
            if node.tag not in _BOILERPLATE_TAGS or node.tag == "form":
                node.is_furniture, node.credit = False, 1.0
        if any(node.is_furniture and node.credit for node in self.containers):
            for node in _with_ancestors([self._highest()]):
                node.is_furniture, node.credit = False, 1.0


def _with_ancestors(nodes: Iterable[Container | None]) -> Iterator[Container]:
    seen = set()
    for node in nodes:
        while node and node not in seen:
            seen.add(node)
            yield node
            node = node.parent


def _extract_name_words(
    names: Collection[str], element_id: str, in_article: bool
) -> tuple[set[str], set[str]]:
    """Tokenise an element's classes, roles and id into (words of boilerplate names, words of other names).

    A class is classified by its last non-qualifier word: ``video-ad-slot`` is boilerplate, ``related-work`` is not.
    Ids are often generated from headings, so all their keywords must match. A header inside an article is content.
    """
    boilerplate_words, other_words = set(), set()
    for name in (*names, element_id):
        words = [
            word
            for word in map(str.lower, _WORD_PATTERN.findall(name))
            if word != "header" or not in_article
        ]
        keywords = [
            word
            for word in words
            if word not in _QUALIFIERS and word not in _CONTENT_WORDS
        ]
        is_boilerplate = keywords and _BOILERPLATE_WORDS.issuperset(
            keywords[-1:] if name in names else keywords
        )
        (boilerplate_words if is_boilerplate else other_words).update(words)
    return boilerplate_words, other_words


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: no valid code point has eight digits, and Python rejects very long integer strings.
    return unescape(re.sub("&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9])", r"&#0\1", text))
