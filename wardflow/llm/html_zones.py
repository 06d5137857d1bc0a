"""Use a page's markup to identify definite boilerplate blocks and, where possible, the blocks of the main article."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from enum import Enum, auto
from itertools import accumulate

from wardflow.llm.html_blocks import HEADING_TAGS, Block, Element, is_hidden

# Tags, and keywords in a class, id or ARIA role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A name like `entry-content` indicates an article: at least one token is in ARTICLE_WORDS, any others in BODY_WORDS.
ARTICLE_WORDS = frozenset("article entry post story".split())
BODY_WORDS = frozenset("blog body content main text".split())
# Prefixes of class names, such as `has-sidebar`, that describe the page rather than the element.
STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
# Teasers also use article markup, so it is trusted only if it covers the title or at least this fraction of the text.
MIN_MAIN_CONTENT_RATIO = 0.3
# Up to this many characters after the title may be a byline (author, date and comment count).
MAX_BYLINE_CHARS = 160

# Headings of comment, ad and teaser sections in English, German, French and Spanish. A real article section may have
# the same name, so inside an article the heading must also include a count or a prompt to reply.
_SECTION_HEADING_PATTERN = re.compile(
    r"""(?P<count>\d+\s)? ((readers?'?|user)\s)? (comments?|replies|kommentare?|commentaires?|comentarios?)
            (?P<count_after>\s?\(\d+\))?
        | (?P<call>(leave|add|post|write)\sa\s(comment|reply) | join\sthe\s(conversation|discussion))
        | advertisements? | sponsored(\s(content|links))? | anzeigen? | publicité | publicidad
        | related\s(articles|posts|stories) | you\s(may|might)\salso\slike""",
    re.IGNORECASE | re.VERBOSE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class _Zone(Enum):
    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    # An article's header. Only its headings count as main text.
    TITLE = auto()
    BOILERPLATE = auto()


def find_candidate_blocks(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> tuple[list[int], bool]:
    """Return the indices of candidate main-text blocks, and whether the markup identifies them as the article.

    The article is identified by an `article` or `main` element, or an equivalent class, id or role. The fallback is
    the title's smallest container with at least `MIN_MAIN_CONTENT_RATIO` of the non-link text, which counts as the
    article only if it starts with the title and does not span the whole page.
    """
    element_zones = _assign_zones(blocks, elements)
    zones = [
        _resolve_block_zone(block, element_zones[block.element]) for block in blocks
    ]
    for idx in list(_find_boilerplate_section_blocks(blocks, zones)):
        zones[idx] = _Zone.BOILERPLATE
    candidates = [
        idx for idx, zone in enumerate(zones) if zone is not _Zone.BOILERPLATE
    ]
    titles = [idx for idx in candidates if blocks[idx].element.tag == "h1"]
    non_link_chars = [len(block.text) - block.link_chars for block in blocks]
    cum_chars = [0, *accumulate(non_link_chars[idx] for idx in candidates)]
    min_chars = MIN_MAIN_CONTENT_RATIO * cum_chars[-1]

    for target_zones in ((_Zone.ARTICLE,), (_Zone.ARTICLE, _Zone.MAIN)):
        matched = [idx for idx in candidates if zones[idx] in target_zones]
        if len(matched) > 1 and any(zones[idx] in target_zones for idx in titles):
            return matched, True
        if matched and sum(non_link_chars[idx] for idx in matched) >= min_chars:
            return [idx for idx in titles if idx < matched[0]][-1:] + matched, True

    container = blocks[titles[0]].element if titles else None
    while container:
        lo = bisect_left(candidates, container.start)
        hi = bisect_left(candidates, container.end)
        if hi - lo > 1 and cum_chars[hi] - cum_chars[lo] >= min_chars:
            return candidates[lo:hi], candidates[lo] == titles[
                0
            ] and container.end - container.start < len(blocks)
        container = container.parent
    return candidates, False


def _resolve_block_zone(block: Block, zone: _Zone) -> _Zone:
    if zone is _Zone.TITLE:
        return _Zone.ARTICLE if block.element.tag in HEADING_TAGS else _Zone.BOILERPLATE
    return zone


def _find_boilerplate_section_blocks(
    blocks: Sequence[Block], zones: Sequence[_Zone]
) -> Iterator[int]:
    """Yield the indices of blocks in boilerplate sections such as "3 comments".

    A section ends with its container or at the next heading of the same or a higher level.
    """
    section_end = 0
    heading_tag = "h1"
    chars_since_title = 0
    for idx, block in enumerate(blocks):
        element = block.element
        if element.tag in HEADING_TAGS and (
            idx >= section_end or element.tag <= heading_tag
        ):
            section_end, heading_tag = 0, element.tag
            if _is_boilerplate_heading(block, zones[idx]):
                while element.parent and element.end - element.start == 1:
                    element = element.parent
                # A heading partway through its container is just a label if it has its own wrapper or is in the byline.
                opens_section = element.start == idx or (
                    element is block.element.parent
                    and chars_since_title > MAX_BYLINE_CHARS
                )
                section_end = element.end if opens_section else idx + 1
        chars_since_title = (
            0 if block.element.tag == "h1" else chars_since_title + len(block.text)
        )
        if idx < section_end:
            yield idx


def _is_boilerplate_heading(heading: Block, zone: _Zone) -> bool:
    if heading.element.tag == "h1" or zone is _Zone.BOILERPLATE:
        return False
    match = _SECTION_HEADING_PATTERN.fullmatch(heading.text.rstrip(" :"))
    return bool(match) and (
        zone is not _Zone.ARTICLE or any(match.groupdict().values())
    )


def _assign_zones(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> dict[Element | None, _Zone]:
    """Map each element to a zone, inherited from its parent unless its own markup overrides it."""
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_titles = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    zones = {None: _Zone.UNMARKED}
    for element in elements:
        zone, tag = zones[element.parent], element.tag
        token_sets = (
            [] if tag in ("html", "body", "main") else _tokenize_attributes(element)
        )
        markers = (BOILERPLATE_WORDS & set().union(*token_sets)) | (
            BOILERPLATE_TAGS & {tag}
        )
        # Some sites wrap the whole page in a form, or in a container named after one of its parts.
        has_title = cum_titles[element.end] > cum_titles[element.start]
        is_wrapper = (
            has_title
            and 2 * (cum_chars[element.end] - cum_chars[element.start]) > cum_chars[-1]
            and "header" not in markers
        )
        if zone is _Zone.BOILERPLATE or (
            element.attributes and is_hidden(element.attributes)
        ):
            zone = _Zone.BOILERPLATE
        elif markers == {"header"} and (
            zone is not _Zone.UNMARKED
            or any(tokens & ARTICLE_WORDS for tokens in token_sets)
        ):
            zone = _Zone.TITLE if zone is _Zone.ARTICLE else zone
        elif markers and not is_wrapper:
            zone = _Zone.BOILERPLATE
        elif tag == "article" or any(
            tokens & ARTICLE_WORDS and tokens - ARTICLE_WORDS <= BODY_WORDS
            for tokens in token_sets
        ):
            zone = _Zone.ARTICLE
        elif zone is _Zone.UNMARKED and "main" in (tag, element.attributes.get("role")):
            zone = _Zone.MAIN
        zones[element] = zone
    return zones


def _tokenize_attributes(element: Element) -> list[set[str]]:
    """Return a token set per class, role, itemprop and id. Heading ids are skipped, as they often repeat the text."""
    if not element.attributes:
        return []
    attr_keys = (
        ("class", "role", "itemprop")
        if element.tag in HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = " ".join(element.attributes.get(key) or "" for key in attr_keys).split()
    return [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
        for name in names
        if not name.startswith(STATE_PREFIXES)
    ]
