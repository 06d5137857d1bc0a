"""Main-text extraction from web pages by two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently. Body text is long and has a high stop-word density; boilerplate is
mostly links or has very few stop words. Blocks too short to classify are left undecided, and the second pass labels
them from the nearest decided blocks before and after them.

Semantic markup, where present, adjusts the rules (see `html_zones`). Notices and comments resemble body text, so those
marked up as such are dropped regardless of content. Inside a marked-up article, only link-heavy blocks are labelled bad.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardflow.functions.columns import ColumnOrName
from wardflow.llm.corpus import text_or_empty
from wardflow.llm.html_blocks import HEADING_TAGS, Block, split_blocks
from wardflow.llm.html_zones import find_candidate_blocks

# The most frequent function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that the
    their there they this to was we were which will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich sie
    sind und von war wie wird zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous par pas plus pour que qui sont sur un une
    al como con del el este las lo los más no o para pero por se su sus una y""".split()
)
PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class ExtractionThresholds:
    """Thresholds for the first classification pass.

    A block is bad if its link density exceeds `max_link_density` (`max_article_link_density` in a marked-up article).
    Otherwise, a block of at least `long_chars` is good if its stop-word density reaches `high_stop_density` and bad if
    it is below `low_stop_density`. The rest are undecided, and count as likely good if they reach both `short_chars`
    and `low_stop_density`.
    """

    short_chars: int = 70
    long_chars: int = 160
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.25
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


class _Label(Enum):
    GOOD = auto()
    LIKELY = auto()
    SHORT = auto()
    BAD = auto()


def extract_main_text(
    html: ColumnOrName,
    thresholds: ExtractionThresholds = ExtractionThresholds(),
    separator: str = "\n",
) -> Column:
    """Return the blocks from `extract_main_blocks`, joined by `separator`.

    This is a column function, so ties, duplicate rows, empty input and other columns do not affect it. Null HTML and
    pages with no main text produce an empty string. The entire page is parsed, in time linear in its length.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                separator.join(extract_main_blocks(page.as_py(), thresholds))
                for page in pages
            ),
            pa.string(),
        )

    return extract(text_or_empty(html))


def extract_main_blocks(
    html: str, thresholds: ExtractionThresholds = ExtractionThresholds()
) -> list[str]:
    """Return the text of each main-content block in order, with HTML entities decoded and whitespace normalized."""
    blocks, elements = split_blocks(html)
    candidate_indices, in_article = find_candidate_blocks(blocks, elements)
    labels = {
        idx: _classify_block(blocks[idx], in_article, thresholds)
        for idx in candidate_indices
    }
    if not in_article:
        # With no article markup, known boilerplate delimits the text, and at least one good block must anchor it.
        labels = {idx: labels.get(idx, _Label.BAD) for idx in range(len(blocks))}
        likely_indices = [
            idx for idx, label in labels.items() if label is _Label.LIKELY
        ]
        if likely_indices and _Label.GOOD not in labels.values():
            labels[max(likely_indices, key=lambda idx: len(blocks[idx].text))] = (
                _Label.GOOD
            )

    before = _find_previous_decided_blocks(labels, labels)
    after = _find_previous_decided_blocks(labels, reversed(labels))
    return [
        blocks[idx].text
        for idx in labels
        if _should_keep_block(idx, before[idx], after[idx], blocks, labels, in_article)
    ]


def _classify_block(
    block: Block, in_article: bool, thresholds: ExtractionThresholds
) -> _Label:
    """Label a block (first pass). Article blocks with few stop words stay undecided, as they may be tables or poems."""
    length = len(block.text)
    if block.link_chars > length * (
        thresholds.max_article_link_density
        if in_article
        else thresholds.max_link_density
    ):
        return _Label.SHORT if in_article and block.element.tag == "h1" else _Label.BAD
    if "©" in block.text and length < thresholds.long_chars and not in_article:
        return _Label.BAD
    if length < thresholds.short_chars or block.element.tag in HEADING_TAGS:
        return _Label.SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(
        [word.strip(PUNCTUATION) in thresholds.stop_words for word in words]
    ) / len(words)
    if stop_density >= thresholds.high_stop_density and length >= thresholds.long_chars:
        return _Label.GOOD
    if in_article or stop_density >= thresholds.low_stop_density:
        return _Label.LIKELY
    return _Label.BAD if length >= thresholds.long_chars else _Label.SHORT


def _find_previous_decided_blocks(
    labels: dict[int, _Label], order: Iterable[int]
) -> dict[int, int | None]:
    """Map each block index to the index of the nearest good or bad block that precedes it in `order`."""
    nearest, last_decided = {}, None
    for idx in order:
        nearest[idx] = last_decided
        if labels[idx] in (_Label.GOOD, _Label.BAD):
            last_decided = idx
    return nearest


def _should_keep_block(
    idx: int,
    prev_idx: int | None,
    next_idx: int | None,
    blocks: Sequence[Block],
    labels: dict[int, _Label],
    in_article: bool,
) -> bool:
    """Return whether to keep a block (second pass), resolving undecided blocks from their decided neighbours.

    The boundaries of a marked-up article count as good, and page boundaries as bad. If the neighbours disagree, a
    subheading is kept only when good content follows it, and other blocks are kept if they share a container with the
    good neighbour.
    """
    if labels[idx] in (_Label.GOOD, _Label.BAD):
        return labels[idx] is _Label.GOOD
    good_before, good_after = (
        in_article if i is None else labels[i] is _Label.GOOD
        for i in (prev_idx, next_idx)
    )
    tag = blocks[idx].element.tag
    if in_article and (labels[idx] is _Label.LIKELY or tag == "h1"):
        return True
    if good_before == good_after:
        return good_before
    if tag in HEADING_TAGS and not good_after:
        return False
    if in_article:
        return True
    neighbour = blocks[prev_idx if good_before else next_idx].element
    container = neighbour.parent or neighbour
    return container.start <= idx < container.end or tag == "h1"
