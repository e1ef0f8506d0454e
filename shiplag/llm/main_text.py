"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikalek, 2011).

The first pass classifies each block independently: prose is long, with high stop-word and low link density.
The second pass resolves ambiguous blocks using the labels of their nearest classified neighbours.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from shiplag.llm.html_blocks import Block, Region, split_blocks
from shiplag.llm.workers import Columns, valid_text, with_computed_columns

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his if in is it its not of on or our she that the
    their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat im ist mit nach nicht sich
    sie sind und von war wie wird zu zum
    au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se son sont
    sur un une à
    al como con del el fue las lo los más no para pero por su sus una y""".split()
)
# Comment section headings in the same languages, such as "12 comments" or "Kommentare (3)".
_COMMENTS_HEADING = re.compile(
    r"""(reader[ ]|user[ ])?(comments|kommentare|commentaires|comentarios)[\W\d]*
    | (\d+|no|one)[ ](comments?|repl(y|ies)|responses?|kommentare?|commentaires?|comentarios?)([ ](on|to)[ ]\W.*)?
    | (leave|add|post|write)[ ]a[ ](comment|reply)\W*""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions of a block."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS


class BlockLabel(Enum):
    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()
    SHORT = auto()


_FINAL_LABELS = (BlockLabel.CONTENT, BlockLabel.BOILERPLATE)

LabelledBlocks = Sequence[tuple[Block, BlockLabel]]


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each full page's article blocks, in order and newline-separated, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Null or empty pages and pages without an article yield an empty string. All rows are preserved, including
    duplicates, and an existing `text` column is overwritten. For other languages, pass their stop words in `rules`.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return [[extract_page_text(html, rules) for html in html_batch.to_pylist()]]

    return with_computed_columns(
        pages_df, extract_batch, [valid_text(html_column)], "text string"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    If semantic markup or a dedicated container identifies the article, the rules inside it are relaxed: its
    boundaries count as content, and low stop-word density alone, as in a table or listing, does not exclude a block.
    """
    page = split_blocks(html)
    boundary_label = BlockLabel.BOILERPLATE
    labelled_blocks = [
        (block, classify_block(block, rules))
        for block in _mark_comments_as_boilerplate(page.blocks)
    ]
    if article := _find_marked_article(labelled_blocks) or _find_title_container(
        labelled_blocks, page.containers
    ):
        boundary_label = BlockLabel.CONTENT
        labelled_blocks = [
            (
                block,
                (
                    label
                    if label is BlockLabel.CONTENT or _is_link_list(block, rules)
                    else BlockLabel.LIKELY
                ),
            )
            for block, label in article
        ]
    labels = propagate_labels([label for _, label in labelled_blocks], boundary_label)
    return "\n".join(
        block.text
        for (block, _), label in zip(labelled_blocks, labels)
        if label is BlockLabel.CONTENT
    )


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Classify a block by its link density, length and stop-word density (first pass)."""
    if block.region is Region.FURNITURE or _is_link_list(block, rules):
        return BlockLabel.BOILERPLATE
    if block.heading:
        return BlockLabel.LIKELY
    if len(block.text) < rules.short_length:
        return BlockLabel.SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?") in rules.stop_words for word in words
    ) / len(words)
    if stop_density < rules.low_stop_density:
        return BlockLabel.BOILERPLATE
    is_prose = (
        stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length
    )
    return BlockLabel.CONTENT if is_prose else BlockLabel.LIKELY


def propagate_labels(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> list[BlockLabel]:
    """Resolve each run of ambiguous blocks from the final labels on either side of it (second pass).

    The sequence is padded with `boundary_label` at both ends. If the two sides disagree, content extends
    through the last `LIKELY` block, then through the `SHORT` blocks that are no closer to the boilerplate.
    """
    runs = [
        [boundary_label],
        *(list(run) for _, run in groupby(labels, _FINAL_LABELS.__contains__)),
        [boundary_label],
    ]
    result = []
    for prev_run, run, next_run in zip(runs, runs[1:], runs[2:]):
        if run[0] in _FINAL_LABELS:
            result += run
        elif prev_run[-1] is next_run[0]:
            result += [next_run[0]] * len(run)
        else:
            result += (
                _extend_content_labels(run)
                if prev_run[-1] is BlockLabel.CONTENT
                else _extend_content_labels(run[::-1])[::-1]
            )
    return result


def _extend_content_labels(run: Sequence[BlockLabel]) -> list[BlockLabel]:
    last_likely = max(
        (
            position
            for position, label in enumerate(run, 1)
            if label is BlockLabel.LIKELY
        ),
        default=0,
    )
    content_count = last_likely + (len(run) - last_likely + 1) // 2
    return [BlockLabel.CONTENT] * content_count + [BlockLabel.BOILERPLATE] * (
        len(run) - content_count
    )


def _is_link_list(block: Block, rules: BlockRules) -> bool:
    """Check whether link density exceeds the limit. Article titles are exempt, as they often link to their own page."""
    return block.link_density > rules.max_link_density and not (
        block.is_title and block.region is Region.ARTICLE
    )


def _mark_comments_as_boilerplate(blocks: Iterable[Block]) -> Iterator[Block]:
    """Mark comment sections identified only by their heading as boilerplate.

    A section must follow the title, and ends at the next heading of the same or a higher level.
    """
    seen_title, comments_level = False, None
    for block in blocks:
        if comments_level and block.heading and block.heading <= comments_level:
            comments_level = None
        if (
            block.heading
            and not comments_level
            and block.region is not Region.FURNITURE
        ):
            # A linked comment count, as in a byline, points to the section but does not start it.
            if (
                seen_title
                and not block.link_density
                and _COMMENTS_HEADING.fullmatch(block.text)
            ):
                comments_level = block.heading
            seen_title |= block.is_title
        yield replace(block, region=Region.FURNITURE) if comments_level else block


def _find_marked_article(labelled_blocks: LabelledBlocks) -> LabelledBlocks:
    """Find the narrowest article or main region containing the title or at least a third of the prose.

    Markup alone is not enough, because teasers are often marked up as articles too.
    """
    total_prose_chars = sum(
        len(block.text)
        for block, label in labelled_blocks
        if label is BlockLabel.CONTENT
    )
    for region in (Region.ARTICLE, Region.MAIN):
        region_blocks = [
            (block, label) for block, label in labelled_blocks if block.region is region
        ]
        prose_chars = sum(
            len(block.text)
            for block, label in region_blocks
            if label is BlockLabel.CONTENT
        )
        if region_blocks and (
            3 * prose_chars >= total_prose_chars
            or any(block.is_title for block, _ in region_blocks)
        ):
            return region_blocks
    return []


def _find_title_container(
    labelled_blocks: LabelledBlocks, containers: Iterable[range]
) -> LabelledBlocks:
    """Find the innermost container with the title and most of the text that has other blocks before and after it."""
    eligibility = [
        (block, block.region is not Region.FURNITURE) for block, _ in labelled_blocks
    ]
    cum_titles = list(
        accumulate(
            (is_eligible and block.is_title for block, is_eligible in eligibility),
            initial=0,
        )
    )
    cum_chars = list(
        accumulate(
            (is_eligible * block.body_chars for block, is_eligible in eligibility),
            initial=0,
        )
    )
    for span in containers:
        is_interior = span.start > 0 and span.stop < len(labelled_blocks)
        has_most_text = (
            2 * (cum_chars[span.stop] - cum_chars[span.start]) > cum_chars[-1]
        )
        if (
            is_interior
            and has_most_text
            and cum_titles[span.stop] > cum_titles[span.start]
        ):
            return [
                labelled_blocks[index]
                for index in span
                if labelled_blocks[index][0].region is not Region.FURNITURE
            ]
    return []
