"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density.
The second labels undecided blocks from their nearest good or bad neighbours. Markup is used when
available: blocks marked as boilerplate are bad, and the rules are more lenient inside an article.
"""

from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekeep.llm.blocks import ColumnBatch, with_batch_columns
from pulsekeep.llm.columns import text_bytes
from pulsekeep.llm.html_blocks import ARTICLE, FURNITURE, Block, split_blocks
from pulsekeep.llm.stop_words import STOP_WORDS

BAD = "bad"
SHORT = "short"
NEAR_GOOD = "near good"
GOOD = "good"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions."""

    short_below: int = 70
    long_from: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> str:
        in_article = block.zone == ARTICLE
        link_limit = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.zone == FURNITURE or block.link_density > link_limit:
            return BAD
        if len(block.text) < self.short_below:
            return SHORT
        words = block.text.lower().replace(",", "").replace(".", "").split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density < self.low_stop_density:
            return (
                NEAR_GOOD
                if in_article
                else SHORT if len(block.text) < self.long_from else BAD
            )
        is_prose = (
            stop_density >= self.high_stop_density and len(block.text) >= self.long_from
        )
        return GOOD if is_prose or in_article else NEAR_GOOD


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add the main `text` of each full `html` page, plus `n_chars`, `n_blocks` and `n_kept_blocks`.

    Retained blocks are joined in page order, separated by a blank line. Null, empty and
    boilerplate-only pages produce an empty text. Malformed markup is parsed on a best-effort
    basis. Rows are processed independently, without a shuffle, so ids may be null or duplicated.
    Existing columns with the same names as the output columns are overwritten.
    """

    def extract_batch(htmls: pa.Array) -> ColumnBatch:
        blocks = [
            split_blocks(html.decode(errors="replace")) for html in htmls.to_pylist()
        ]
        main_blocks = [select_main_blocks(page, thresholds) for page in blocks]
        texts = ["\n\n".join(block.text for block in page) for page in main_blocks]
        return {
            "text": texts,
            "n_chars": [len(text) for text in texts],
            "n_blocks": [len(page) for page in blocks],
            "n_kept_blocks": [len(page) for page in main_blocks],
        }

    schema = "text string, n_chars bigint, n_blocks bigint, n_kept_blocks bigint"
    return with_batch_columns(pages, [text_bytes("html")], extract_batch, schema)


def select_main_blocks(blocks: list[Block], thresholds: BlockThresholds) -> list[Block]:
    """Run both classification passes over one page and return its main content blocks."""
    labelled = [(block, thresholds.label(block)) for block in blocks]
    good_blocks = [block for block, label in labelled if label == GOOD]
    candidates = [block for block, label in labelled if label != BAD]
    article_chars = sum(
        len(block.text) for block in candidates if block.zone == ARTICLE
    )
    non_article_chars = sum(
        len(block.text) for block in good_blocks if block.zone != ARTICLE
    )
    if not article_chars and not good_blocks:
        labelled = [
            (block, GOOD if label == NEAR_GOOD else label) for block, label in labelled
        ]

    main_blocks = []
    for in_article, group in groupby(
        labelled, key=lambda pair: pair[0].zone == ARTICLE
    ):
        # Keep prose outside the marked article only if it is at least as long as the article.
        if in_article or non_article_chars >= article_chars:
            main_blocks += _classify_by_context(
                list(group), border=GOOD if in_article else BAD
            )
    return main_blocks


def _classify_by_context(labelled: list[tuple[Block, str]], border: str) -> list[Block]:
    """Run the second pass: return good blocks and undecided blocks with enough good neighbours.

    Near-good blocks, and short blocks inside an article, need one good neighbour. The remaining
    short blocks then need two, except for headings, which only need the following one to be good.
    """
    lenient_labels = (NEAR_GOOD, SHORT) if border == GOOD else (NEAR_GOOD,)
    labels = [label for _, label in labelled]
    labels = [
        (GOOD if GOOD in neighbours else BAD) if label in lenient_labels else label
        for label, neighbours in zip(labels, _nearest_decided_labels(labels, border))
    ]
    return [
        block
        for (block, _), (before, after) in zip(
            labelled, _nearest_decided_labels(labels, border)
        )
        if after == GOOD and (before == GOOD or block.is_heading)
    ]


def _nearest_decided_labels(labels: list[str], border: str) -> list[tuple[str, str]]:
    """Return the nearest good or bad label on each side of every block.

    A block that is already good or bad gets its own label on both sides.
    """

    def forward_fill(previous: str, label: str) -> str:
        return label if label in (GOOD, BAD) else previous

    before = list(accumulate(labels, forward_fill, initial=border))[1:]
    after = list(accumulate(reversed(labels), forward_fill, initial=border))[:0:-1]
    return list(zip(before, after))
