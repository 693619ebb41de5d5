"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently: prose is long, with low link density and high stop word density.
Blocks that are too short or have too few stop words to classify remain ambiguous, and in the second pass inherit
their label from the nearest good or bad blocks.

Semantic markup takes precedence when present: menus, adverts, comments and similar elements are boilerplate regardless
of their text. All other blocks go through both passes, with article markup as an additional signal. Article boundaries
count as good neighbours from inside and bad ones from outside, and an article block without stop words can be retained
if it is near prose.
"""

from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from emberline.llm import batches
from emberline.llm.corpus import text_or_empty
from emberline.llm.html_blocks import Block, parse_blocks

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
PLAIN = "plain"
BAD = "bad"
PROSE_LABELS = frozenset({GOOD, NEARLY_GOOD})

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its more not of
    on or our she so that the their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
    nach nicht oder sich sie sind um und von war werden wie wir wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se
    ses son sont sur un une vous
    al como con del el esta este fue ha las lo los más no o para pero por si su sus una y ya
    """.split())


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions from 0 to 1."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5


def _classify_block(block: Block, thresholds: BlockThresholds) -> str:
    if block.link_density > thresholds.max_link_density:
        return BAD
    if len(block.text) < thresholds.short_length:
        return SHORT
    words = [word.strip(".,;:!?") for word in block.text.lower().split()]
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return GOOD
    if stop_density >= thresholds.low_stop_density:
        return NEARLY_GOOD
    if block.place.heading:
        return SHORT
    return PLAIN if block.place.article else BAD


def _nearest_labels(
    labels: Sequence[str], targets: set[str], edge: str
) -> list[tuple[str, str]]:
    """Return each block's nearest preceding and following labels in ``targets``, defaulting to ``edge``."""

    def forward_fill(values: Sequence[str]) -> list[str]:
        return list(
            accumulate(
                values,
                lambda last, label: label if label in targets else last,
                initial=edge,
            )
        )[:-1]

    return list(
        zip(forward_fill(labels), reversed(forward_fill(labels[::-1])), strict=True)
    )


def _count_chars(
    blocks: Sequence[Block],
    labels: Sequence[str],
    targets: Container[str],
    marked: bool,
) -> int:
    """Count characters in blocks with a label in ``targets``, inside article markup if ``marked``, else outside."""
    labelled = zip(blocks, labels, strict=True)
    return sum(
        len(block.text)
        for block, label in labelled
        if label in targets and block.place.article == marked
    )


def _reclassify_plain_blocks(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[str]:
    """Relabel article blocks with few stop words, such as tables or code, as ambiguous near prose and bad elsewhere.

    If such blocks dominate, the article is a listing or in another language. Stop words then carry no signal, so the
    blocks all stay ambiguous.
    """
    is_prose = _count_chars(blocks, labels, PROSE_LABELS, marked=True) > _count_chars(
        blocks, labels, {PLAIN}, marked=True
    )
    return [
        (
            (BAD if is_prose and PROSE_LABELS.isdisjoint(neighbours) else SHORT)
            if label == PLAIN
            else label
        )
        for label, neighbours in zip(
            labels, _nearest_labels(labels, {*PROSE_LABELS, BAD}, BAD), strict=True
        )
    ]


def _filter_by_context(
    blocks: Sequence[Block], labels: Sequence[str], edge: str
) -> Iterator[Block]:
    """Yield the good blocks in a sequence, resolving ambiguous labels from their neighbours.

    Nearly good blocks and all ambiguous article blocks need a good neighbour on either side. A heading needs one
    after it. Other short blocks need good neighbours on both sides, one of which may be only nearly good.
    """
    definite = _nearest_labels(labels, {GOOD, BAD}, edge)
    likely = _nearest_labels(labels, {GOOD, NEARLY_GOOD, BAD}, edge)
    after_kept_heading = False
    for block, label, (prev_label, next_label), neighbours in zip(
        blocks, labels, definite, likely, strict=True
    ):
        if label in (GOOD, BAD):
            is_good = label == GOOD
        elif label == NEARLY_GOOD or edge == GOOD:
            is_good = GOOD in (prev_label, next_label)
        elif block.place.heading or after_kept_heading:
            is_good = next_label == GOOD
        else:
            is_good = GOOD in (prev_label, next_label) and BAD not in neighbours
        after_kept_heading = (
            is_good and label == SHORT and (block.place.heading or after_kept_heading)
        )
        if is_good:
            yield block


def extract_main_blocks(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> list[Block]:
    """Return the blocks that make up a page's main text."""
    blocks = [
        block
        for block in parse_blocks(html)
        if not (block.place.furniture or block.place.form)
    ]
    labels = [_classify_block(block, thresholds) for block in blocks]
    if GOOD not in labels:
        labels = [GOOD if label == NEARLY_GOOD else label for label in labels]
    labels = _reclassify_plain_blocks(blocks, labels)
    # Treat article elements as teasers if they contain no more text than the prose outside them.
    if _count_chars(
        blocks, labels, {*PROSE_LABELS, SHORT}, marked=True
    ) <= _count_chars(blocks, labels, {GOOD}, marked=False):
        return list(_filter_by_context(blocks, labels, edge=BAD))
    runs = groupby(
        zip(blocks, labels, strict=True),
        key=lambda pair: GOOD if pair[0].place.article else BAD,
    )
    return [
        block
        for edge, run in runs
        for block in _filter_by_context(*zip(*run, strict=True), edge=edge)
    ]


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add ``text``, the main blocks of ``html`` separated by blank lines, and its length ``n_chars``.

    Character references are decoded. Null or empty pages, and pages without main text, yield an empty string.
    Malformed HTML is parsed on a best-effort basis, and pages are never truncated. All rows are preserved regardless
    of id, and duplicates yield the same text. Existing columns with these names are overwritten. No shuffle is needed.
    """

    @batches.batch_udf("string")
    def main_text(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in html_batches:
            texts = (
                "\n\n".join(
                    block.text for block in extract_main_blocks(html, thresholds)
                )
                for html in batch.to_pylist()
            )
            yield pa.array(texts, pa.string())

    extracted = pages.withColumn("text", main_text(text_or_empty("html")))
    return extracted.withColumn("n_chars", length("text").cast("long"))
