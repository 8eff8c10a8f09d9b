"""Separate a page's main text from boilerplate using a minimum cut.

Each text block is a node. A classifier's log-odds that the block is content become its capacity from
the source, or to the sink if negative. Consecutive blocks and sibling blocks are connected by edges
whose capacity decreases with tree distance. The minimum cut is the labelling that best balances the
classifier scores against this smoothness term, so a short line inside an article is kept and a long
line surrounded by links is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, xxhash64

from millrace.llm.html_blocks import Block, Element, parse_blocks, tree_distance
from millrace.llm.logistic import fit_logistic
from millrace.llm.min_cut import find_min_cut
from millrace.llm.tables import deduplicate_by_id, sample_rows
from millrace.llm.texts import add_text_columns

# Block features and their initial weights for fitting.
PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_length": 1.0,
    "link_share": -4.0,
    "ends_sentence": 0.8,
    "paragraph": 1.2,
    "headline": 3.0,
    "subheading": 1.0,
    "copyright": -3.0,
}

_CAPACITY_SCALE = 1000
_MAX_TREE_DISTANCE = 8


@dataclass(frozen=True)
class BlockClassifier:
    """Estimates the log-odds that a block is content as the sum of a text score and a markup score."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    text_limit: float = 3.0  # maximum absolute text score
    in_content: float = 2.5
    beside_content: float = (
        -3.5
    )  # the page marks its content, but the block is outside it
    in_chrome: float = -9.0

    def log_odds(self, blocks: list[Block]) -> np.ndarray:
        text_scores = np.clip(
            _extract_features(blocks) @ self.weights, -self.text_limit, self.text_limit
        )
        # Short blocks are weak evidence, so downweight them and let their neighbours determine the label.
        text_scores *= np.sqrt([min(1.0, _relative_length(block)) for block in blocks])
        markup_labels = _infer_markup_labels(blocks)
        unlabelled_score = self.beside_content if any(markup_labels) else 0.0
        markup_scores = {
            True: self.in_content,
            False: self.in_chrome,
            None: unlabelled_score,
        }
        return text_scores + [markup_scores[label] for label in markup_labels]


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 50_000, seed: int = 0
) -> BlockClassifier:
    """Fit a block classifier on labels inferred from page markup.

    Training uses at most ``max_blocks`` blocks from at most ``max_pages`` pages (``page_id``,
    ``html``), and the model generalizes to pages without such markup. Falls back to the prior
    weights unless the sample contains both classes.
    """

    def extract_examples(htmls: pa.Array) -> list[list]:
        parsed = (parse_blocks(page or "") for page in htmls.to_pylist())
        return [
            [
                list(
                    zip(
                        _extract_features(blocks).tolist(), _infer_markup_labels(blocks)
                    )
                )
                for blocks in parsed
            ]
        ]

    unique_pages = deduplicate_by_id(pages.select("page_id", "html"), "page_id", "html")
    schema = "blocks array<struct<features array<double>, label boolean>>"
    examples = (
        add_text_columns(
            sample_rows(unique_pages, "page_id", max_pages, seed),
            "html",
            extract_examples,
            schema,
        )
        .select(inline("blocks"))
        .filter(col("label").isNotNull())
        .orderBy(xxhash64("features", "label"))
        .limit(max_blocks)
        .toArrow()
    )
    labels = examples["label"].to_numpy()
    if labels.all() or not labels.any():
        return BlockClassifier()
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    # Blocks from the same site are correlated, so scale the regularization with the sample size.
    weights = fit_logistic(
        np.stack(examples["features"].to_numpy()), labels, prior, 1 + 0.05 * len(labels)
    )
    return BlockClassifier(tuple(weights.round(6).tolist()))


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    smoothness: float = 1.5,
) -> DataFrame:
    """Add ``text`` (the content blocks of ``html`` joined by blank lines), ``n_blocks`` and ``n_kept_blocks``.

    Character references are decoded and ASCII whitespace within a block is collapsed to one space.
    ``smoothness`` is the cost, in log-odds, of labelling two adjacent siblings differently. Pages of
    any length or depth are parsed in full, with no shuffle. Null, empty or all-boilerplate HTML
    produces empty text. Blocks with tied scores are dropped, duplicate rows are preserved, and
    existing columns with the output names are overwritten.
    """

    def extract(htmls: pa.Array) -> list[tuple]:
        results = []
        for page in htmls.to_pylist():
            blocks = parse_blocks(page or "")
            terminal_capacities = (
                np.rint(classifier.log_odds(blocks) * _CAPACITY_SCALE)
                .astype(int)
                .tolist()
            )
            is_content = find_min_cut(
                terminal_capacities,
                _smoothness_edges(blocks, smoothness * _CAPACITY_SCALE),
            )
            content_texts = [
                block.text for block, keep in zip(blocks, is_content) if keep
            ]
            results.append(
                ("\n\n".join(content_texts), len(blocks), len(content_texts))
            )
        return list(zip(*results))

    return add_text_columns(
        pages, "html", extract, "text string, n_blocks int, n_kept_blocks int"
    )


def _relative_length(block: Block) -> float:
    """Return the block's length, normalized so that a typical sentence is about 1."""
    return (len(block.text) + 10) / 80


def _extract_features(blocks: list[Block]) -> np.ndarray:
    rows = [
        (
            1.0,
            math.log(_relative_length(block)),
            block.link_share,
            block.text[-1] in '.!?"”。',
            block.element.tag in ("p", "pre", "blockquote"),
            block.element.tag == "h1",
            block.element.tag in ("h2", "h3", "h4", "h5", "h6"),
            "©" in block.text,
        )
        for block in blocks
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _infer_markup_labels(blocks: list[Block]) -> list[bool | None]:
    """Label each block from its markup as content (True), boilerplate (False) or unknown (None).

    An element containing the headline and most of the prose is treated as a wrapper, even if its
    name suggests boilerplate.
    """
    prose_chars: Counter[Element | None] = Counter()
    for block in blocks:
        prose_chars[block.element.chrome] += (
            0 if block.element.tag == "h1" else len(block.text) * (1 - block.link_share)
        )
    threshold = prose_chars.total() / 2
    h1_containers = {
        block.element.chrome for block in blocks if block.element.tag == "h1"
    }
    wrappers = {None} | {
        node
        for node in h1_containers - {None}
        if prose_chars[node] > threshold and node.tag != "header"
    }
    return [
        (
            (block.element.in_content or None)
            if block.element.chrome in wrappers
            else False
        )
        for block in blocks
    ]


def _smoothness_edges(
    blocks: list[Block], base_capacity: float
) -> Iterator[tuple[int, int, int]]:
    last_sibling: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        element = block.element
        if index:
            distance = tree_distance(
                blocks[index - 1].element, element, _MAX_TREE_DISTANCE
            )
            yield index - 1, index, round(base_capacity / max(distance - 1, 1) ** 2)
        sibling = last_sibling.get((element.parent, element.tag), index - 1)
        if sibling < index - 1:
            yield sibling, index, round(base_capacity / 2)
        last_sibling[element.parent, element.tag] = index
