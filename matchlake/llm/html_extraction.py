"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A classifier scores each block independently on how likely it is to be content. That misclassifies
short paragraphs and long ads, so neighbouring blocks are also connected by edges, weighted by their
proximity in the DOM tree. The minimum cut over the scores and these edges labels the blocks.
"""

from collections import Counter
from collections.abc import Container, Iterator, Sequence
from math import log2
from operator import attrgetter, mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit

from matchlake.llm.html_blocks import (
    BOILERPLATE,
    HEADINGS,
    IN_ARTICLE,
    IN_MAIN,
    Block,
    Element,
    read_blocks,
)
from matchlake.llm.min_cut import find_min_cut_labels
from matchlake.llm.sampling import sample_per_label
from matchlake.llm.steps import apply_session_defaults
from matchlake.llm.texts import split_batches, decode_strings


class BlockFeatures(NamedTuple):
    """A block's classifier features, excluding markup cues. Also used for the feature weights."""

    constant: float
    log_length: float
    link_share: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    in_longest_text: float


# Initial weights for fitting, in log-odds. Also the fallback when there is no training data.
PRIOR_WEIGHTS = BlockFeatures(-5.0, 0.4, -4.5, 0.5, 0.5, 5.0, 5.0)

# Elements that structure text, as opposed to page layout containers.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption".split()
)
_TABLE_PARTS = frozenset("caption thead tbody tfoot tr th td".split())
_SENTENCE_ENDS = tuple('.!?:…"”»。！？')

# Costs in units of 0.1 log-odds. Features alone cannot outweigh explicit markup cues.
_MAX_FEATURE_COST = 30
_ARTICLE_COST = 30
_OUTSIDE_COST = 25
_BOILERPLATE_COST = 150
_NEIGHBOUR_EDGE_WEIGHT = 2
_COUSIN_EDGE_WEIGHT = 6
_SIBLING_EDGE_WEIGHT = 15

_get_element_signature = attrgetter("parent", "tag", "classes")


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every page, without a shuffle.

    The text is the content blocks in document order, one per line. It is empty if ``html`` is null
    or has no content. Unclosed and unmatched tags are tolerated, and ids and URLs are unchanged.
    """

    @arrow_udf("string")
    def extract_text_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in decode_strings(column)],
            pa.string(),
        )

    texts = apply_session_defaults(pages).select(
        "page_id", "url", extract_text_udf("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return the content blocks of a single page, joined by newlines."""
    blocks = read_blocks(html)
    containers = _find_containers(blocks)
    main_container = _find_main_container(blocks, containers)
    scores = [
        _markup_cost(block.element, features, main_container)
        + _feature_cost(features, weights)
        for block, features in zip(
            blocks, _extract_block_features(blocks, containers, main_container)
        )
    ]
    labels = find_min_cut_labels(scores, _build_block_edges(containers))
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def fit_block_classifier(pages: DataFrame, max_pages: int = 1_000) -> BlockFeatures:
    """Fit the weights to a crawl by logistic regression on up to ``max_pages`` of its pages.

    No manual labels are needed. Blocks marked up as article or boilerplate provide weak labels, so
    the classifier can generalize to pages and sections that lack such markup.
    """
    examples = apply_session_defaults(pages).select(
        lit("page").alias("label"), col("html").alias("text")
    )
    sample = sample_per_label(examples, {"page": examples.count() or 1}, max_pages)
    # Features are rounded, so there are only about ten thousand distinct feature vectors to count.
    labelled_blocks = sample.mapInArrow(
        _extract_labelled_blocks, "shape array<double>, is_content boolean"
    )
    feature_counts = sorted(
        labelled_blocks.groupBy("shape", "is_content").count().collect()
    )
    if len({row.is_content for row in feature_counts}) < 2:
        return PRIOR_WEIGHTS
    return BlockFeatures(
        *_fit_logistic_regression(*map(np.array, zip(*feature_counts))).tolist()
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    reg_strength: float = 0.2,
) -> np.ndarray:
    """Minimize class-balanced log loss by Newton's method, L2-regularized towards the prior."""
    sample_weights = (
        counts / np.where(labels, counts[labels].sum(), counts[~labels].sum()) / 2
    )
    # Features with larger values get stronger regularization.
    penalties = reg_strength * np.maximum(sample_weights @ features**2, 1)
    weights = prior = np.array(PRIOR_WEIGHTS)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (sample_weights * (probs - labels)) + penalties * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.diag(penalties)
        weights = weights - np.linalg.solve(hessian, gradient) / 2
    return weights


def _extract_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        labelled_blocks = []
        for blocks in map(read_blocks, decode_strings(batch["text"])):
            containers = _find_containers(blocks)
            block_features = _extract_block_features(
                blocks, containers, _find_main_container(blocks, containers)
            )
            labelled_blocks += [
                {
                    "shape": list(map(float, features)),
                    "is_content": not cues & BOILERPLATE,
                }
                for block, features in zip(blocks, block_features)
                if (cues := block.element.cues) & (IN_ARTICLE | BOILERPLATE)
            ]
        if labelled_blocks:
            yield pa.RecordBatch.from_pylist(labelled_blocks)


def _find_containers(blocks: Sequence[Block]) -> list[Element]:
    """Return each block's nearest layout container, skipping paragraphs, lists and similar tags."""
    containers = _find_ancestors_outside_tags(
        [block.element for block in blocks], _TEXT_TAGS
    )
    return _merge_title_containers(blocks, _merge_table_containers(containers))


def _find_ancestors_outside_tags(
    elements: Sequence[Element], tags: Container[str]
) -> list[Element]:
    """Return each element's nearest ancestor-or-self whose tag is not in ``tags``."""
    ancestor_cache: dict[Element, Element] = {}
    for element in elements:
        path = [element]
        while path[-1].tag in tags and path[-1] not in ancestor_cache:
            path.append(path[-1].parent)
        ancestor_cache |= dict.fromkeys(path, ancestor_cache.get(path[-1], path[-1]))
    return [ancestor_cache[element] for element in elements]


def _merge_table_containers(containers: list[Element]) -> list[Element]:
    """Merge data tables, which have one block per cell, into their enclosing container."""
    block_counts = Counter(containers)
    if not any(container.tag in _TABLE_PARTS for container in block_counts):
        return containers
    table_by_cell = dict(
        zip(
            block_counts, _find_ancestors_outside_tags(list(block_counts), _TABLE_PARTS)
        )
    )
    data_tables = {table for table in table_by_cell.values() if table.tag == "table"}
    data_tables -= {
        table for cell, table in table_by_cell.items() if block_counts[cell] > 1
    }
    merged = [
        table_by_cell[node].parent if table_by_cell[node] in data_tables else node
        for node in containers
    ]
    return _find_ancestors_outside_tags(merged, _TEXT_TAGS)


def _merge_title_containers(
    blocks: Sequence[Block], containers: list[Element]
) -> list[Element]:
    """If the title's container has no prose, merge in the group of children with the most prose.

    Children are grouped by tag and class. Unnamed children must each hold a single block, as they
    could otherwise be arbitrary page sections.
    """
    title_containers = [
        node for block, node in zip(blocks, containers) if block.element.tag == "h1"
    ]
    if not title_containers or title_containers[-1].tag in ("", "html", "body"):
        return containers
    prose_lengths = Counter()
    for block, container in zip(blocks, containers):
        if container is title_containers[-1] and block.prose_chars:
            return containers
        if (
            container.parent is title_containers[-1]
            and not block.element.cues & BOILERPLATE
        ):
            prose_lengths[_get_element_signature(container)] += block.prose_chars
    top_signature = max(prose_lengths, key=prose_lengths.get, default=None)
    children = Counter(
        node for node in containers if _get_element_signature(node) == top_signature
    )
    if any(
        n_blocks > 1 and not _is_named(child) for child, n_blocks in children.items()
    ):
        return containers
    return [
        title_containers[-1] if container in children else container
        for container in containers
    ]


def _find_main_container(
    blocks: Sequence[Block], containers: Sequence[Element]
) -> Element | None:
    """Return the container with the most non-link text, boosted by content markup or a title."""
    scores, title_containers = Counter(), set()
    for (text, link_share, element), container in zip(blocks, containers):
        if not element.cues & BOILERPLATE:
            boost = (
                8 if element.cues & IN_ARTICLE else 2 if element.cues & IN_MAIN else 1
            )
            scores[container] += boost * len(text) * (1 - link_share)
            if element.tag == "h1":
                title_containers.add(container)
    return max(
        scores,
        key=lambda node: scores[node] * (4 if node in title_containers else 1),
        default=None,
    )


def _extract_block_features(
    blocks: Sequence[Block],
    containers: Sequence[Element],
    main_container: Element | None,
) -> Iterator[BlockFeatures]:
    title = _find_title(blocks, containers, main_container)
    for (text, link_share, element), container in zip(blocks, containers):
        yield BlockFeatures(
            constant=1,
            log_length=round(2 * log2(len(text))) / 2,
            link_share=round(link_share, 1),
            ends_sentence=text.endswith(_SENTENCE_ENDS),
            is_paragraph=element.tag == "p",
            is_title=element is title,
            in_longest_text=main_container is not None
            and _is_main_section(container, main_container),
        )


def _find_title(
    blocks: Sequence[Block],
    containers: Sequence[Element],
    main_container: Element | None,
) -> Element | None:
    """Return the last h1 before the main text. Earlier ones are treated as the site name.

    The last is also treated as the site name if a menu follows it and the text starts with an h2.
    """
    title, precedes_menu = None, False
    for (_, link_share, element), container in zip(blocks, containers):
        if element.tag == "h1":
            title, precedes_menu = element, False
        elif container is main_container:
            return None if precedes_menu and element.tag == "h2" else title
        elif title and not title.cues & (IN_ARTICLE | IN_MAIN):
            precedes_menu |= link_share > 0.5
    return title


def _is_main_section(container: Element, main_container: Element) -> bool:
    """Check whether this is the main container, or a named sibling with the same tag and class."""
    matches_main = _is_named(container) and _get_element_signature(
        container
    ) == _get_element_signature(main_container)
    return container is main_container or matches_main


def _is_named(container: Element) -> bool:
    return container.tag == "section" or container.classes != ""


def _feature_cost(features: BlockFeatures, weights: BlockFeatures) -> int:
    return max(
        -_MAX_FEATURE_COST,
        min(_MAX_FEATURE_COST, round(10 * sum(map(mul, features, weights)))),
    )


def _markup_cost(
    element: Element, features: BlockFeatures, main_container: Element | None
) -> int:
    if element.cues & BOILERPLATE:
        return -_BOILERPLATE_COST
    if element.cues & IN_ARTICLE:
        # Articles also contain link widgets, such as share buttons or related reading.
        is_widget = not (
            features.in_longest_text or features.is_title or features.is_paragraph
        )
        return 0 if is_widget and features.link_share > 0.5 else _ARTICLE_COST
    is_outside = main_container.cues & (IN_ARTICLE | IN_MAIN) & ~element.cues
    return -_OUTSIDE_COST if is_outside and not features.is_title else 0


def _build_block_edges(containers: Sequence[Element]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between each block and its predecessors.

    These are the previous block on the page, and the previous block in the same container or,
    failing that, in a nearby one.
    """
    last_in_container: dict[Element, int] = {}
    last_near_container: dict[Element | None, int] = {}
    for index, container in enumerate(containers):
        if index:
            yield index - 1, index, _NEIGHBOUR_EDGE_WEIGHT
        if container in last_in_container:
            yield last_in_container[container], index, _SIBLING_EDGE_WEIGHT
        elif container.parent in last_near_container:
            yield last_near_container[container.parent], index, _COUSIN_EDGE_WEIGHT
        last_in_container[container] = last_near_container[container] = (
            last_near_container[container.parent]
        ) = index
