"""Extract the main text of web pages using tag path ratios.

Article blocks share a small number of tag paths with high text and punctuation density. Menus and other
boilerplate use separate paths that score low on both. See Wu, Li, Hu and Wu, "Web News Extraction via
Path Ratios" (2013).
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import repartition_if_small, with_derived_columns
from quayside.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

THRESHOLD = 0.25

# Weight applied to the ratios of paths outside the headline's container.
_OFF_HEADLINE_WEIGHT = 0.1

# Gaussian kernel (sigma = 0.5 levels): weights for a score propagated 0, 1 and 2 levels up the tree.
_SMOOTHING_KERNEL = tuple(math.exp(-2.0 * distance**2) for distance in range(3))

# Sentence punctuation of Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")


def extract_main_text(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the main ``text`` extracted from each row's ``html``, and its length in code points as ``n_chars``.

    Each page is processed independently and in full, so duplicate rows produce the same text. Null pages and pages
    without body text produce an empty string. See ``extract_page_text`` for the algorithm.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", threshold) for html in html_batch),
            pa.string(),
        )

    return with_derived_columns(
        repartition_if_small(df),
        extract("html"),
        lambda text: {"text": text, "n_chars": F.length(text).cast("long")},
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text blocks, one per line, whose paths score at least ``threshold`` times the page's top score."""
    paths, blocks = parse_blocks(html)
    path_stats = _compute_path_stats(blocks)
    ratios = {path: stats.fused_ratio() for path, stats in path_stats.items()}
    smoothed = _smooth_ratios(paths, _weight_by_headline(paths, ratios))
    scores = {
        path: smoothed[path] * stats.prose_share(path)
        for path, stats in path_stats.items()
    }
    min_score = threshold * max(scores.values(), default=0.0)
    return "\n".join(
        block.text for block in blocks if 0 < scores.get(block.path, 0.0) >= min_score
    )


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def fused_ratio(self) -> float:
        """Return the geometric mean of non-link text and punctuation per block, weighted by log block count."""
        text_ratio = (self.chars - self.link_chars) / self.blocks
        punctuation_ratio = self.punctuation / self.blocks
        return math.sqrt(text_ratio * (punctuation_ratio + 0.25)) * math.log1p(
            self.blocks
        )

    def prose_share(self, path: TagPath) -> float:
        """Return the fraction of non-link text, or 1 for an article headline, which may link to its own article."""
        return (
            1.0
            if path.tag == "h1" and path.article
            else 1 - self.link_chars / self.chars
        )


def _compute_path_stats(blocks: list[Block]) -> dict[TagPath, _PathStats]:
    """Aggregate block statistics by path, excluding paths marked as boilerplate.

    Some pages wrap all of their content in a boilerplate element such as a form. If there is no non-link text
    outside boilerplate, fall back to articles nested in exactly one such element.
    """
    candidates = [block for block in blocks if not block.path.furniture]
    if all(block.link_chars == len(block.text) for block in candidates):
        candidates = [block for block in blocks if _in_wrapped_article(block.path)]
    path_stats = defaultdict(_PathStats)
    for block in candidates:
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
    return path_stats


def _in_wrapped_article(path: TagPath) -> bool:
    return (
        path.article is not None
        and path.furniture == path.article.parent.furniture == 1
    )


def _weight_by_headline(
    paths: list[TagPath], ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Downweight paths outside the headline's container, since unmarked notices and comments resemble article text.

    The container is the headline's article or, failing that, its nearest ancestor with high-scoring text.
    """
    headlines = [path for path in ratios if path.tag == "h1"]
    if not headlines:
        return ratios
    subtree_max = {
        path: 0.0 if path.tag in HEADING_TAGS else ratios.get(path, 0.0)
        for path in paths
    }
    for path in reversed(paths[1:]):
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    container = next(
        (headline.article for headline in headlines if headline.article), headlines[-1]
    )
    while (
        not container.article
        and subtree_max[container] < THRESHOLD * subtree_max[paths[0]]
    ):
        container = container.parent

    container_paths = {container}
    for path in paths:
        if path.parent in container_paths:
            container_paths.add(path)
    return {
        path: ratio if path in container_paths else _OFF_HEADLINE_WEIGHT * ratio
        for path, ratio in ratios.items()
    }


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate ratios to nearby paths in the tree, so that headings and short lists are retained with their text.

    Everything within a path's article, or its parent if it has no article, gets the full ratio. The kernel decays
    it at each ancestor level. Headings often sit just outside their body text, so they get one extra level of range.
    """
    propagated = {False: defaultdict(float), True: defaultdict(float)}
    for path, ratio in ratios.items():
        is_paragraph = path.parent is not None and path.tag not in (
            "div",
            "main",
            "section",
            "td",
        )
        for for_headings, weights in (
            (False, _SMOOTHING_KERNEL),
            (True, (1.0, *_SMOOTHING_KERNEL)),
        ):
            container = path.article or (path.parent if is_paragraph else path)
            for weight in weights:
                propagated[for_headings][container] = max(
                    propagated[for_headings][container], weight * ratio
                )
                container = container.parent
                if container is None:
                    break

    smoothed = {}
    for path in paths:
        smoothed[path] = max(propagated[False][path], smoothed.get(path.parent, 0.0))
        if path.tag in HEADING_TAGS:
            smoothed[path] = max(smoothed[path], propagated[True][path.parent])
    return smoothed
