"""Extract the main text of a web page using text-to-tag ratios (based on Weninger et al., 2010).

1. Compute the ratio of characters to tags for each line, excluding link text and text that the
   page marks as boilerplate, such as menus, ads and comments.
2. Smooth the ratios with a Gaussian kernel, so a short line surrounded by text is dense and an
   isolated notice surrounded by markup is not.
3. Identify dense regions using the threshold that best splits the smoothed ratios into two clusters.
4. Align the densest region's boundaries with its containing element, since the first and last
   lines of an article are often short.
"""

from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.llm.html_lines import HEADINGS, Element, Line, read_lines

# Weight multiplier for text that follows the headline or is inside an article element.
_LEAD_WEIGHT = 4
# Link density thresholds for treating consecutive lines as a menu and a nested div as an insert.
_MENU_LINK_DENSITY = 0.8
_INSERT_LINK_DENSITY = 0.3


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. ``sigma`` is the standard deviation of the smoothing kernel, in lines.

    Null or empty pages and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis, and long pages are never truncated. Ties between equally dense
    regions go to the first. Rows are processed independently without a shuffle, so duplicates are
    preserved and empty input produces empty output. Existing output columns are overwritten.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    kernel = gaussian_kernel(sigma)

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", kernel) for html in sources), pa.string()
        )

    extracted = pages.withColumn("text", extract("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, kernel: np.ndarray) -> str:
    """Extract the article text from a single page."""
    lines, elements = read_lines(html)
    is_boilerplate = _flag_boilerplate(lines, elements)
    n_chars = [
        0 if skip else len(line.text) - line.n_linked
        for line, skip in zip(lines, is_boilerplate)
    ]
    if not any(n_chars):
        return ""
    # Use a log scale so that one huge paragraph doesn't make all others look sparse.
    density = smooth(
        np.log1p([n / max(line.n_tags, 1) for n, line in zip(n_chars, lines)]), kernel
    )
    threshold = min(cluster_threshold(density), density[np.flatnonzero(n_chars)].max())
    dense_chars = ((density >= threshold) * n_chars).tolist()
    containers = _find_content_containers(lines, elements, dense_chars, is_boilerplate)
    span = _find_article_span(lines, containers, dense_chars, is_boilerplate)
    return " ".join(
        _remove_link_blocks(
            [lines[i] for i in span if not is_boilerplate[i]], containers
        )
    )


def gaussian_kernel(sigma: float) -> np.ndarray:
    """Return Gaussian weights truncated at three standard deviations."""
    radius = int(np.ceil(3 * sigma))
    return np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)


def smooth(values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the weighted moving average, renormalized over the available values at the edges."""
    crop = slice(len(kernel) // 2, len(kernel) // 2 + len(values))
    return (
        np.convolve(values, kernel)[crop]
        / np.convolve(np.ones(len(values)), kernel)[crop]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split minimizing within-cluster variance."""
    ordered = np.sort(values)
    n_low = np.arange(1, len(values))
    if not len(n_low):
        return ordered[0]
    between_variance = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        n_low * n_low[::-1]
    )
    return ordered[between_variance.argmax() + 1]


def _flag_boilerplate(lines: list[Line], elements: list[Element]) -> list[bool]:
    """Flag lines inside boilerplate elements, except elements that just wrap the page's content.

    A wrapper contains both a headline and most of the text. If that rule leaves almost no content,
    retry with either condition being sufficient.
    """
    n_chars = [len(line.text) - line.n_linked for line in lines]
    cum_chars = [0, *accumulate(n_chars)]
    cum_headlines = [0, *accumulate(line.element.tag == "h1" for line in lines)]
    for is_strict in (True, False):
        flags, flagged_end = [False] * len(lines), 0
        for element in elements:
            start, end = element.start, element.end
            if element.is_furniture and end > flagged_end:
                has_most_text = 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
                wrapper_signals = (
                    has_most_text,
                    cum_headlines[end] > cum_headlines[start],
                )
                is_relaxed = (
                    not is_strict and element.tag in ("div", "form") and end - start > 2
                )
                if not (any(wrapper_signals) if is_relaxed else all(wrapper_signals)):
                    flags[start:end], flagged_end = [True] * (end - start), end
        content_idx = [i for i, is_flagged in enumerate(flags) if not is_flagged]
        has_heading = any(lines[i].element.tag in HEADINGS for i in content_idx)
        if has_heading or 10 * sum(n_chars[i] for i in content_idx) > cum_chars[-1]:
            break
    return flags


def _get_container(line: Line) -> Element:
    """Return the line's layout container, skipping single-line containers that act as paragraphs."""
    container = line.element.own_box
    while (
        container.end - container.start == 1
        and container.box
        and container.tag != "article"
    ):
        container = container.box
    return container


def _find_content_containers(
    lines: list[Line],
    elements: list[Element],
    dense_chars: list[int],
    is_boilerplate: list[bool],
) -> list[Element]:
    """Return the container with the most dense text, followed by similar ones that continue it."""
    weights, title_container, lead = Counter(), None, None
    for line, n_chars, is_flagged in zip(lines, dense_chars, is_boilerplate):
        if n_chars:
            container = _get_container(line)
            weights[container] += n_chars * (
                _LEAD_WEIGHT if container.tag == "article" else 1
            )
            if title_container and not lead and line.element.tag not in HEADINGS:
                lead = container
        if not title_container and line.element.tag == "h1" and not is_flagged:
            title_container = _get_container(line)
    best = max(
        weights, key=lambda elem: weights[elem] * (_LEAD_WEIGHT if elem is lead else 1)
    )

    def is_continuation(other: Element) -> bool:
        if (
            other is best
            or other.tag != best.tag
            or other.tag not in ("section", "div")
        ):
            return False
        is_sibling = other.box is best.box
        has_same_classes = other.classes == best.classes
        if (
            is_sibling
            and best.box is title_container
            and title_container.tag not in ("html", "body")
        ):
            return (
                other.tag == "section" or _LEAD_WEIGHT * weights[other] > weights[best]
            )
        if other.tag == "section":
            return is_sibling and has_same_classes
        return has_same_classes and bool(other.classes) and other in weights

    return [best, *filter(is_continuation, elements)]


def _find_article_span(
    lines: list[Line],
    containers: list[Element],
    dense_chars: list[int],
    is_boilerplate: list[bool],
) -> range:
    """Return the range of the enclosing article element, or of the dense lines and adjacent text."""
    ancestor = containers[0]
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.box
    if ancestor:
        return range(ancestor.start, ancestor.end)
    selected = set(containers)
    dense_idx = [
        i
        for i, line in enumerate(lines)
        if dense_chars[i] and _get_container(line) in selected
    ]
    # Single-line containers are paragraphs on some pages and unrelated notices on others.
    direct_idx = [i for i in dense_idx if lines[i].element.own_box in selected]
    if 3 * sum(dense_chars[i] for i in direct_idx) > sum(
        dense_chars[i] for i in dense_idx
    ):
        dense_idx = direct_idx
    content_classes = lines[
        max(dense_idx, key=dense_chars.__getitem__)
    ].element.own_box.classes

    def extend_boundary(index: int, step: int) -> int:
        while 0 <= index + step < len(lines):
            line = lines[index + step]
            elem = line.element.own_box
            is_headline = step < 0 and line.element.tag == "h1"
            is_similar = elem in selected or (
                elem.box in selected and elem.classes == content_classes
            )
            # Text may continue past boilerplate, but another multi-line container is a new section.
            is_separate = is_boilerplate[index] and _get_container(line) not in selected
            is_text = (
                is_similar
                and not is_separate
                and line.n_linked < _MENU_LINK_DENSITY * len(line.text)
            )
            if not (is_text or is_headline or is_boilerplate[index + step]):
                break
            index += step
        return index

    return range(
        extend_boundary(dense_idx[0], -1), extend_boundary(dense_idx[-1], 1) + 1
    )


def _remove_link_blocks(lines: list[Line], containers: list[Element]) -> list[str]:
    """Return the text of each article line, excluding link lists and link-heavy inserts."""
    selected, texts = set(containers), []

    def is_insert(line: Line) -> bool:
        container = line.element.own_box
        is_nested = (
            container not in selected
            and container.tag == "div"
            and line.element.tag != "h1"
        )
        return is_nested and line.n_linked >= _INSERT_LINK_DENSITY * len(line.text)

    def is_link(line: Line) -> bool:
        return line.n_linked >= _MENU_LINK_DENSITY * len(line.text)

    for is_link_run, run in groupby(
        (line for line in lines if not is_insert(line)), is_link
    ):
        run_texts = [line.text for line in run]
        if not is_link_run or len(run_texts) == 1:
            texts += run_texts
    return texts
