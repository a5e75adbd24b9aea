"""Extract the main text of web pages using per-host majority voting.

Scoring a single page is unreliable because its article may be shorter than its comments. However,
a host generates its pages from a few templates. Each page therefore scores its containers and votes
for the top path, Spark aggregates the votes per host, and a second pass extracts the winning paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.html_outline import Block, Container, Outline
from chainlake.llm.tasks import derive_columns, null_to_empty
from chainlake.operators.joins import join_summary
from chainlake.storage.scratch import ScratchDir, materialize

# A path is selected if a majority of the pages containing it vote for it, subject to this minimum
# vote count and share of the host's pages. The share caps each host at 100 selected paths.
MIN_VOTES = 2
MIN_HOST_SHARE = 0.01

# A container inherits this fraction of its children's text scores, so it outranks its largest child
# only if the others contribute too. One with the headline or an article marker inherits them fully.
_INHERITED_SHARE = 0.6
_ARTICLE_FACTOR = 3.0
_CONTENT_FACTOR = 1.25
_TITLE_CHARS = 100

# A container with an h1 and this much text counts as an article regardless of its class or id.
_ARTICLE_CHARS = 300

# Link density at which a block other than a paragraph or heading is treated as a menu item.
_MENU_LINK_SHARE = 0.7
_PROSE_TAGS = ("p", "h1", "h2", "h3", "h4", "h5", "h6")


def _find_boilerplate_containers(outline: Outline) -> set[Container]:
    """Return the boilerplate containers and their descendants.

    Tag and class names give false positives when a ``sidebar-layout`` or a form wraps the whole
    page, so containers that wrap the ``main`` element or a titled article are exempt.
    """
    wrappers: set[Container | None] = set()
    for container in reversed(outline.containers):
        features = container.traits
        has_article = features.is_content or container.prose_chars >= _ARTICLE_CHARS
        is_main = features.step.partition(".")[0] == "main" or (
            container.has_h1 and has_article
        )
        if features.may_wrap_page and (is_main or container in wrappers):
            wrappers.update((container, container.parent))
    boilerplate: set[Container] = set()
    for container in outline.containers:
        if container.parent in boilerplate or (
            container.is_furniture and container not in wrappers
        ):
            boilerplate.add(container)
    return boilerplate


def _get_content_blocks(outline: Outline) -> list[Block]:
    boilerplate = _find_boilerplate_containers(outline)
    return [block for block in outline.blocks if block.container not in boilerplate]


def _score_paths(outline: Outline, blocks: Sequence[Block]) -> Counter[str]:
    """Score each path that has text as an article candidate. Ties go to the inner container."""
    text_scores: Counter[Container] = Counter()
    for block in blocks:
        text_scores[block.container] += len(block.text) - 1.5 * block.link_chars
    scores: Counter[str] = Counter()
    for container in reversed(outline.containers):
        if container not in text_scores:
            continue
        features = container.traits
        parent = container.parent
        is_titled = container.has_title and parent is not None
        is_likely_content = features.is_content or is_titled
        factor = max(
            1,
            _ARTICLE_FACTOR * features.is_article,
            _CONTENT_FACTOR * is_likely_content,
        )
        scores[container.path] += (
            text_scores[container] + _TITLE_CHARS * is_titled
        ) * factor
        if parent:
            inherits_all = parent.traits.is_article or (
                parent.has_title and parent.parent
            )
            text_scores[parent] += text_scores[container] * (
                1 if inherits_all else _INHERITED_SHARE
            )
    return scores


def rank_paths(page: str) -> list[str]:
    """Return the paths of a page's containers with non-boilerplate text, highest score first."""
    outline = Outline(page)
    return [
        path
        for path, _ in _score_paths(outline, _get_content_blocks(outline)).most_common()
    ]


def extract_page_text(
    page: str, preferred_paths: Sequence[str] = ()
) -> tuple[str, str | None]:
    """Return ``(text, path)`` for the first matching preferred path, or the top-scoring path."""
    outline = Outline(page)
    blocks = _get_content_blocks(outline)
    scores = _score_paths(outline, blocks)
    if not scores:
        return "", None
    path = next(
        (path for path in preferred_paths if path in scores),
        scores.most_common(1)[0][0],
    )
    selected = {container for container in outline.containers if container.path == path}
    subtree = set(selected)
    for container in outline.containers:
        if container.parent in subtree:
            subtree.add(container)

    def is_menu(block: Block) -> bool:
        in_article = block.container in selected and block.container.parent
        is_link_dense = block.link_chars >= _MENU_LINK_SHARE * len(block.text)
        return is_link_dense and not in_article and block.tag not in _PROSE_TAGS

    texts = (
        block.text
        for block in blocks
        if block.container in subtree and not is_menu(block)
    )
    return "\n\n".join(texts), path


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without ``www.``, or null if it has no host."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def select_host_paths(pages: DataFrame) -> DataFrame:
    """Materialize the selected paths (``winners``) for each ``host``, highest agreement first.

    Votes are partially aggregated within each task, so even a host with a third of all pages causes
    little skew. The result can be reused to extract later crawls of the same hosts.
    """

    def rank_batch(html_batch: pa.Array) -> list:
        return [[rank_paths(page) for page in html_batch.to_pylist()]]

    host_pages = pages.select(extract_host(F.col("url")).alias("host"), "html").dropna()
    rankings = derive_columns(
        host_pages, ["host"], [F.col("html")], rank_batch, "paths array<string>"
    )
    votes = F.col("votes")
    with ScratchDir(pages.sparkSession) as scratch:
        vote_counts = scratch.hold(
            rankings.select("host", F.posexplode("paths").alias("place", "path"))
            .groupBy("host", "path")
            .agg(
                F.count_if(F.col("place") == 0).alias("votes"),
                F.count("*").alias("pages"),
            )
            .filter(votes > 0)
        )
        host_totals = vote_counts.groupBy("host").agg(F.sum(votes).alias("turnout"))
        majority_paths = vote_counts.filter(
            (votes >= MIN_VOTES) & (2 * votes > F.col("pages"))
        )
        scored_path = F.struct(
            (votes / (F.col("pages") + 2)).alias("agreement"), "path"
        )
        return materialize(
            join_summary(majority_paths, host_totals, ["host"])
            .filter(votes >= MIN_HOST_SHARE * F.col("turnout"))
            .groupBy("host")
            .agg(
                F.sort_array(F.collect_list(scored_path), asc=False)["path"].alias(
                    "winners"
                )
            )
        )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and the ``path`` used.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. A page with no host, or with none of its host's selected paths, falls back to
    its own top-scoring path. Null or textless HTML yields an empty string and a null path.
    Duplicate rows vote separately and are all returned. Other columns are dropped.

    ``host_paths`` is the output of :func:`select_host_paths`, computed from ``pages`` by default.
    Spark broadcasts it if it is small, and otherwise splits a skewed host across multiple tasks.
    """
    host_paths = select_host_paths(pages) if host_paths is None else host_paths

    def extract_batch(html_batch: pa.Array, preferred_paths: pa.Array) -> list:
        pairs = zip(html_batch.to_pylist(), preferred_paths.to_pylist())
        texts, paths = zip(
            *(extract_page_text(page, paths or ()) for page, paths in pairs)
        )
        return [list(texts), list(map(len, texts)), list(paths)]

    host_pages = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    return derive_columns(
        host_pages.join(host_paths, "host", "left"),
        ["page_id", "url"],
        [null_to_empty("html"), F.col("winners")],
        extract_batch,
        "text string, n_chars long, path string",
    )
