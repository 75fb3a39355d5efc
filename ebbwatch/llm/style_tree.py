"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree whose nodes are keyed by path. Nodes whose content and
presentation repeat across pages are treated as template; nodes where they vary are important. The
trees for all hosts are stored in one table, built by aggregating on hashes, so even a large host is
distributed across the cluster. Each page is then joined to only the nodes it contains.

Repetition cannot detect reader comments, or any boilerplate on a single-page host. Boilerplate tags,
class names and link density therefore also lower a branch's importance, and anything outside the
element containing both the title and the body text is excluded from the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from ebbwatch.llm import texts
from ebbwatch.llm.frames import compress_text, materialise
from ebbwatch.llm.markup import Page
from ebbwatch.llm.url_rules import extract_host

_OUTLINE_SCHEMA = "array<struct<node: long, style: long, blocks: array<struct<block: int, chars: int>>>>"
# Fraction of the gap between content importance and 1 that is added at maximum presentation entropy.
_PRESENTATION_WEIGHT = 0.3
# A node on less than this fraction of its parent's pages is not template, even if those pages are duplicates.
_MIN_TEMPLATE_SHARE = 0.1
# Importance floor for anchor selection. Without it, a date line would outrank the article on a near-duplicate page.
_MIN_CONTENT_IMPORTANCE = 0.1


@dataclass(frozen=True)
class PruningConfig:
    """Pruning settings: ``threshold`` is the minimum branch importance; ``trust_markup`` enables tag and class hints."""

    threshold: float = 0.5
    trust_markup: bool = True


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Return nodes found on two or more distinct pages of a host, with ``pages``, ``mean_chars`` and importance scores.

    Both scores range from 0 to 1 and use logarithms to the base ``pages``. ``presentation`` is the
    entropy of the node's layouts. ``content`` is 1 minus the length-weighted mean entropy of its
    text blocks' distribution across pages.
    """
    return _merge_outlines(_materialise_outlines(pages))


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Replace ``html`` with ``text``: the text blocks of its important branches, in document order, one per line.

    Character references are decoded, and whitespace and line breaks within a block collapse to one space.
    Null, empty or boilerplate-only HTML yields an empty string. Malformed, deeply nested or long markup
    is parsed in full. Pages with no host are scored on their own markup alone. Duplicate pages count once
    in the tree but remain in the output. Other columns pass through; an existing ``text`` is overwritten.
    """
    outlines = _materialise_outlines(pages)
    page_nodes = outlines.select(
        "page", F.posexplode("nodes.node").alias("number", "node")
    )
    page_ratings = (
        page_nodes.join(materialise(_merge_outlines(outlines), "style-tree"), "node")
        .groupBy("page")
        .agg(
            F.collect_set(
                F.struct("number", "pages", "mean_chars", "presentation", "content")
            ).alias("ratings")
        )
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in (
                input_batch[row_slice]
                for row_slice in texts.iter_batch_slices(input_batch["size"].to_numpy())
            ):
                html_docs, ratings = (
                    texts.decompress(batch["html"]).to_pylist(),
                    batch["ratings"].to_pylist(),
                )
                main_texts = [
                    _extract_page_text(
                        Page(html),
                        {rating["number"]: rating for rating in node_ratings or ()},
                        config,
                    )
                    for html, node_ratings in zip(html_docs, ratings)
                ]
                yield pa.record_batch(
                    {"row": batch["row"], "text": pa.array(main_texts, pa.string())}
                )

    compressed = pages.select(
        _page_key(),
        F.struct("*").dropFields("html").alias("row"),
        F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"),
        compress_text("html").alias("html"),
    )
    schema = StructType([compressed.schema["row"]]).add("text", StringType())
    extracted = compressed.join(
        materialise(page_ratings, "ratings").hint("merge"), "page", "left"
    ).mapInArrow(extract_partition, schema)
    return extracted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _page_key() -> Column:
    return F.xxhash64("url", "html").alias("page")


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_outline(host: str, page: Page) -> list[tuple]:
    block_chars = [Counter() for _ in page.nodes]
    for index, text in page.blocks:
        block_chars[index][_hash(text) >> 32] += len(text)
    path_hashes: list[int] = []
    for node in page.nodes:
        path_hashes.append(
            _hash(node.label, path_hashes[node.parent]) if path_hashes else _hash(host)
        )
    style_hashes = [_hash("/".join(node.style)) for node in page.nodes]
    return [
        (path, style, list(counts.items()))
        for path, style, counts in zip(path_hashes, style_hashes, block_chars)
    ]


def _materialise_outlines(pages: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def parse_outlines(hosts: pa.Array, html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_outline(host.as_py(), Page(html.as_py()))
                for host, html in zip(hosts, html_docs)
            ],
            arrow_type,
        )

    nodes = F.arrow_udf(parse_outlines, _OUTLINE_SCHEMA)(extract_host("url"), "html")
    return materialise(
        pages.where(extract_host("url") != "").select(
            _page_key(), nodes.alias("nodes")
        ),
        "outlines",
    )


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    nodes = outlines.select("nodes").distinct().select(F.inline("nodes"))
    n = F.col("n")
    style_counts = nodes.groupBy("node", "style").agg(F.count("*").alias("n"))
    style_stats = style_counts.groupBy("node").agg(
        F.sum(n).alias("pages"), (F.sum(n * F.log(n)) / F.sum(n)).alias("same_style")
    )
    grouped_blocks = nodes.select("node", F.inline("blocks")).groupBy("node", "block")
    block_counts = grouped_blocks.agg(
        F.count("*").alias("n"), F.sum("chars").alias("chars")
    )
    content_stats = block_counts.groupBy("node").agg(
        F.sum("chars").alias("chars"),
        (F.sum(F.col("chars") * F.log(n)) / F.sum("chars")).alias("same_text"),
    )
    return (
        style_stats.where("pages > 1")
        .join(content_stats, "node", "left")
        .select(
            "node",
            "pages",
            (F.coalesce("chars", F.lit(0)) / F.col("pages")).alias("mean_chars"),
            F.round(1 - F.col("same_style") / F.log("pages"), 6).alias("presentation"),
            F.round(1 - F.coalesce("same_text", F.lit(0.0)) / F.log("pages"), 6).alias(
                "content"
            ),
        )
    )


def _extract_page_text(
    page: Page, ratings: Mapping[int, dict], config: PruningConfig
) -> str:
    """Score a page against its site style tree and return the text of its important branches.

    The anchor is the node with the most informative text on average; its path is exempt from importance
    pruning. If the anchor's text also repeats, the page is a near-duplicate, so repetition cannot identify
    its boilerplate and the site ratings are ignored.
    """
    nodes = page.nodes
    ratings = {
        index: rating
        for index, rating in ratings.items()
        if rating["pages"]
        >= _MIN_TEMPLATE_SHARE * ratings.get(nodes[index].parent, rating)["pages"]
    }
    is_boilerplate = (
        _flag_boilerplate(page) if config.trust_markup else [False] * len(nodes)
    )
    node_scores = _node_importance(page, ratings, is_boilerplate)

    def score_anchor(index: int) -> tuple[bool, float]:
        chars = ratings[index]["mean_chars"] if index in ratings else nodes[index].chars
        return config.trust_markup and nodes[index].in_article, chars * max(
            node_scores[index], _MIN_CONTENT_IMPORTANCE
        )

    candidates = [
        i
        for i, node in enumerate(nodes)
        if node.chars > node.link_chars and not is_boilerplate[i]
    ]
    if not candidates:
        return ""
    anchor = max(candidates, key=score_anchor)
    if anchor in ratings and ratings[anchor]["content"] < config.threshold:
        ratings, node_scores = {}, _node_importance(page, {}, is_boilerplate)
    important_nodes = {
        index for index, score in enumerate(node_scores) if score >= config.threshold
    }

    retained_nodes = set(
        _find_article_path(page, anchor, important_nodes)
        if config.trust_markup
        else page.path_up(anchor)
    )
    for index, importance in enumerate(
        _branch_importance(page, ratings, node_scores, is_boilerplate)
    ):
        if nodes[index].parent in retained_nodes and importance >= config.threshold:
            retained_nodes.add(index)
    content_nodes = retained_nodes & important_nodes | {anchor}
    return "\n".join(text for index, text in page.blocks if index in content_nodes)


def _find_article_path(page: Page, anchor: int, important_nodes: set[int]) -> list[int]:
    """Return the path from the anchor to its article element, or else to its lowest common ancestor with the title."""
    anchor_path = page.path_up(anchor)
    if page.nodes[anchor].in_article:
        candidate_roots = {
            index for index in anchor_path if page.nodes[index].is_article
        }
    else:
        candidate_roots = set(
            page.path_up(
                min(
                    (index for index in important_nodes if page.nodes[index].has_title),
                    default=0,
                )
            )
        )
    return anchor_path[
        : anchor_path.index(max(candidate_roots.intersection(anchor_path))) + 1
    ]


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag nodes within boilerplate markup. Names such as ``has-sidebar`` on the page wrapper are ignored."""
    nodes = page.nodes
    chars = [node.chars - node.link_chars for node in nodes]
    has_title = [node.has_title for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        chars[nodes[index].parent] += chars[index]
        has_title[nodes[index].parent] |= has_title[index]
    is_boilerplate = [False]
    for index, node in enumerate(nodes[1:], 1):
        is_wrapper = has_title[index] and 2 * chars[index] >= chars[0]
        is_boilerplate.append(
            is_boilerplate[node.parent]
            or node.is_furniture
            or (node.named_as_furniture and not is_wrapper)
        )
    return is_boilerplate


def _node_importance(
    page: Page, ratings: Mapping[int, dict], is_boilerplate: list[bool]
) -> list[float]:
    return [
        (
            0.0
            if is_boilerplate[index] or not node.chars
            else (1 - node.link_chars / node.chars)
            * (ratings[index]["content"] if index in ratings else 1.0)
        )
        for index, node in enumerate(page.nodes)
    ]


def _branch_importance(
    page: Page,
    ratings: Mapping[int, dict],
    node_scores: list[float],
    is_boilerplate: list[bool],
) -> list[float]:
    """Compute each branch's length-weighted mean importance bottom-up, boosted by its presentation entropy."""
    branch_chars = [
        0 if flagged else node.chars
        for node, flagged in zip(page.nodes, is_boilerplate)
    ]
    weighted_sums = [chars * score for chars, score in zip(branch_chars, node_scores)]
    importance = [0.0] * len(branch_chars)
    for index in range(len(branch_chars) - 1, 0, -1):
        if branch_chars[index]:
            mean_score = weighted_sums[index] / branch_chars[index]
            presentation = ratings[index]["presentation"] if index in ratings else 0.0
            importance[index] = (
                mean_score + (1 - mean_score) * _PRESENTATION_WEIGHT * presentation
            )
            branch_chars[page.nodes[index].parent] += branch_chars[index]
            weighted_sums[page.nodes[index].parent] += (
                branch_chars[index] * importance[index]
            )
    return importance
