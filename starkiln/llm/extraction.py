"""Main text extraction from HTML using a tree-structured graphical model.

Each DOM node has a binary label: whether it is, or contains, main content. A node is scored on its own features and
linked to its parent by learned edge potentials, so a short line is classified with its surrounding article and a long
comment with its thread. Sum-product message passing computes each text block's marginal probability of being content.

The model is fitted on a bounded sample of labelled pages. Extraction is a single scan of all pages with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, size, struct, xxhash64

from starkiln.llm import tree_model
from starkiln.llm.documents import unpack_rows
from starkiln.llm.dom import TEXT, Page, parse
from starkiln.llm.fitting import bounded_sample
from starkiln.llm.page_features import (
    BOILERPLATE_TAGS,
    PROSE_TAGS,
    boilerplate_mask,
    node_features,
)
from starkiln.llm.texts import Texts, map_texts
from starkiln.sources.scratch import stage

# Text nodes, prose elements and all other elements each have their own table of parent-child potentials.
# The priors only forbid a content node under a non-content parent.
PRIOR_TABLES = np.tile([[0.0, -np.inf], [0.0, 0.0]], (3, 1, 1))
SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "main", "section"}

LABELLED_NODE_SCHEMA = "to_parent bigint, depth bigint, edge_kind bigint, label bigint, features array<string>"
EXTRACTION_SCHEMA = (
    "text string, n_blocks bigint, n_kept_blocks bigint, confidence double"
)


@dataclass(frozen=True)
class ContentModel:
    """Feature weights by name, and log potentials indexed as `tables[edge kind, parent label, child label]`."""

    weights: dict[str, float]
    tables: np.ndarray

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """Return, for each page, the probability that each node is or contains main content."""
        get_weight = self.weights.get
        scores = [
            sum([get_weight(name, 0.0) for name in names])
            for page in pages
            for names in node_features(page)
        ]
        trees = [_tree_structure(page) for page in pages]
        forest = _build_forest(
            *(np.concatenate([tree[name] for tree in trees]) for name in trees[0])
        )
        beliefs = tree_model.sum_product(forest, np.array(scores), self.tables)
        return np.split(beliefs.marginals, np.flatnonzero(forest.depths == 0)[1:])


def label_by_markup(
    pages: DataFrame, max_pages: int = 500, key: str = "page_id"
) -> DataFrame:
    """Sample at most `max_pages` pages and return those with a single `<article>` or `<main>`, labelled from it.

    `paragraphs` holds the text blocks in that element, excluding sections marked up as boilerplate. Pages are sampled
    by a hash of `key`, one page per key value.
    """

    def extract_paragraphs(htmls: Texts) -> pa.Array:
        return pa.array(
            [_marked_paragraphs(parse(html)) for html in htmls.strings()],
            pa.list_(pa.string()),
        )

    sample_df = _sample_pages(
        pages.select(xxhash64(key).alias("page_hash"), "html"), max_pages
    )
    labelled_df = sample_df.withColumn(
        "paragraphs", map_texts("html", extract_paragraphs, "array<string>")
    )
    return stage(labelled_df, "labelled-pages").filter(size("paragraphs") > 0)


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 1_000,
    l2_penalty: float = 1.0,
    tolerance: float = 1e-3,
) -> ContentModel:
    """Fit a model on at most `max_pages` pages, given their `html` and the `paragraphs` of their main text.

    Paragraphs are matched to the page's text blocks in order. The training data is augmented with a copy of each page
    stripped of class names and semantic tags, so the model doesn't depend on them. Rows with a null are dropped. With
    no training data, the model keeps all visible text.
    """

    def build_training_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, paragraphs in zip(
                Texts(batch["html"]).strings(), batch["paragraphs"].to_pylist()
            ):
                page = parse(html)
                labels = _label_nodes(
                    page, [" ".join(text.split()) for text in paragraphs if text]
                )
                for variant in (page, _strip_semantic_markup(page)):
                    yield pa.record_batch(
                        {
                            **_tree_structure(variant),
                            "label": labels,
                            "features": node_features(variant),
                        }
                    )

    sample_df = _sample_pages(
        labelled_df.select(
            xxhash64("html").alias("page_hash"), "html", "paragraphs"
        ).dropna(),
        max_pages,
    )
    nodes = sample_df.mapInArrow(build_training_batches, LABELLED_NODE_SCHEMA).toArrow()
    if not len(nodes):
        return ContentModel({}, PRIOR_TABLES + [0.0, 10.0])
    feature_names = (
        pc.list_flatten(nodes["features"]).dictionary_encode().combine_chunks()
    )
    features = pc.list_parent_indices(
        nodes["features"]
    ).to_numpy(), feature_names.indices.to_numpy().astype(np.int64)
    forest = _build_forest(
        *(nodes[name].to_numpy() for name in ("to_parent", "depth", "edge_kind"))
    )
    weights, tables = tree_model.fit(
        forest, features, nodes["label"].to_numpy(), PRIOR_TABLES, l2_penalty, tolerance
    )
    return ContentModel(
        dict(zip(feature_names.dictionary.to_pylist(), weights.tolist())), tables
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_probability: float = 0.5
) -> DataFrame:
    """Extract the main `text` of each row's `html`: blocks classified as content, joined by spaces in page order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Also adds `n_chars`,
    `n_blocks`, `n_kept_blocks` and `confidence`, the mean probability of the predicted labels weighted by character
    count. Existing columns with these names are replaced.

    Null pages, empty pages and pages without content produce an empty string. Pages are parsed in full, however long,
    deeply nested or malformed. The `min_probability` threshold is inclusive, duplicate rows are preserved, and empty
    input returns an empty result.
    """

    def extract_batch(htmls: Texts) -> pa.StructArray:
        parsed = [parse(html) for html in htmls.strings()]
        return pa.array(
            [
                _extract_page_text(*pair, min_probability)
                for pair in zip(parsed, model.marginals(parsed))
            ]
        )

    return unpack_rows(
        pages.select(
            struct("*").alias("row"),
            map_texts("html", extract_batch, EXTRACTION_SCHEMA).alias("extracted"),
        ),
        text=col("extracted.text"),
        n_chars=length("extracted.text").cast("long"),
        **{
            name: col("extracted")[name]
            for name in ("n_blocks", "n_kept_blocks", "confidence")
        },
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample at most `max_pages` pages, one per `page_hash`. For unsampled pages, only the hash is shuffled."""
    hashes_df = broadcast(
        bounded_sample(pages.select("page_hash").distinct(), "page_hash", max_pages)
    )
    sample_df = (
        pages.join(hashes_df, "page_hash", "left_semi")
        .groupBy("page_hash")
        .agg(F.min(struct("*")).alias("page"))
    )
    return sample_df.select("page.*").drop("page_hash")


def _tree_structure(page: Page) -> dict[str, list[int]]:
    return {
        "to_parent": [node.parent - index for index, node in enumerate(page.nodes)],
        "depth": [node.depth for node in page.nodes],
        "edge_kind": [
            0 if node.tag == TEXT else 1 if node.tag in PROSE_TAGS else 2
            for node in page.nodes
        ],
    }


def _build_forest(
    parent_offsets: np.ndarray, depths: np.ndarray, edge_kinds: np.ndarray
) -> tree_model.Forest:
    return tree_model.Forest(
        np.arange(len(depths)) + parent_offsets, depths, edge_kinds
    )


def _label_nodes(page: Page, paragraphs: list[str]) -> list[int]:
    """Label the blocks that match `paragraphs`, and their ancestors, as content.

    Matching forward and then backward finds the tightest span, which skips a breadcrumb that repeats the title.
    """
    page_texts = {node.text for node in page.nodes}
    targets = [text for text in paragraphs if text and text in page_texts]
    forward_matches = _match_blocks(page, range(len(page.nodes)), targets)
    labels = [0] * len(page.nodes)
    for index in _match_blocks(
        page,
        range(max(forward_matches, default=0), 0, -1),
        targets[: len(forward_matches)][::-1],
    ):
        while index >= 0 and not labels[index]:
            labels[index], index = 1, page.nodes[index].parent
    return labels


def _match_blocks(page: Page, node_indices: range, texts: list[str]) -> list[int]:
    matches: list[int] = []
    for index in node_indices:
        if len(matches) < len(texts) and page.nodes[index].text == texts[len(matches)]:
            matches.append(index)
    return matches


def _strip_semantic_markup(page: Page) -> Page:
    stripped = (
        replace(node, tag="div" if node.tag in SEMANTIC_TAGS else node.tag, names=())
        for node in page.nodes
    )
    return Page(page.title, list(stripped))


def _marked_paragraphs(page: Page) -> list[str]:
    is_boilerplate = boilerplate_mask(page)
    for tag in ("article", "main"):
        candidates = [
            index
            for index, node in enumerate(page.nodes)
            if node.tag == tag and not is_boilerplate[index]
        ]
        if len(candidates) == 1:
            content_indices = (
                index
                for index in page.subtree(candidates[0])
                if not is_boilerplate[index]
            )
            return [
                page.nodes[index].text
                for index in content_indices
                if page.nodes[index].text
            ]
    return []


def _extract_page_text(
    page: Page, marginals: np.ndarray, min_probability: float
) -> dict:
    blocks = [
        (node.text, marginal)
        for node, marginal in zip(page.nodes, marginals.tolist())
        if node.text
    ]
    content_blocks = [text for text, marginal in blocks if marginal >= min_probability]
    confidence_sum = sum(
        len(text) * (marginal if marginal >= min_probability else 1 - marginal)
        for text, marginal in blocks
    )
    return {
        "text": " ".join(content_blocks),
        "n_blocks": len(blocks),
        "n_kept_blocks": len(content_blocks),
        "confidence": confidence_sum / page.nodes[0].chars if blocks else 1.0,
    }
