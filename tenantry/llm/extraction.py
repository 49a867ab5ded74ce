"""Extract the main text of web pages by sequence labelling of their text blocks (Leonhardt et al., 2020).

A bidirectional LSTM reads each block's tag path and hashed words, so every prediction has the whole
page as context. It is trained on a bounded sample and then applied in a single scan, with no shuffle.
"""

from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tenantry.llm import lstm
from tenantry.llm.batches import counts_to_offsets, run_ids, text_udf
from tenantry.llm.layouts import SyntheticPage
from tenantry.llm.markup import PATH_BITS, BOILERPLATE_MASK, Block, parse_text_blocks
from tenantry.llm.sampling import hash_sample
from tenantry.llm.words import ALPHANUMERIC, Words

_WORD_BUCKETS = 128


def train_block_labeller(
    pages_df: DataFrame,
    max_pages: int = 300,
    max_blocks: int = 64,
    n_synthetic_pages: int = 3_000,
) -> lstm.Weights:
    """Train the labeller on up to ``max_pages`` sampled pages plus ``n_synthetic_pages`` with random layouts.

    Sampled pages are labelled from their own markup and skipped unless it identifies an article. Each
    contributes at most ``max_blocks`` blocks, taken from its start and end. ``pages_df`` may be empty.
    """
    examples_udf = text_udf(
        lambda: partial(_build_labelled_examples, max_blocks), "array<array<float>>"
    )
    sample_df = hash_sample(
        pages_df.select("page_id", "html"), "page_id", max_pages
    ).select(examples_udf("html"))
    matrices = [
        np.array(rows, np.float32)
        for rows in sample_df.toArrow().column(0).to_pylist()
        if rows
    ]
    sequences = [(matrix[:, :-1], matrix[:, -1]) for matrix in matrices]

    synthetic_pages = [SyntheticPage(seed) for seed in range(n_synthetic_pages)]
    parsed_pages = [parse_text_blocks(page.html) for page in synthetic_pages]
    features, offsets = vectorize_blocks(parsed_pages)
    for page, blocks, (start, end) in zip(
        synthetic_pages, parsed_pages, pairwise(offsets), strict=True
    ):
        if blocks:
            sequences.append(
                (
                    features[start:end],
                    np.array([block.text in page.main for block in blocks], np.float32),
                )
            )
    return lstm.fit(sequences)


def extract_main_text(pages_df: DataFrame, labeller: lstm.Weights) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars`` per input row.

    Main content blocks, including the headline, are joined with a space in page order. A page that is
    null, empty or has no main content yields an empty string. Pages are parsed in full regardless of
    size or nesting depth. ``page_id`` and ``url`` are passed through unchanged.
    """
    main_text_udf = text_udf(lambda: partial(main_texts, labeller), "string")
    extracted_df = pages_df.select(
        "page_id", "url", main_text_udf("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_texts(labeller: lstm.Weights, htmls: pa.Array) -> pa.Array:
    """Return the main text of each HTML page in a batch."""
    parsed_pages = [parse_text_blocks(html or "") for html in htmls.to_pylist()]
    features, offsets = vectorize_blocks(parsed_pages)
    predictions = np.split(
        lstm.predict(labeller, features, offsets) > 0.5, offsets[1:-1]
    )
    main_blocks = (
        compress(blocks, is_main)
        for blocks, is_main in zip(parsed_pages, predictions, strict=True)
    )
    return pa.array(
        [" ".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )


def vectorize_blocks(parsed_pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature vector per block (tag path, hashed words and layout features) and the page offsets."""
    block_counts = np.array([len(blocks) for blocks in parsed_pages], np.int64)
    fields = [
        *zip(*(block for blocks in parsed_pages for block in blocks), strict=True)
    ] or [()] * len(Block._fields)
    texts, paths, link_densities, *dom_fields = fields
    paths = np.array(paths, np.int64)
    link_densities = np.array(link_densities)
    parents, depths, shared_depths = np.array(dom_fields, np.int64)

    words = Words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    bag_of_words = np.zeros((len(texts), _WORD_BUCKETS), np.float32)
    block_indices = run_ids(words.counts)
    bag_of_words[block_indices, words.hashes() % _WORD_BUCKETS] = 1 / np.sqrt(
        words.counts[block_indices] + 8
    )

    page_indices = run_ids(block_counts)
    lengths = np.array([len(text) for text in texts])
    _, sibling_groups = np.unique(page_indices << 32 | parents, return_inverse=True)
    is_boilerplate = paths & BOILERPLATE_MASK > 0
    is_content = (paths & PATH_BITS["content"] > 0) & ~is_boilerplate
    in_article = is_content & (paths & PATH_BITS["<article>"] > 0)
    prose_lengths = lengths * (1 - link_densities) * ~is_boilerplate + 1e-3
    layout_features = [
        is_boilerplate,
        is_content,
        ~is_content & (np.bincount(page_indices, is_content)[page_indices] > 0),
        ~in_article & (np.bincount(page_indices, in_article)[page_indices] > 0),
        np.log1p(lengths) / 3 - 1,
        link_densities,
        [text[-1] in ".!?。" for text in texts],
        np.bincount(sibling_groups, prose_lengths)[sibling_groups]
        / np.bincount(page_indices, prose_lengths)[page_indices],
        np.bincount(sibling_groups, paths & PATH_BITS["<h1>"] > 0)[sibling_groups] > 0,
        np.diff(sibling_groups, prepend=-1) == 0,
        np.minimum(depths - shared_depths, 4) / 2,
    ]
    path_vectors = paths[:, None] >> np.arange(len(PATH_BITS)) & 1
    return np.concatenate(
        [path_vectors, bag_of_words, np.column_stack(layout_features)],
        axis=1,
        dtype=np.float32,
    ), counts_to_offsets(block_counts)


def _label_main_blocks(blocks: list[Block]) -> list[bool]:
    """Label non-boilerplate article blocks as main content, falling back to other blocks marked as content."""
    for landmark in ("<article>", "content"):
        labels = [
            bool(block.path & PATH_BITS[landmark]) and not _is_boilerplate(block.path)
            for block in blocks
        ]
        if any(labels):
            break
    return labels


def _is_boilerplate(path: int) -> bool:
    return bool(
        path & BOILERPLATE_MASK
        or path & PATH_BITS["header"]
        and not path & PATH_BITS["<h1>"]
    )


def _build_labelled_examples(most_blocks: int, htmls: pa.Array) -> pa.Array:
    """Return each page's block vectors with the label appended, or null if its markup identifies no article."""
    examples = []
    for html in htmls.to_pylist():
        blocks = parse_text_blocks(html or "")
        labels = _label_main_blocks(blocks)
        matrix = np.column_stack([vectorize_blocks([blocks])[0], labels])
        middle_slice = np.s_[most_blocks // 2 : max(len(matrix) - most_blocks // 2, 0)]
        examples.append(
            np.delete(matrix, middle_slice, axis=0).tolist() if any(labels) else None
        )
    return pa.array(examples, pa.list_(pa.list_(pa.float32())))
