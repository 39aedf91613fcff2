"""Extract the main text of web pages with a recurrent block labeller.

Each leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM
runs over the sequence of blocks, so each one is classified with the whole page as context.

See Leonhardt et al., "Boilerplate removal using a neural sequence labeling model", 2020.
"""

from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.llm.arrays import lengths_to_offsets, parent_indices
from tianguis.llm.bilstm import BiLSTM
from tianguis.llm.corpus import bounded_sample
from tianguis.llm.html_blocks import PATH_BITS, Block, extract_leaf_blocks
from tianguis.llm.html_examples import SyntheticPageGenerator, infer_labels_from_markup
from tianguis.llm.tasks import Columns, map_text_column
from tianguis.llm.texts import LETTERS_AND_DIGITS, Texts

WORD_BUCKETS = 32
N_NUMERIC_FEATURES = 5
N_INPUTS = 2 * PATH_BITS + WORD_BUCKETS + N_NUMERIC_FEATURES

BLOCKS_PER_BATCH = 10_000
# Training splits long pages into chunks of TRAINING_BLOCKS blocks and skips pages over TRAINING_PAGE_BYTES.
TRAINING_BLOCKS = 60
TRAINING_PAGE_BYTES = 200_000


def _featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    texts, paths, inner_paths, depths, link_densities, tags_before, levels_closed = zip(
        *blocks, strict=True
    )
    n_bytes = -(-2 * PATH_BITS // 8)
    path_masks = (
        inner << PATH_BITS | path
        for path, inner in zip(paths, inner_paths, strict=True)
    )
    packed = b"".join(mask.to_bytes(n_bytes, "little") for mask in path_masks)
    path_features = np.unpackbits(
        np.frombuffer(packed, np.uint8).reshape(-1, n_bytes), 1, 2 * PATH_BITS, "little"
    )

    words = Texts.of(pa.array(texts)).lower().words(LETTERS_AND_DIGITS)
    n_words = np.diff(words.bounds)
    flat_indices = parent_indices(words.bounds) * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).view(np.int64)
    term_freqs = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS) / (n_words[:, None] + 2)
    numeric_features = [
        np.log1p(n_words) / 2 - 1,
        np.log1p(depths) - 1.5,
        link_densities,
        np.log1p(tags_before) - 1,
    ]
    numeric_features.append(np.clip(levels_closed, 1, 4) - 1)
    return np.hstack(
        [path_features, term_freqs, np.transpose(numeric_features)], dtype=np.float32
    )


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    n_generated: int = 1500,
    n_steps: int = 400,
    seed: int = 0,
) -> BiLSTM:
    """Train a block labeller on up to ``max_pages`` rows of ``pages`` (``html``) plus synthetic pages.

    Training is deterministic for the same pages and seed. If ``pages`` is empty, only synthetic pages are
    used. See ``html_examples`` for how the labels are produced.
    """
    sample_df = bounded_sample(pages.select("html"), max_pages).filter(
        F.octet_length("html") <= TRAINING_PAGE_BYTES
    )
    crawled_pages = [
        extract_leaf_blocks(html)
        for html in sorted(row.html for row in sample_df.take(max_pages))
    ]
    words = [
        word
        for blocks in crawled_pages
        for block in blocks[:TRAINING_BLOCKS]
        for word in block.text.split()
    ]
    generator = SyntheticPageGenerator(words, seed)
    labelled_pages = [
        (blocks, infer_labels_from_markup(blocks)) for blocks in crawled_pages
    ] + [generator.page() for _ in range(n_generated)]

    examples = [
        (
            _featurize_blocks(blocks[start : start + TRAINING_BLOCKS]),
            np.array(labels[start : start + TRAINING_BLOCKS]),
        )
        for blocks, labels in labelled_pages
        for start in range(0, len(blocks), TRAINING_BLOCKS)
    ]
    labeller = BiLSTM(N_INPUTS, seed=seed)
    labeller.fit(examples, n_steps, seed=seed)
    return labeller


def _extract_main_texts(html_texts: Texts, labeller: BiLSTM) -> Columns:
    pages = [
        extract_leaf_blocks(html.decode(errors="replace"))
        for html in html_texts.split()
    ]
    blocks = [block for page in pages for block in page]
    offsets = lengths_to_offsets([len(page) for page in pages])
    is_main = np.zeros(len(blocks), bool)
    if blocks:
        batches = (
            blocks[start : start + BLOCKS_PER_BATCH]
            for start in range(0, len(blocks), BLOCKS_PER_BATCH)
        )
        embeddings = np.concatenate(
            [labeller.embed(_featurize_blocks(batch)) for batch in batches]
        )
        is_main = labeller.log_odds(embeddings, offsets) > 0
    main_blocks = [
        list(compress(page, mask))
        for page, mask in zip(pages, np.split(is_main, offsets[1:-1]), strict=True)
    ]
    return {
        "text": ["\n\n".join(block.text for block in page) for page in main_blocks],
        "n_blocks": np.diff(offsets),
        "n_main_blocks": [len(page) for page in main_blocks],
    }


def extract_main_text(pages: DataFrame, labeller: BiLSTM) -> DataFrame:
    """Extract the main text from each row (``page_id``, ``url``, ``html``) without a shuffle.

    Returns ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_main_blocks``. The text contains the blocks
    classified as main content, including the headline, in document order and separated by blank lines.

    Null or empty pages, and pages with no article, produce an empty string. Pages are never truncated,
    regardless of length or nesting depth. Null keys and duplicate rows get no special handling. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    schema = "text string, n_blocks long, n_main_blocks long"
    extract_fn = partial(_extract_main_texts, labeller=labeller)
    return map_text_column(
        pages.select("page_id", "url", "html"), extract_fn, schema, column="html"
    )
