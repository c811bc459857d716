"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Each page is flattened into blocks. A block's features are the word count and link density of the block itself and
of the previous and next blocks (Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text
features", 2010). These alone cannot distinguish a two-word paragraph from an advert, or a long comment from the
article, so the same counts are also aggregated over the enclosing elements, both named and unnamed. Python only
splits pages into blocks and computes their metrics; the tree is evaluated as a Spark expression, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.functions.columns import with_computed
from tallymill.llm.html_blocks import BLOCK_METRICS, text_blocks
from tallymill.llm.html_examples import generate_example_pages
from tallymill.llm.rows import packed, unpack_with_results
from tallymill.llm.texts import map_texts
from tallymill.llm.trees import Forest, fit_tree

# Each feature is an (offset, metric) pair. The offset selects the current (0), previous (-1) or next (1) block.
FEATURES = (
    *((0, metric) for metric in BLOCK_METRICS),
    *((offset, metric) for offset in (-1, 1) for metric in ("words", "link_density")),
)


def fit_block_classifier(
    labelled_df: DataFrame,
    *,
    depth: int = 16,
    min_gain: float = 2.5,
    max_blocks: int = 200_000,
) -> Forest:
    """Fit a decision tree on pages with columns ``html`` and ``main_blocks`` (the texts of the blocks to keep).

    Up to ``max_blocks`` blocks are sampled by hash. Pages with null labels are ignored, and a ``ValueError`` is
    raised if no blocks remain. ``min_gain`` prunes the tree as in `fit_tree`.
    """
    pages_df = _with_blocks(
        labelled_df.select("html", "main_blocks").where("main_blocks IS NOT NULL")
    )

    def build_example(block: Column, at: Column) -> Column:
        is_main = F.array_contains("main_blocks", block.text).eqNullSafe(True)
        return F.struct(
            F.array(*_block_features(pages_df.blocks, at)).alias("features"),
            is_main.alias("is_main"),
        )

    examples_df = pages_df.select(F.inline(F.transform("blocks", build_example)))
    sample = (
        examples_df.orderBy(F.xxhash64("features", "is_main"))
        .limit(max_blocks)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("there are no labelled blocks to learn from")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_tree(features, np.asarray(sample["is_main"]), depth, min_gain)


def extract_main_text(
    pages_df: DataFrame, classifier: Forest | None = None
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and the blocks
    that ``classifier`` keeps are joined with a space. The default classifier is fitted on `generate_example_pages`.

    A page that is null, empty or has no main text yields an empty string. Malformed markup is parsed on a
    best-effort basis. Only ``html`` is read, so duplicate rows yield the same text and empty input yields empty
    output. All other columns pass through unchanged, except that an existing ``text`` column is replaced.
    """
    classifier = classifier or fit_block_classifier(
        generate_example_pages(pages_df.sparkSession)
    )
    blocks_df = _with_blocks(packed(pages_df, html=F.col("html")))
    main_blocks = F.filter(
        "blocks",
        lambda _, at: classifier.as_column(_block_features(blocks_df.blocks, at)) > 0.5,
    )
    return unpack_with_results(
        blocks_df.withColumn("text", F.array_join(main_blocks.text, " ")), "text"
    )


def _with_blocks(pages_df: DataFrame) -> DataFrame:
    result_type = "array<struct<text string, measures array<float>>>"
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def split_into_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(text_blocks, html_batch.to_pylist()), arrow_type)

    return with_computed(
        pages_df, "blocks", map_texts(split_into_blocks, result_type, "html")
    )


def _block_features(blocks: Column, at: Column) -> list[Column]:
    """Return the `FEATURES` of the block at index ``at``. Metrics of out-of-range neighbours default to zero."""
    metrics = {offset: F.get(blocks, at + offset).measures for offset in (-1, 0, 1)}
    return [
        F.coalesce(metrics[offset][BLOCK_METRICS.index(name)], F.lit(0.0))
        for offset, name in FEATURES
    ]
