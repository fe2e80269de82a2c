"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

Following Kohlschütter et al. (2010), each block is classified by its own word count and link
density and by those of the adjacent blocks, along with features derived from the markup. Only
block segmentation runs in Python; the features and the tree are Spark expressions.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from basketwise.functions.parallel import run_concurrently
from basketwise.functions.sampling import bounded_sample
from basketwise.llm.batches import text_slices
from basketwise.llm.html_blocks import UNMARKED, Block, extract_blocks
from basketwise.sources.workspace import materialize, drop_scratch_tables

_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCK_TYPE = pa.struct(
    {name: _ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
)
_PAGE_TYPE = pa.struct({"blocks": pa.list_(_BLOCK_TYPE), "zone": pa.int32()})
_PAGES_PER_TASK = 1000
_ROOT_FEATURE = "clearest_zone"


class Split(NamedTuple):
    """A decision tree node. Each child is another split or a boolean leaf (True for main text)."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def _parse_page(html: str | None) -> tuple[list[Block], int]:
    blocks = extract_blocks(html or "")
    return blocks, max(
        [UNMARKED, *(block.zone for block in blocks if block.link_density < 1)]
    )


def _parse_html_column() -> Column:
    """Parse ``html`` into its ``blocks`` and the highest ``zone`` containing non-link text."""

    @F.arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = (pages[row_slice].to_pylist() for row_slice in text_slices(pages))
        return pa.concat_arrays(
            [pa.array(list(map(_parse_page, chunk)), _PAGE_TYPE) for chunk in chunks]
        )

    return parse_pages("html")


def _block_features(page: Column, block: Column, index: Column) -> dict[str, Column]:
    features = {name: block[name] for name in Block._fields if name != "text"}
    features[_ROOT_FEATURE] = page["zone"]
    features["zones_below_clearest"] = page["zone"] - block["zone"]
    for prefix, offset in {"previous": -1, "next": 1}.items():
        neighbour = F.get(page["blocks"], index + offset)
        for name in ("words", "link_density"):
            features[f"{prefix}_{name}"] = F.coalesce(neighbour[name], F.lit(0))
    return {name: value.cast("double") for name, value in features.items()}


def fit_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 10_000,
    max_depth: int = 8,
    min_blocks: int = 8,
) -> Split | bool:
    """Train a block classifier on pages with ``html`` and main ``text`` (one block per line).

    The root always splits on whether the page's markup identifies its content, since greedy
    splitting would mix the clear cases with the ambiguous ones. At most ``max_pages`` pages are
    sampled, and each leaf holds at least ``min_blocks`` blocks.

    A null text means that the page has no main text. Raises ``ValueError`` if the pages contain
    no blocks.
    """
    pages = labelled_pages.select("html", F.coalesce("text", F.lit("")).alias("text"))
    pages = bounded_sample(pages, ["html", "text"], max_pages)
    page = F.col("page")
    feature_names = list(_block_features(page, page, F.lit(0)))

    def build_example(block: Column, index: Column) -> Column:
        return F.struct(
            F.array(*_block_features(page, block, index).values()).alias("features"),
            F.array_contains("lines", block["text"]).cast("double").alias("label"),
        )

    examples = materialize(
        pages.coalesce(pages.count() // _PAGES_PER_TASK + 1)
        .select(
            _parse_html_column().alias("page"), F.split("text", "\n").alias("lines")
        )
        .select(F.inline(F.transform(page["blocks"], build_example)))
        .sortWithinPartitions("features", "label")
    )

    def convert_node(node) -> Split | bool:
        if not node.numDescendants():
            return node.prediction() == 1
        condition = feature_names[node.split().featureIndex()], node.split().threshold()
        return Split(
            *condition, convert_node(node.leftChild()), convert_node(node.rightChild())
        )

    def fit_subtree(df: DataFrame) -> Split | bool:
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth,
            minInstancesPerNode=min_blocks,
            impurity="entropy",
            seed=0,
        )
        model = classifier.fit(df.withColumn("features", array_to_vector("features")))
        return convert_node(model._java_obj.rootNode())

    is_marked = F.col("features")[feature_names.index(_ROOT_FEATURE)] > UNMARKED
    subsets = [
        df for df in map(examples.where, (~is_marked, is_marked)) if not df.isEmpty()
    ]
    subtrees = run_concurrently(
        labelled_pages.sparkSession, *(partial(fit_subtree, df) for df in subsets)
    )
    drop_scratch_tables(examples)
    if not subtrees:
        raise ValueError("the labelled pages hold no text")
    return Split(_ROOT_FEATURE, UNMARKED, subtrees[0], subtrees[-1])


def _is_main_content(tree: Split | bool, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    left_branch = F.when(
        features[tree.feature] <= tree.threshold,
        _is_main_content(tree.at_most, features),
    )
    return left_branch.otherwise(_is_main_content(tree.above, features))


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add ``text``: the ``html`` blocks classified as main content, one per line in page order.

    Pages that are null, empty or have no main content give an empty string. Long or malformed
    pages are parsed in full. All rows and columns are preserved, except that an existing ``text``
    column is overwritten. No shuffle is required.
    """
    page = F.col("text")
    main_blocks = F.filter(
        page["blocks"],
        lambda block, i: _is_main_content(tree, _block_features(page, block, i)),
    )
    parsed_pages = pages.withColumn("text", _parse_html_column())
    return parsed_pages.withColumn("text", F.array_join(main_blocks["text"], "\n"))
