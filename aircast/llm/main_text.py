"""The main text of web pages: blocks labelled as content or boilerplate by a minimum cut.

A classifier rates every block of a page by its text and its surroundings.  The
ratings are the capacities towards the two ends of a graph; edges between
neighbouring blocks, and between elements and what they hold, make it costly to
label close blocks differently.  The minimum cut then separates content from
boilerplate for the whole page at once, so that a short line within an article
stays and a long advert between two menus goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import stage, text_slices
from aircast.llm.html_blocks import ARTICLE, BESIDE, PageBlocks, read_blocks
from aircast.llm.min_cut import min_cut_labels
from aircast.session import ensure_package_on_executors
from aircast.sources.tables import read_table

# Pages that the text classifier is fitted on, at most.
MOST_PAGES = 2_000

# Weight of each text feature and the constant, for tables without pages to learn from.
DEFAULT_WEIGHTS = (-4.0, 0.8, 1.0, 0.5, -0.5, -1.5)

# A text says at most this much for or against a block, so that marked surroundings decide.
MOST_BY_TEXT = 2.0

# Cost of labelling neighbouring blocks, or an element and what it holds, differently.
NEIGHBOURS, HOLDER = 0.5, 1.0


def content_blocks(page: PageBlocks, weights: Sequence[float] = DEFAULT_WEIGHTS) -> list[str]:
    """Texts of the blocks that the minimum cut labels as content."""
    scores, edges, holders = [], [], {}
    for i, block in enumerate(page.blocks):
        by_text = sum(w * x for w, x in zip(weights, block.features())) + weights[-1]
        scores.append(block.worth + max(-MOST_BY_TEXT, min(MOST_BY_TEXT, by_text)))
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
    if all(s > 0 for s in scores) or all(s <= 0 for s in scores):
        return [b.text for b, s in zip(page.blocks, scores) if s > 0]
    for i, block in enumerate(page.blocks):
        node, place = i, block.place
        while place not in holders:
            holders[place] = len(scores)
            scores.append(0.0)
            edges.append((node, holders[place], HOLDER))
            node, place = holders[place], page.parents[place]
            if place < 0:
                break
        else:
            edges.append((node, holders[place], HOLDER))
    kept = min_cut_labels(scores, edges)
    return [b.text for b, keep in zip(page.blocks, kept) if keep]


def fit_text_weights(pages: DataFrame, most: int = MOST_PAGES) -> list[float]:
    """Learn how the text of a block tells content from boilerplate.

    Pages that mark their article and their menus, notices and footers teach it
    for those that don't.  At most ``most`` pages are read, chosen by a hash of
    their html.  Without blocks of both kinds the default weights are returned.
    """
    ensure_package_on_executors(pages.sparkSession)
    chosen = (pages.where("html is not null").select(F.xxhash64("html").alias("turn")).distinct().orderBy("turn").limit(most))
    sample = pages.withColumn("turn", F.xxhash64("html")).join(F.broadcast(stage(chosen, "pages")), "turn").dropDuplicates(["turn"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = [(float(b.worth == ARTICLE), b.features()) for html in batch.column("html").to_pylist()
                    for b in read_blocks(html).blocks if b.worth in (ARTICLE, BESIDE)]
            yield pa.RecordBatch.from_arrays([pa.array([y for y, _ in rows], pa.float64()), pa.array([x for _, x in rows], pa.list_(pa.float64()))],
                                             names=["label", "features"])

    rows = stage(sample.select("html").mapInArrow(run, "label double, features array<double>"), "blocks")
    if rows.select("label").distinct().count() < 2:
        return list(DEFAULT_WEIGHTS)
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(rows.withColumn("features", array_to_vector("features")))
    return [*model.coefficients.toArray().tolist(), float(model.intercept)]


def extract_main_text(pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``main_text`` to ``pages``: its content blocks in page order, one per line.

    Character references are decoded, and white space within a block is one
    space.  A null or empty page, or one without content, has an empty text.
    Repeated rows stay, an empty table gives no rows, and a column of ``pages``
    that is already called ``main_text`` is replaced.
    """
    ensure_package_on_executors(pages.sparkSession)
    kept = [f for f in pages.schema.fields if f.name not in ("html", "main_text")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "main_text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = ["\n".join(content_blocks(read_blocks(html), weights)) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             names=[*(f.name for f in kept), "main_text"])

    return pages.select(*[f.name for f in kept], "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_text_weights(pages))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
