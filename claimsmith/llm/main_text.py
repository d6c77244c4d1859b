"""Extract the article text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.block_labeller import BlockLabeller, train_labeller
from claimsmith.llm.blocks import page_blocks

#: Characters of HTML whose blocks are held at once; a longer page is taken alone.
PAGES_CHARS = 4_000_000


def main_text(pages: DataFrame, html: str = "html", page_id: str = "page_id", url: str = "url", model: BlockLabeller | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points.

    The text is the article without menus, headers, footers, sidebars, notices, adverts,
    forms and comments.  Character references are decoded, white space inside a block is
    single, and blocks are joined by line feeds.  A null or empty page has an empty text;
    repeated rows give repeated results.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_labeller())

    def texts(column: pa.Array) -> Iterator[str]:
        waiting, size = [], 0
        for k, page in enumerate(column):
            waiting.append(page_blocks(page.as_py()))
            size += len(page.as_py() or "")
            if size >= PAGES_CHARS or k == len(column) - 1:
                for blocks, chosen in zip(waiting, shared.value.label(waiting), strict=True):
                    yield "\n".join(b.text for b, main in zip(blocks, chosen, strict=True) if main)
                waiting, size = [], 0

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(texts(batch.column(2)))
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(found, pa.string()), "n_chars": pa.array([len(t) for t in found], pa.int64())})

    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of all pages."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
